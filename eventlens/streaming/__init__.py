"""Structured Streaming jobs: flat post stream, ingestion into a keyed post table, and
monitors that score the live feed with saved models."""
