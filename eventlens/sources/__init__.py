"""Readers and writers for the workload's inputs and outputs, each with a declared schema."""
