"""Cutting lineage through the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return the DataFrame that reads it back.

    The input is cached while it is written, so its plan runs once instead of once for the
    eager count and again for the checkpoint files. Checkpoint files live in shared storage,
    so a lost executor costs a re-read, not a recomputation of the whole lineage.
    """
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
