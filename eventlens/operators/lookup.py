"""Joins against model-sized lookup tables.

A lookup side is broadcast only when its row count is known and under the configured
limit; otherwise the join shuffles both sides, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.config import BROADCAST_ROW_LIMIT


def fits_every_task(rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether a table of ``rows`` rows (None: unknown) is small enough to be broadcast."""
    return rows is not None and rows <= limit


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                small_rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to ``small``; broadcast ``small`` when ``small_rows`` proves it fits."""
    if fits_every_task(small_rows, limit):
        small = F.broadcast(small)
    return big.join(small, on, how)
