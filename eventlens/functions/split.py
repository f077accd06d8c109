"""Deterministic train/test assignment.

``randomSplit`` depends on partitioning; this split depends only on the row's text, so it is
stable under repartitioning, identical texts land on the same side, and any SQL engine with
``md5`` can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.config import SPLIT_SEED, TRAIN_PERCENT


def split_bucket(key, seed: int = SPLIT_SEED, buckets: int = 100) -> Column:
    """0 to ``buckets`` - 1 from the first 8 hex digits of md5('<seed>:' || key)."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets


def is_train(key, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """True for rows in the training share."""
    return split_bucket(key, seed) < train_percent
