"""Shared constants and session-level settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Stop words removed before counting and before building the vocabulary (one repeat in
# the list has no effect).
STOP_WORDS = [
    "all", "are", "can", "and", "the", "https", "http", "co", "in", "this", "what", "so",
    "we", "me", "just", "was", "you", "that", "an", "of", "it", "to", "is", "my", "all",
    "very", "from", "99u", "our", "got", "don",
]

# Mean Earth radius in miles used by the great-circle distance.
EARTH_RADIUS_MILES = 3963.1676

# Seed and training share of the hash-based train/test split.
SPLIT_SEED = 17
TRAIN_PERCENT = 60

# A term enters a topic's vocabulary when it occurs at least this many times in training rows.
MIN_TERM_COUNT = 4

# Regularisation and step counts of the text classifiers.
TEXT_REG = 0.01
SVM_TEXT_STEPS = 100

# Step count and regularisation of the tabular gradient-descent models.
TABULAR_STEPS = 10
TABULAR_SVM_REG = 0.01

# Largest model or lookup table (in rows) that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000

# Largest number of presets or categories pulled to the driver to build column expressions.
CONFIG_ROW_LIMIT = 10_000


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, sinks and saved models: the session's checkpoint dir.

    On a cluster this must name storage every executor can reach. It is read from
    ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local-mode session
    without either gets a fresh temporary folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = None
    getter = getattr(sc, "getCheckpointDir", None)
    if getter is not None:
        root = getter()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session without a setting gets a fresh folder of its own; a
        # cluster session must name shared storage, so it is never given a local default.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder; "
            "eventlens keeps checkpoints, sinks and models there."
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work root (not created yet)."""
    return f"{work_root(spark)}/eventlens/{name}-{uuid.uuid4().hex[:12]}"
