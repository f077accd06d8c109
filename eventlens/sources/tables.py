"""Parquet table access with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables read as configuration (a handful of rows); never spread.
CONFIG_TABLES = {"topic_presets"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema (never inferred).

    A data table that arrives in fewer splits than the session has task slots (one file
    with one row group, say) is spread round-robin over all slots, so the per-row text work
    that follows uses every core. A large input already has more splits than slots and is
    left as it is: no shuffle is added at scale.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
    if name in CONFIG_TABLES:
        return df
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        df = df.repartition(slots)
    return df
