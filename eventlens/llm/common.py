"""Helpers shared by the corpus operators: tables, stored intermediates and global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.config import fresh_dir

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# monotonically_increasing_id keeps the partition above this bit and the row below it.
PARTITION_BIT = 33


def read_corpus(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return the table read back.

    This cuts the lineage: a lost executor costs a re-read of files that every node sees.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows 0, 1, ... in ``order`` as column ``name``, without a one-task sort.

    Rows are range-partitioned and sorted, each partition numbers its own rows, and a table
    with one row per partition supplies the offsets. The numbered rows are stored once, so a
    repeated task cannot see other range bounds.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    local = stored(ranged.withColumn(name, F.monotonically_increasing_id()), "positions")
    part = F.shiftright(name, PARTITION_BIT)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    # One row per partition: small by construction.
    joined = local.join(F.broadcast(offsets), part == F.col("_part"))
    row = F.col(name).bitwiseAND((1 << PARTITION_BIT) - 1)
    return joined.withColumn(name, row + F.col("_offset")).drop("_part", "_offset")
