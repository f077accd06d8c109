"""The post feed: batch scan, streaming source and flattening.

Posts arrive nested (author struct, GeoJSON-like point with longitude first). Every later
stage works on the flat form, so batch and streaming inputs share all downstream code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.schemas import POSTS
from eventlens.sources.tables import read_table

FLAT_COLUMNS = [
    "post_id", "created_at", "received_at", "user_id", "screen_name",
    "text", "lang", "is_retweet", "lat", "lon",
]


def _coord(i: int) -> Column:
    pts = F.col("coordinates.coordinates")
    return F.when(F.size(pts) >= 2, F.get(pts, i))


def flatten_posts(raw: DataFrame) -> DataFrame:
    """One flat row per delivered row; text passes byte for byte.

    ``lon`` is ``coordinates[0]`` and ``lat`` is ``coordinates[1]``; both are NULL when the
    point is missing or has fewer than two values.
    """
    return raw.select(
        "post_id", "created_at", "received_at",
        F.col("user.user_id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        "text", "lang", "is_retweet",
        _coord(1).alias("lat"),
        _coord(0).alias("lon"),
    )


def scan_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat posts from the stored feed, one row per delivered row (repeats included)."""
    return flatten_posts(read_table(spark, base_dir, "posts"))


def read_post_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as an unbounded stream of nested posts with the declared schema.

    ``source`` is a Parquet file or a folder of part files, whatever their names; they are
    picked up oldest first, i.e. in delivery order.
    """
    reader = spark.readStream.schema(POSTS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A plain path must be a folder for a stream; a pattern may match a single file as well.
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def stream_posts(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a flat streaming DataFrame."""
    return flatten_posts(read_post_stream(spark, source, max_files_per_trigger))


def distinct_posts(flat: DataFrame) -> DataFrame:
    """One row per ``post_id``: its earliest delivery.

    Redeliveries carry the same content, so any copy would do for content; keeping the
    earliest makes the choice deterministic (rows equal in post_id and received_at are exact
    copies). Partial aggregation runs before the shuffle, so the shuffle carries at most one
    row per post and map task.
    """
    cols = [c for c in flat.columns if c != "post_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return flat.groupBy("post_id").agg(first.alias("p")).select("post_id", "p.*")


def distinct_deliveries(flat: DataFrame) -> DataFrame:
    """One row per (post_id, received_at); such rows are identical copies."""
    return flat.dropDuplicates(["post_id", "received_at"])
