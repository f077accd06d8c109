"""Streams that follow a monitor's alerts: each post once, and counts by time of writing.

A monitor appends one alert for every accepted delivery. The streams here read that sink as it
grows. What they remember about posts and windows lies in Spark's state store; for long runs
choose the RocksDB store (``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.presets import Preset
from eventlens.operators.text_models import TextModels
from eventlens.streaming.monitor import ALERTS, start_monitor
from eventlens.streaming.sinks import read_sink, write_batch

WINDOW = "10 minutes"
# Deliveries later than this after the post was written don't count.
LATEST = "36 hours"

FIRST_ALERTS = T.StructType([f for f in ALERTS.fields if f.name in ("preset", "post_id", "text")])
POST_COUNTS = T.StructType([
    T.StructField("preset", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("alerts", T.LongType()),
])


def follow_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The alerts in a monitor's sink as a stream; the sink may still be empty."""
    path = spark._jvm.org.apache.hadoop.fs.Path(sink_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.readStream.schema(ALERTS).option("recursiveFileLookup", "true").parquet(sink_dir)


def start_first_alerts(alerts: DataFrame, out_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Append the first alert of each monitor and post, however late another delivery comes."""
    first = alerts.dropDuplicates(["preset", "post_id"]).select("preset", "post_id", "text")
    writer = first.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_live_monitor(posts: DataFrame, models: TextModels, monitors: list[Preset], work_dir: str,
                       **trigger) -> list[StreamingQuery]:
    """Watch a stream of flat posts and append one alert per monitor and post to ``work_dir``/alerts.

    Both queries run until they are stopped; ``trigger`` is what ``DataStreamWriter.trigger``
    takes. With ``availableNow=True`` they end with the available posts. Started again with
    the same ``work_dir``, they go on where they stopped.
    """
    scoring = start_monitor(posts, models, monitors, f"{work_dir}/accepted", f"{work_dir}/scoring", **trigger)
    if trigger.get("availableNow"):
        scoring.awaitTermination()
    alerts = follow_alerts(posts.sparkSession, f"{work_dir}/accepted")
    return [scoring, start_first_alerts(alerts, f"{work_dir}/alerts", f"{work_dir}/first", **trigger)]


def start_window_counts(alerts: DataFrame, out_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Count alerts by monitor, window of writing time and post.

    Counting by post keeps the state spread out when one monitor has most alerts. Each micro-batch
    writes the counts that it raised. A window's state is released once the watermark, ``LATEST``
    behind the newest post, has passed its end.
    """
    counts = (alerts.where(F.col("received_at") <= F.col("created_at") + F.expr(f"INTERVAL {LATEST}"))
              .withWatermark("created_at", LATEST)
              .groupBy("preset", "post_id", F.window("created_at", WINDOW).alias("window"))
              .agg(F.count(F.lit(1)).alias("alerts"))
              .select("preset", "post_id", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "alerts"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, out_dir)))
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(preset, window_start, window_end, alerts, posts) as far as counted; counts only rise."""
    window = ["preset", "window_start", "window_end"]
    latest = read_sink(spark, out_dir, POST_COUNTS).groupBy(*window, "post_id").agg(F.max("alerts").alias("alerts"))
    return latest.groupBy(*window).agg(F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("posts"))
