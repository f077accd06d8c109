"""Streaming jobs run over a feed folder until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.config import fresh_dir
from eventlens.operators.presets import Preset, load_presets
from eventlens.operators.text_models import TextModels
from eventlens.plans.registry import latest_models, text_models
from eventlens.schemas import FLAT_POSTS
from eventlens.sources.posts import distinct_posts, scan_posts, stream_posts
from eventlens.sources.tables import read_table, table_path
from eventlens.streaming.alerts import (FIRST_ALERTS, follow_alerts, read_window_counts, start_live_monitor,
                                        start_window_counts)
from eventlens.streaming.ingest import ingest, read_post_table
from eventlens.streaming.monitor import monitor_scores, run_monitor
from eventlens.streaming.sinks import read_sink, run_available

# The traffic alert sink accepts English posts with these keywords, scored by the traffic
# naive Bayes model.
TRAFFIC_KEYWORDS = ("traffic incident", "jam", "collision", "interstate", "detour")


def stream_posts_to_table(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten the feed into a Parquet file sink (exactly-once through its commit log)."""
    stream = stream_posts(spark, source_dir, max_files_per_trigger)
    run_available(stream.writeStream.format("parquet").option("path", out_dir)
                  .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return spark.read.schema(FLAT_POSTS).parquet(out_dir)


def stream_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-posts")
    return stream_posts_to_table(spark, table_path(base_dir, "posts"), f"{work}/table", f"{work}/checkpoint")


def ingest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    work = fresh_dir(spark, "ingest")
    ingest(spark, table_path(base_dir, "posts"), f"{work}/table", f"{work}/checkpoint")
    return read_post_table(spark, f"{work}/table")


def _monitors(spark, base_dir, local: bool) -> list[Preset]:
    ps = [p for p in load_presets(read_table(spark, base_dir, "topic_presets")) if p.mode == "monitor"]
    return [p for p in ps if (p.has_circle or p.has_box) == local]


def stream_event_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitors without a place filter, over the whole feed read as a stream."""
    path = latest_models(spark, base_dir)
    work = fresh_dir(spark, "monitor")
    alerts = run_monitor(spark, table_path(base_dir, "posts"), path, _monitors(spark, base_dir, local=False),
                         f"{work}/alerts", f"{work}/checkpoint")
    return alerts.select("preset", "post_id", "received_at", "text")


def stream_geo_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitors restricted to a circle or a box, over the whole feed read as a stream."""
    path = latest_models(spark, base_dir)
    work = fresh_dir(spark, "geo-monitor")
    alerts = run_monitor(spark, table_path(base_dir, "posts"), path, _monitors(spark, base_dir, local=True),
                         f"{work}/alerts", f"{work}/checkpoint")
    return alerts.select("preset", "post_id", "received_at", "text", "miles")


def live_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per monitor and post, over the whole feed read as a stream."""
    work, stream = fresh_dir(spark, "live-monitor"), stream_posts(spark, table_path(base_dir, "posts"))
    models = TextModels.load(spark, latest_models(spark, base_dir))
    monitors = _monitors(spark, base_dir, local=False) + _monitors(spark, base_dir, local=True)
    for query in start_live_monitor(stream, models, monitors, work, availableNow=True):
        query.awaitTermination()
    return read_sink(spark, f"{work}/alerts", FIRST_ALERTS)


def monitor_alert_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts and posts of each monitor by ten minutes of writing time, over the whole feed."""
    work, feed = fresh_dir(spark, "alert-windows"), table_path(base_dir, "posts")
    monitors = _monitors(spark, base_dir, local=False) + _monitors(spark, base_dir, local=True)
    run_monitor(spark, feed, latest_models(spark, base_dir), monitors, f"{work}/accepted", f"{work}/scoring")
    start_window_counts(follow_alerts(spark, f"{work}/accepted"), f"{work}/counts", f"{work}/counting",
                        availableNow=True).awaitTermination()
    return read_window_counts(spark, f"{work}/counts")


def stream_alert_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """English traffic posts accepted by the traffic naive Bayes model, appended exactly once."""
    path = latest_models(spark, base_dir)
    preset = Preset("traffic_nb_alerts", "traffic", "monitor", TRAFFIC_KEYWORDS, ("en",), False,
                    None, None, None, None, None, "nb", None)
    work = fresh_dir(spark, "alert-sink")
    alerts = run_monitor(spark, table_path(base_dir, "posts"), path, [preset], f"{work}/alerts", f"{work}/checkpoint")
    return alerts.select("post_id", "received_at", "text")


def batch_event_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill: score each stored post once per monitor whose gates it passes."""
    models = text_models(spark, base_dir)
    posts = distinct_posts(scan_posts(spark, base_dir))
    s = monitor_scores(posts, _monitors(spark, base_dir, local=False), models)
    return s.select("preset", "post_id", "score", "prediction")
