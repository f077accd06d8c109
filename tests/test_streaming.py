"""Streams over a feed folder that grows between runs: output equals the batch result and a
restart neither repeats nor loses rows."""

import collections
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.operators.presets import load_presets
from eventlens.operators.text_models import train_text_models
from eventlens.plans import registry
from eventlens.plans.registry import saved_models, text_models
from eventlens.schemas import POSTS
from eventlens.sources.posts import flatten_posts, scan_posts, stream_posts
from eventlens.sources.tables import read_table, table_path
from eventlens.streaming.alerts import follow_alerts, read_window_counts, start_live_monitor, start_window_counts
from eventlens.streaming.ingest import ingest, merge_batch, read_post_table
from eventlens.streaming.jobs import stream_posts_to_table
from eventlens.streaming.monitor import monitor_alerts, run_monitor, start_monitor


@pytest.fixture(scope="module")
def feed_parts(small_dir, tmp_path_factory):
    table = pq.read_table(table_path(small_dir, "posts")).sort_by("received_at")
    folder = tmp_path_factory.mktemp("feed")
    n = table.num_rows
    bounds = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(3)]
    return folder, parts


def _add(folder, parts, upto):
    for i in range(upto):
        path = folder / f"posts-{i:03d}.parquet"
        if not path.exists():
            pq.write_table(parts[i], path)


def test_monitor_restart_equals_batch(spark, small_dir, feed_parts, tmp_path):
    folder, parts = feed_parts
    model_path = saved_models(spark, small_dir)
    monitors = [p for p in load_presets(read_table(spark, small_dir, "topic_presets")) if p.mode == "monitor"]
    sink, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    _add(folder, parts, 2)
    first = run_monitor(spark, str(folder), model_path, monitors, sink, ckpt, max_files_per_trigger=1).count()
    _add(folder, parts, 3)
    alerts = run_monitor(spark, str(folder), model_path, monitors, sink, ckpt, max_files_per_trigger=1)
    got = collections.Counter(tuple(r) for r in alerts.select("preset", "post_id", "received_at").collect())
    batch = monitor_alerts(scan_posts(spark, small_dir), monitors, text_models(spark, small_dir))
    expected = collections.Counter(tuple(r) for r in batch.select("preset", "post_id", "received_at").collect())
    assert got == expected and sum(got.values()) >= first


def test_monitor_keeps_running_until_stopped(spark, small_dir, feed_parts, tmp_path):
    folder, (part, *_) = tmp_path / "feed", feed_parts[1]
    folder.mkdir()
    pq.write_table(part.slice(0, 100), folder / "first.parquet")
    monitors = [p for p in load_presets(read_table(spark, small_dir, "topic_presets")) if p.mode == "monitor"]
    models = text_models(spark, small_dir)
    query = start_monitor(stream_posts(spark, str(folder)), models, monitors, str(tmp_path / "alerts"),
                          str(tmp_path / "ckpt"), processingTime="1 second")
    try:
        query.processAllAvailable()
        pq.write_table(part.slice(100), folder / "second.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    found = spark.read.parquet(str(tmp_path / "alerts")).select("preset", "post_id", "received_at")
    posts = flatten_posts(spark.read.schema(POSTS).parquet(str(folder)))
    expected = monitor_alerts(posts, monitors, models).select("preset", "post_id", "received_at")
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_flat_stream_and_ingest_restart(spark, small_dir, feed_parts, tmp_path):
    folder, parts = feed_parts
    _add(folder, parts, 3)
    table, ckpt = str(tmp_path / "posts"), str(tmp_path / "ckpt")
    ingest(spark, str(folder), table, ckpt, max_files_per_trigger=1)
    ingest(spark, str(folder), table, ckpt, max_files_per_trigger=1)
    stored = read_post_table(spark, table)
    raw = scan_posts(spark, small_dir)
    earliest = raw.groupBy("post_id").agg(F.min("received_at").alias("received_at"))
    assert stored.count() == stored.select("post_id").distinct().count() == earliest.count()
    assert stored.select("post_id", "received_at").exceptAll(earliest).count() == 0
    flat = stream_posts_to_table(spark, str(folder), str(tmp_path / "flat"), str(tmp_path / "ckpt2"),
                                 max_files_per_trigger=1)
    assert flat.exceptAll(raw).count() == 0 and raw.exceptAll(flat).count() == 0


def test_an_earlier_delivery_that_arrives_later_replaces_the_stored_one(spark, small_dir, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    feed = pq.read_table(table_path(small_dir, "posts")).sort_by("received_at")
    seen, again = set(), []
    for post_id in feed["post_id"].to_pylist():
        again.append(post_id in seen)
        seen.add(post_id)
    # Repeated deliveries come first, the first deliveries in two parts after them.
    firsts = feed.filter([not a for a in again])
    parts = [firsts.slice(firsts.num_rows // 2), firsts.slice(0, firsts.num_rows // 2), feed.filter(again)]
    table, ckpt = str(tmp_path / "posts"), str(tmp_path / "ckpt")
    raw = scan_posts(spark, small_dir)
    earliest = {(r.post_id, r.first) for r in raw.groupBy("post_id").agg(F.min("received_at").alias("first")).collect()}
    for i, part in enumerate(reversed(parts)):
        pq.write_table(part, folder / f"{i}.parquet")
        ingest(spark, str(folder), table, ckpt)
    generations = {p.name for p in (tmp_path / "posts").glob("created_day=*/generation=*")}
    assert len(generations) > 1
    # A replay of the last batch finds what it found before.
    merge_batch(spark.read.schema(POSTS).parquet(str(folder / "2.parquet")), 2, table)
    stored = [(r.post_id, r.received_at) for r in read_post_table(spark, table).collect()]
    assert len(stored) == len(earliest) and set(stored) == earliest


def _all_monitors(spark, small_dir):
    return [p for p in load_presets(read_table(spark, small_dir, "topic_presets")) if p.mode == "monitor"]


def test_live_monitor_alerts_once_across_restarts_and_files_out_of_order(spark, small_dir, feed_parts, tmp_path):
    folder, (early, middle, late) = tmp_path / "feed", feed_parts[1]
    folder.mkdir()
    monitors, models, work = _all_monitors(spark, small_dir), text_models(spark, small_dir), str(tmp_path / "work")
    # The last run brings an old part and everything once more.
    for i, parts in enumerate([[late], [middle], [early, late, middle]]):
        for j, part in enumerate(parts):
            pq.write_table(part, folder / f"{i}-{j}.parquet")
        for query in start_live_monitor(stream_posts(spark, str(folder), 1), models, monitors, work, availableNow=True):
            query.awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{work}/alerts").select("preset", "post_id").collect()]
    batch = monitor_alerts(scan_posts(spark, small_dir), monitors, models)
    assert len(got) == len(set(got)) > 0
    assert set(got) == {(r.preset, r.post_id) for r in batch.collect()}


def test_alert_windows_equal_batch_counts_across_a_restart(spark, small_dir, feed_parts, tmp_path):
    folder, parts = tmp_path / "feed", feed_parts[1]
    folder.mkdir()
    monitors, model_path = _all_monitors(spark, small_dir), saved_models(spark, small_dir)
    sink, counts = str(tmp_path / "accepted"), str(tmp_path / "counts")
    for i, part in enumerate(parts):
        pq.write_table(part, folder / f"{i}.parquet")
        run_monitor(spark, str(folder), model_path, monitors, sink, str(tmp_path / "scoring"))
        start_window_counts(follow_alerts(spark, sink), counts, str(tmp_path / "counting"),
                            availableNow=True).awaitTermination()
    expected = collections.defaultdict(list)
    for r in monitor_alerts(scan_posts(spark, small_dir), monitors, text_models(spark, small_dir)).collect():
        if r.created_at and r.received_at - r.created_at <= timedelta(hours=36):
            start = r.created_at - timedelta(minutes=r.created_at.minute % 10, seconds=r.created_at.second,
                                             microseconds=r.created_at.microsecond)
            expected[r.preset, start, start + timedelta(minutes=10)].append(r.post_id)
    got = read_window_counts(spark, counts).collect()
    assert {tuple(r)[:3]: (r.alerts, r.posts) for r in got} == {k: (len(v), len(set(v))) for k, v in expected.items()}
    assert len(got) == len(expected) > 0


def test_monitors_start_with_the_last_models_when_labels_were_added(spark, small_dir, tmp_path, monkeypatch):
    lines = read_table(spark, small_dir, "labeled_lines")
    lines.where("line_id % 9 = 0").write.parquet(str(tmp_path / "labeled_lines.parquet"))
    monkeypatch.setattr(registry, "train_text_models", lambda rows: train_text_models(rows, models=("nb",)))
    _, first = registry.train_and_save(spark, str(tmp_path))
    lines.where("line_id % 9 = 1").write.mode("append").parquet(str(tmp_path / "labeled_lines.parquet"))
    assert registry.latest_models(spark, str(tmp_path)).endswith(first)
    assert not registry.saved_models(spark, str(tmp_path)).endswith(first)
