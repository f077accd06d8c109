"""The next labelling sheet, and monitors judged by hand-made answers."""

import collections
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.functions import text as tx
from eventlens.plans import corpus, labeling, text
from eventlens.operators.presets import load_presets
from eventlens.plans.registry import text_models
from eventlens.sources.labeled import scan_labeled
from eventlens.sources.posts import distinct_posts, scan_posts
from eventlens.sources.tables import read_table
from eventlens.sources.versions import newest
from eventlens.streaming.monitor import monitor_alerts
from test_jobs import _match, _miles


def _one_line(value):
    return re.sub(r"\|{3,}", "|", value.replace("\n", " "))


def test_sheet_holds_every_text_without_a_label(spark, small_dir, tmp_path):
    sheet = labeling.prepare_labeling_round(spark, small_dir, str(tmp_path))
    known = {(r.topic, _one_line(r.text)) for r in text.scan_labeled_text(spark, small_dir).collect()}
    expected = collections.Counter((r.topic, _one_line(r.text)) for r in corpus.records(spark, small_dir).collect() if r.complete)
    rows = sheet.collect()
    assert {(r.topic, r.text): r.copies for r in rows} == {k: n for k, n in expected.items() if k not in known}
    assert len(rows) == len({(r.topic, r.text) for r in rows}) > 0
    assert all(0 <= r.score <= 1 and r.suggested == (r.score > 0.5) for r in rows)

    written = spark.read.text(newest(spark, str(tmp_path)), lineSep="\n").withColumnRenamed("value", "line")
    back = scan_labeled(written.withColumn("line_id", F.monotonically_increasing_id()))
    assert collections.Counter((r.topic, r.text, int(r.label)) for r in back.collect()) == collections.Counter(
        (r.topic, r.text, r.suggested) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monitors_are_judged_by_the_last_answer(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    monitors = [p for p in load_presets(read_table(spark, base, "topic_presets")) if p.mode == "monitor"]
    posts = distinct_posts(scan_posts(spark, base))
    alerted = {(r.preset, r.post_id) for r in monitor_alerts(posts, monitors, text_models(spark, base)).collect()}
    by_id, answers = {r.post_id: r for r in posts.collect()}, {}
    for r in sorted(pq.read_table(f"{base}/feed_labels.parquet").to_pylist(), key=lambda r: r["label_id"]):
        if r["is_event"] is not None:
            answers[r["post_id"], r["topic"]] = r["is_event"]
    found = {r.preset: r for r in labeling.monitor_feed_quality(spark, base).collect()}
    assert set(found) == {p.preset for p in monitors}
    for p in monitors:
        cells, misses = collections.Counter(), 0
        for (post_id, topic), is_event in answers.items():
            post = by_id.get(post_id)
            if topic != p.topic or post is None:
                continue
            if p.has_circle or p.has_box:
                if post.lat is None or post.lon is None:
                    continue
                if p.has_circle and not math.ceil(_miles(post.lat, post.lon, p.center_lat, p.center_lon)) < p.radius_miles:
                    continue
                if p.has_box and not (p.box[0] <= post.lon <= p.box[2] and p.box[1] <= post.lat <= p.box[3]):
                    continue
            cells[is_event, (p.preset, post_id) in alerted] += 1
            misses += is_event and not (post.lang in p.languages and _match(post.text, p.keywords))
        row = found[p.preset]
        assert (row.labelled, row.tp, row.fp, row.fn, row.tn, row.gate_misses) == (
            sum(cells.values()), cells[True, True], cells[False, True], cells[True, False], cells[False, False], misses)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggested_keywords_let_in_what_they_say(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    monitors = [p for p in load_presets(read_table(spark, base, "topic_presets")) if p.mode == "monitor"]
    answers = {}
    for r in sorted(pq.read_table(f"{base}/feed_labels.parquet").to_pylist(), key=lambda r: r["label_id"]):
        if r["is_event"] is not None:
            answers[r["post_id"], r["topic"]] = r["is_event"]
    counts = collections.defaultdict(collections.Counter)
    for post in distinct_posts(scan_posts(spark, base)).withColumn("terms", tx.terms("text")).collect():
        for p in monitors:
            if post.lang not in p.languages or (post.text and _match(post.text, p.keywords)):
                continue
            if (p.has_circle or p.has_box) and (post.lat is None or post.lon is None):
                continue
            if p.has_circle and not math.ceil(_miles(post.lat, post.lon, p.center_lat, p.center_lon)) < p.radius_miles:
                continue
            if p.has_box and not (p.box[0] <= post.lon <= p.box[2] and p.box[1] <= post.lat <= p.box[3]):
                continue
            for term in set(post.terms or ()):
                counts[p.preset, term].update([answers.get((post.post_id, p.topic)), "all"])
    found = {(r.preset, r.term): (r.events, r.others, r.feed_posts) for r in labeling.suggest_keywords(spark, base).collect()}
    assert found == {k: (c[True], c[False], c["all"]) for k, c in counts.items() if c[True]}
    assert found or folder == "odd"
