"""Events, stories and tuned thresholds, compared with plain Python over the accepted posts."""

import collections
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from eventlens.operators.presets import load_presets
from eventlens.plans import alerts, labeling
from eventlens.plans.registry import text_models
from eventlens.plans.text import LR_GRID, SVM_GRID
from eventlens.sources.posts import scan_posts
from eventlens.sources.tables import read_table
from eventlens.sources.versions import newest


def _events(rows, first_hour):
    """{(preset, first hour, end): (posts, reporters, usual)} of (preset, user, hour) rows."""
    people = collections.defaultdict(set)
    for preset, user, hour in rows:
        people[preset, hour] |= {user} - {None}
    usual = {(p, h): sum(len(people.get((p, h - 24 * d), ())) for d in range(1, 8)) for p, h in people}
    busy = {k for k, s in usual.items() if len(people[k]) >= 2 and 7 * len(people[k]) > s
            and (7 * len(people[k]) - s) ** 2 > 63 * s and k[1] - first_hour >= 168}
    found = {}
    for preset, hour in busy:
        if (preset, hour - 1) in busy:
            continue
        end = hour
        while (preset, end) in busy:
            end += 1
        own = [(u, h) for p, u, h in rows if p == preset and hour <= h < end]
        found[preset, hour, end] = (len(own), len({u for u, _ in own} - {None}),
                                    pytest.approx(sum(usual[preset, h] for h in range(hour, end)) / 7))
    return found


def test_busy_hours_against_plain_counts(spark):
    # Invented reports: a few people most days at eight, then crowds; one account writes a lot.
    rows = [("a", u, 24 * d + 8) for d in range(12) for u in range(1 + d % 3)]
    rows += [("a", u, 24 * 9 + h) for h in (8, 9, 11) for u in range(12)] + [("a", 1, 24 * 10 + 3)] * 50
    rows += [("b", u, 24 * 2 + 8) for u in range(30)] + [("b", None, 24 * 8)] * 9 + [("b", 5, 24 * 8), ("b", 6, 24 * 8)]
    busy = alerts.busy_hours(spark.createDataFrame(rows, "preset string, user_id long, hour long"), 3).collect()
    hours = {(p, h) for p, start, end in _events(rows, 3) for h in range(start, end)}
    assert {(r.preset, r.hour) for r in busy} == hours and len(hours) >= 4
    assert len({(r.preset, r.event) for r in busy}) == len(_events(rows, 3))


def test_events_and_stories_of_the_feed(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    accepted = alerts.accepted_posts(spark, base).withColumn("second", F.unix_seconds("created_at")).collect()
    first = scan_posts(spark, base).agg(F.unix_seconds(F.min("created_at"))).first()[0] // 3600
    expected = _events([(r.preset, r.user_id, r.second // 3600) for r in accepted], first)
    found = alerts.detect_events(spark, base).withColumns(
        {c: F.unix_seconds(c) / 3600 for c in ("started_at", "ended_at")}).collect()
    assert {(r.preset, r.started_at, r.ended_at): (r.posts, r.reporters, r.usual) for r in found} == expected

    stories = collections.defaultdict(list)
    for r in accepted:
        own = re.sub(r"(?i)https?://[^ \t\r\n]*", "", re.sub(r"^(?:RT @[^\s:]+: )+", "", r.text))
        stories[r.preset, " ".join(re.findall(r"\w+", own.lower()))].append(r)
    digest = alerts.alert_digest(spark, base).collect()
    assert len(digest) == len(stories) < len(accepted)
    for r in digest:
        posts = sorted(stories[r.preset, r.story], key=lambda p: (p.created_at, p.post_id))
        assert (r.posts, r.accounts) == (len(posts), len({p.user_id for p in posts} - {None}))
        assert (r.first_post_id, r.text, r.first_at, r.last_at) == (
            posts[0].post_id, posts[0].text, posts[0].created_at, posts[-1].created_at)


def test_story_folds_retweets_and_links(spark):
    texts = ["RT @ann: RT @bob: Fire, at Main St! http://t.co/1", "fire at main st", "FIRE at HTTPS://x.y/z?a main_st", "RT @a b: c", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r.s for r in rows.select(alerts.story(F.col("t")).alias("s")).collect()] == [
        "fire at main st", "fire at main st", "fire at main_st", "rt a b c", ""]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_tuned_thresholds_have_the_best_f1(spark, data_dir, tmp_path, folder):
    base = f"{data_dir}/{folder}"
    presets = read_table(spark, base, "topic_presets")
    monitors = [p for p in load_presets(presets) if p.mode == "monitor" and p.model in ("lr", "svm")]
    judged = labeling.judge_monitors(scan_posts(spark, base), read_table(spark, base, "feed_labels"), monitors,
                                     text_models(spark, base)).collect()

    def cells(preset, threshold, tunes):
        out = collections.Counter()
        for r in judged:
            side = int(hashlib.md5(f"17:{r.text or ''}".encode()).hexdigest()[:8], 16) % 100 < 60
            if r.preset == preset and side == tunes:
                out[r.is_event, r.score is not None and r.score > threshold] += 1
        return out[True, True], out[False, True], out[True, False]

    found = {r.preset: r for r in alerts.tune_monitors(spark, base, str(tmp_path)).collect()}
    assert set(found) == {p.preset for p in monitors} != set()
    for p in monitors:
        old = p.threshold if p.threshold is not None else {"lr": 0.5, "svm": 0.0}[p.model]

        def rank(t):
            tp, fp, fn = cells(p.preset, t, True)
            return 2 * tp / (2 * tp + fp + fn) if tp else 0.0, -round(abs(t - old), 6), t

        best, row = max({*(LR_GRID if p.model == "lr" else SVM_GRID), old}, key=rank), found[p.preset]
        assert (row.old_threshold, row.new_threshold) == (old, best)
        for t, shown in ((old, (row.old_precision, row.old_recall)), (best, (row.new_precision, row.new_recall))):
            tp, fp, fn = cells(p.preset, t, False)
            assert shown == (tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None)
    written = spark.read.parquet(newest(spark, str(tmp_path)))
    assert written.columns == presets.columns and written.count() == presets.count()
    assert {r.preset: r.threshold for r in written.collect() if r.preset in found} == {
        k: r.new_threshold for k, r in found.items()}
