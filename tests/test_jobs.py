"""Jobs over the small scale tables, compared with straightforward Python over the same rows."""

import collections
import math
import re

import pyarrow.parquet as pq
import pytest

from eventlens.plans import corpus, pages, posts, text
from eventlens.sources.tables import table_path

STOP = set("all are can and the https http co in this what so we me just was you that an of is it my "
           "to our very got from don 99u".split())


def _words(t):
    return set(re.findall(r"[^\W]+", t.lower())) if t else set()


def _match(t, keywords):
    w = _words(t)
    return any(all(x in w for x in re.findall(r"[^\W]+", k.lower())) for k in keywords)


def _miles(la1, lo1, la2, lo2):
    if (la1, lo1) == (la2, lo2):
        return 0.0
    r = math.radians
    c = math.sin(r(la1)) * math.sin(r(la2)) + math.cos(r(la1)) * math.cos(r(la2)) * math.cos(r(lo2) - r(lo1))
    return 3963.1676 * math.acos(max(-1.0, min(1.0, c)))


@pytest.fixture(scope="module")
def feed(small_dir):
    rows = pq.read_table(table_path(small_dir, "posts")).to_pylist()
    presets = pq.read_table(table_path(small_dir, "topic_presets")).to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: r["received_at"]):
        first.setdefault(r["post_id"], r)
    return rows, presets, first


def test_filter_keywords(spark, small_dir, feed):
    rows, presets, _ = feed
    expected = collections.Counter((p["preset"], r["post_id"]) for p in presets for r in rows
                                   if _match(r["text"], p["keywords"]))
    got = collections.Counter((r.preset, r.post_id) for r in posts.filter_keywords(spark, small_dir).collect())
    assert got == expected


def test_collection_funnel_and_corpora(spark, small_dir, feed):
    _, presets, first = feed
    got = {r.preset: r for r in posts.topic_preset_counts(spark, small_dir).collect()}
    collected = {r.topic: [] for r in posts.collect_topic_corpora(spark, small_dir).collect()}
    for r in posts.collect_candidates(spark, small_dir).collect():
        collected.setdefault(r.topic, []).append(r)
    for p in (p for p in presets if p["mode"] == "collect"):
        s1 = [r for r in first.values() if r["lang"] in p["languages"]]
        s2 = [r for r in s1 if not r["is_retweet"]] if p["exclude_retweets"] else s1
        s3 = [r for r in s2 if _match(r["text"], p["keywords"])]
        s4 = s3
        if p["center_lat"] is not None:
            def near(r):
                c = (r["coordinates"] or {}).get("coordinates") or []
                return len(c) >= 2 and _miles(c[1], c[0], p["center_lat"], p["center_lon"]) <= p["radius_miles"]
            s4 = [r for r in s3 if near(r)]
        g = got[p["preset"]]
        assert (g.total, g.lang_ok, g.not_retweet, g.keyword, g.in_circle, g.kept) == (
            len(first), len(s1), len(s2), len(s3), len(s4), min(len(s4), p["max_posts"]))
        newest = sorted(s4, key=lambda r: (r["created_at"], r["post_id"]), reverse=True)[:p["max_posts"]]
        ranked = sorted(collected.get(p["topic"], []), key=lambda r: r.rank)
        assert [r.post_id for r in ranked] == [r["post_id"] for r in newest]


def test_word_counts_and_top_words(spark, small_dir, feed):
    _, _, first = feed
    c = collections.Counter()
    for r in first.values():
        t = (r["text"] or "").replace("\r", " ").lower()
        c.update(w for w in re.findall(r"[^\W]+", t) if len(w) >= 3 and re.search("[a-z]", w) and w not in STOP)
    assert {r.term: r.n for r in posts.word_counts(spark, small_dir).collect()} == dict(c)
    top = [(r.rank, r.term, r.n) for r in posts.top_words(spark, small_dir).orderBy("rank").collect()]
    expected = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    assert top == [(i + 1, t, n) for i, (t, n) in enumerate(expected)]


def test_cap_recent_posts(spark, small_dir, feed):
    _, _, first = feed
    newest = sorted(first.values(), key=lambda r: (r["created_at"], r["post_id"]), reverse=True)[:200]
    got = [r.post_id for r in posts.cap_recent_posts(spark, small_dir).orderBy("rank").collect()]
    assert got == [r["post_id"] for r in newest]


def test_confusion_counts_sum_to_test_rows(spark, small_dir):
    counts = {r.topic: r for r in text.confusion_counts(spark, small_dir).collect()}
    split = text.train_test_split(spark, small_dir)
    tests = collections.Counter(r.topic for r in split.collect() if not r.is_train)
    for topic, r in counts.items():
        assert r.tp + r.fp + r.fn + r.tn == r.n == tests[topic]


def test_compare_models_laws(spark, small_dir):
    rows = text.compare_rows(spark, small_dir).collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[(r.topic, r.model)].append(r)
    for (topic, model), rs in by.items():
        sizes = {r.tp + r.fp + r.fn + r.tn for r in rs}
        assert len(sizes) == 1
        if model != "nb":
            rs.sort(key=lambda r: r.threshold)
            assert rs[0].tp + rs[0].fp >= rs[1].tp + rs[1].fp


def test_metrics_report_lines(spark, small_dir):
    for r in text.metrics_report(spark, small_dir).collect():
        parts = r.line.split("\t")
        assert parts[:2] == [r.topic, r.model] and len(parts) == 6
        for name, value in (("accuracy", r.accuracy), ("precision", r.precision), ("recall", r.recall)):
            field = [p for p in parts if p.startswith(name + "=")][0].split("=")[1]
            assert field == ("null" if value is None else f"{value:.6f}")


def test_corpus_jobs(spark, small_dir):
    recs = corpus.raw_corpus_roundtrip(spark, small_dir).collect()
    dd = corpus.dedupe_corpus_text(spark, small_dir).collect()
    per_topic = collections.Counter(r.topic for r in recs)
    copies = collections.Counter()
    for r in dd:
        copies[r.topic] += r.copies
    assert copies == per_topic


def test_page_jobs_run(spark, small_dir):
    areas = pages.page_model_areas(spark, small_dir).collect()
    assert {(r.variant, r.model) for r in areas} == {
        ("raw", "lr"), ("scaled", "lr"), ("scaled_cat", "lr"), ("raw", "svm"), ("raw", "nb")}
