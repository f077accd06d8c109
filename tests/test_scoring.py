"""Scoring jobs compared with brute force in NumPy over the saved model tables."""

import dataclasses
import math

import numpy as np
import pyarrow.parquet as pq
import regex

from eventlens.operators.presets import load_presets
from eventlens.plans import text
from eventlens.plans.registry import text_models
from eventlens.sources.posts import scan_posts
from eventlens.sources.tables import read_table, table_path
from eventlens.streaming import jobs as streaming
from eventlens.streaming.monitor import monitor_scores

STOP = set("all are can and the https http co in this what so we me just was you that an of is it my "
           "to our very got from don 99u".split())
WORD = regex.compile(r"[\p{L}\p{N}_]+")


def _terms(t):
    if t is None:
        return set()
    runs = WORD.findall(t.replace("\r", " ").lower())
    return {w for w in runs if len(w) >= 3 and regex.search("[a-z]", w) and w not in STOP}


def _models(spark, base):
    """{(topic, model): (bias, {term: weight})} from the trained tables."""
    out = {}
    for m, job in (("lr", text.train_logistic), ("svm", text.train_svm)):
        for r in job(spark, base).collect():
            out.setdefault((r["topic"], m), (0.0, {}))[1][r["term"]] = r["weight"]
    nb = text.train_naive_bayes(spark, base).toPandas()
    for topic, g in nb.groupby("topic"):
        p1 = g[g["label"] == 1].set_index("term")
        p0 = g[g["label"] == 0].set_index("term")
        bias = math.log(p1["prior"].iloc[0]) - math.log(p0["prior"].iloc[0])
        weights = {t: math.log(p1.loc[t, "prob"]) - math.log(p0.loc[t, "prob"]) for t in p1.index}
        out[(topic, "nb")] = (bias, weights)
    return out


def _score(model, raw):
    return raw if model == "svm" else 1.0 / (1.0 + math.exp(-raw))


def test_predict_matches_brute_force(spark, small_dir):
    models = _models(spark, small_dir)
    texts = {r["line_id"]: r["text"] for r in text.scan_labeled_text(spark, small_dir).collect()}
    got = text.predict(spark, small_dir).collect()
    assert got
    for r in got:
        bias, w = models[(r["topic"], r["model"])]
        raw = bias + sum(w.get(t, 0.0) for t in _terms(texts[r["line_id"]]))
        assert math.isclose(r["score"], _score(r["model"], raw), rel_tol=1e-9, abs_tol=1e-12)
        expected = (raw > 0.0) if r["model"] != "lr" else (_score("lr", raw) > 0.5)
        assert r["prediction"] == float(expected)


def test_thresholds_re_decide_the_same_scores(spark, small_dir):
    scores = {(r["line_id"], r["model"]): r["score"] for r in text.predict(spark, small_dir).collect()}
    for r in text.apply_threshold(spark, small_dir).collect():
        assert r["prediction"] == float(scores[(r["line_id"], r["model"])] > r["threshold"])
    labels = {r["line_id"]: (r["topic"], r["label"]) for r in text.predict(spark, small_dir).collect()}
    for r in text.threshold_sweep(spark, small_dir).collect():
        cells = [0, 0, 0, 0]
        for (line_id, model), s in scores.items():
            topic, label = labels[line_id]
            if model == r["model"] and topic == r["topic"]:
                hit = s > r["threshold"]
                cells[(0 if label == 1.0 else 1) + (0 if hit else 2)] += 1
        assert [r["tp"], r["fp"], r["fn"], r["tn"]] == cells


def test_batch_event_scoring_matches_brute_force(spark, small_dir):
    models = _models(spark, small_dir)
    presets = pq.read_table(table_path(small_dir, "topic_presets")).to_pylist()
    monitors = [p for p in presets if p["mode"] == "monitor" and p["center_lat"] is None and p["box"] is None]
    feed = pq.read_table(table_path(small_dir, "posts"), columns=["post_id", "received_at", "text", "lang"]).to_pylist()
    first = {}
    for r in feed:
        if r["post_id"] not in first or r["received_at"] < first[r["post_id"]]["received_at"]:
            first[r["post_id"]] = r
    expected = {}
    for p in monitors:
        entries = [set(WORD.findall(k.lower())) for k in p["keywords"]]
        for post in first.values():
            words = set(WORD.findall(post["text"].lower())) if post["text"] else set()
            if post["lang"] not in p["languages"] or not any(e and e <= words for e in entries):
                continue
            bias, w = models[(p["topic"], p["model"])]
            score = _score(p["model"], bias + sum(w.get(t, 0.0) for t in _terms(post["text"])))
            expected[(p["preset"], post["post_id"])] = (score, int(score > p["threshold"]))
    got = {(r["preset"], r["post_id"]): (r["score"], r["prediction"])
           for r in streaming.batch_event_scoring(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (score, pred) in expected.items():
        assert math.isclose(got[k][0], score, rel_tol=1e-9, abs_tol=1e-12)
        assert got[k][1] == pred
    assert np.isfinite([s for s, _ in got.values()]).all()


def test_models_too_large_to_broadcast_score_alike(spark, small_dir):
    monitors = [p for p in load_presets(read_table(spark, small_dir, "topic_presets")) if p.mode == "monitor"]
    models, posts = text_models(spark, small_dir), scan_posts(spark, small_dir)
    small, large = (monitor_scores(posts, monitors, m).toPandas().sort_values(["preset", "post_id", "received_at"])
                    for m in (models, dataclasses.replace(models, weight_rows=None)))
    assert len(small) and np.allclose(small["score"], large["score"], rtol=1e-9, atol=1e-12)
    rest = [c for c in small.columns if c != "score"]
    assert small[rest].reset_index(drop=True).equals(large[rest].reset_index(drop=True))
