import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.indexing import dense_index
from eventlens.operators.metrics import accuracy, confusion, precision, ranking_areas, recall

SCORES = [0.9, 0.8, 0.7, 0.6, 0.5, 0.3, 0.2, 0.1]
LABELS = [1, 1, 0, 1, 0, 1, 0, 0]


def _df(spark):
    return spark.createDataFrame([("g", s, float(l)) for s, l in zip(SCORES, LABELS)], "g string, score double, label double")


def test_threshold_metrics(spark):
    df = _df(spark).withColumn("pred", (F.col("score") > 0.5).cast("double"))
    r = confusion(df, ["g"], F.col("label"), F.col("pred")).select(
        "tp", "fp", "fn", "tn", accuracy().alias("a"), precision().alias("p"), recall().alias("r")).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (3, 1, 1, 3)
    assert (r.a, r.p, r.r) == (0.75, 0.75, 0.75)


def test_empty_denominators_give_null(spark):
    df = spark.createDataFrame([("g", 0.0, 0.0)], "g string, pred double, label double")
    r = confusion(df, ["g"], F.col("label"), F.col("pred")).select(precision().alias("p"), recall().alias("r")).first()
    assert r.p is None and r.r is None


def test_areas_of_scores_and_hard_predictions(spark):
    r = ranking_areas(_df(spark), ["g"], F.col("score"), F.col("label")).first()
    assert r.roc_area == pytest.approx(0.8125) and r.pr_area == pytest.approx(0.835417, abs=1e-6)
    hard = _df(spark).withColumn("pred", (F.col("score") > 0.5).cast("double"))
    r = ranking_areas(hard, ["g"], F.col("pred"), F.col("label")).first()
    assert r.roc_area == pytest.approx(0.75) and r.pr_area == pytest.approx(0.71875)


def _brute(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l == 1]
    neg = [s for s, l in zip(scores, labels) if l == 0]
    roc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    pts = []
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for x, l in zip(scores, labels) if x >= s and l == 1)
        fp = sum(1 for x, l in zip(scores, labels) if x >= s and l == 0)
        pts.append((tp / len(pos), tp / (tp + fp)))
    area, prev = 0.0, (0.0, pts[0][1])
    for p in pts:
        area += (p[0] - prev[0]) * (p[1] + prev[1]) / 2
        prev = p
    return roc, area


def test_areas_with_many_ties_across_partitions(spark):
    rnd = random.Random(11)
    rows, expected = [], {}
    for g in ("a", "b", "c"):
        scores = [rnd.choice([0.1, 0.2, 0.25, 0.5, 0.7, 0.9, 0.95]) for _ in range(300)]
        labels = [1 if rnd.random() < s else 0 for s in scores]
        rows += [(g, s, float(l)) for s, l in zip(scores, labels)]
        expected[g] = _brute(scores, labels)
    df = spark.createDataFrame(rows, "g string, score double, label double").repartition(5)
    got = {r.g: (r.roc_area, r.pr_area) for r in ranking_areas(df, ["g"], F.col("score"), F.col("label")).collect()}
    for g, (roc, pr) in expected.items():
        assert got[g][0] == pytest.approx(roc) and got[g][1] == pytest.approx(pr)


def test_single_class_gives_null_roc(spark):
    df = spark.createDataFrame([("g", 0.3, 1.0), ("g", 0.6, 1.0)], "g string, score double, label double")
    r = ranking_areas(df, ["g"], F.col("score"), F.col("label")).first()
    assert r.roc_area is None and r.pr_area == pytest.approx(1.0)


def test_dense_index_numbers_each_group_in_code_point_order(spark):
    rnd = random.Random(2)
    words = {f"{chr(rnd.randint(97, 122))}{chr(rnd.randint(97, 400))}{i}" for i in range(500)}
    rows = [(("x" if i % 3 else "y"), w) for i, w in enumerate(sorted(words))]
    df = spark.createDataFrame(rows, "topic string, term string").repartition(6)
    got = {(r.topic, r.term): r.idx for r in dense_index(df, ["topic"], "term").collect()}
    for topic in ("x", "y"):
        terms = sorted((t for tp, t in rows if tp == topic), key=lambda s: s.encode())
        assert [got[(topic, t)] for t in terms] == list(range(len(terms)))
