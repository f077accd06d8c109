import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.operators.linear import fit_dense_gd, fit_dense_gd_many
from eventlens.plans.pages import (category_index_table, feature_stats, feature_set_comparison, fit_naive_bayes_pages, standardized,
                                   train_logistic_gd, with_slot_array)
from eventlens.sources.pages import FEATURES, rejected_pages, typed_pages, with_fields


def _line(fields):
    return "\t".join(f'"{f}"' for f in fields)


def _features(vals):
    return [str(v) for v in vals] + ["0"] * (22 - len(vals))


# Made-up page records: '?' markers, a negative value, a constant column, a '?' category
# and a 28-field line (stray tab inside the content field).
ROWS = [
    (0, _line(["a", "1", '{""t"":""x""}', "news", *_features([1, -2, 5]), "1"])),
    (1, _line(["b", "2", "y", "?", *_features(["?", 0, 5]), "0"])),
    (2, _line(["c", "3", "z", "news", *_features([2, 2, 5]), "1"])),
    (3, '"d"\t"4"\t"has\ttab"\t"arts"\t' + "\t".join(['"1"'] * 22) + '\t"0"'),
]


@pytest.fixture()
def site(spark):
    return spark.createDataFrame(ROWS, "line_no long, line string")


def test_fields_and_typed_rows(site):
    f = {r.line_no: r for r in with_fields(site).collect()}
    assert f[0].n_fields == 27 and f[3].n_fields == 28
    assert f[0].fields[2] == "{t:x}"
    typed = {r.line_no: r for r in typed_pages(site).collect()}
    assert set(typed) == {0, 1, 2}
    assert typed[1].category == "?" and typed[1].f0 == 0.0 and typed[0].f1 == -2.0 and typed[0].label == 1


def test_summary_and_standardised(site):
    p = typed_pages(site)
    s = {r.feature: r for r in feature_stats(p, FEATURES[:3]).collect()}
    assert (s["f0"].mean, s["f0"].min, s["f0"].max, s["f0"].variance, s["f0"].nonzero) == (1, 0, 2, 1, 2)
    assert (s["f1"].mean, s["f1"].variance, s["f1"].nonzero) == (0, 4, 2)
    assert (s["f2"].variance, s["f2"].nonzero) == (0, 3)
    df, z = standardized(p, FEATURES[:3])
    got = {r.line_no: [r[c] for c in z] for r in df.select("line_no", *z).collect()}
    assert got == {0: [0.0, -1.0, 0.0], 1: [-1.0, 0.0, 0.0], 2: [1.0, 1.0, 0.0]}


def test_one_hot_keeps_every_slot(site):
    p = typed_pages(site)
    assert {r.category: r.idx for r in category_index_table(p).collect()} == {"?": 0, "news": 1}
    got = {r.line_no: r.slots for r in with_slot_array(p).collect()}
    assert got == {0: [0.0, 1.0], 1: [1.0, 0.0], 2: [0.0, 1.0]}


def test_naive_bayes_pages_closed_form(site):
    prior, prob = fit_naive_bayes_pages(typed_pages(site))
    assert np.allclose(prior, [2 / 5, 3 / 5])
    c1 = np.zeros(22); c1[0], c1[1], c1[2] = 3, 2, 10
    assert np.allclose(prob[1], (c1 + 1) / (c1.sum() + 22))


def test_gradient_steps_match_numpy(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(40, 4)); y = (rng.random(40) < 0.5).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(d), float(l)) for (a, b, c, d), l in zip(X, y)],
                               "a double, b double, c double, d double, label double")
    got = fit_dense_gd_many(df, "label", {"lr": (["a", "b", "c", "d"], "logistic", 0.0),
                                          "svm": (["a", "b", "c", "d"], "hinge", 0.01)}, 10)
    for name, loss, reg in (("lr", "logistic", 0.0), ("svm", "hinge", 0.01)):
        w = np.zeros(4)
        for t in range(1, 11):
            s = 1 / math.sqrt(t); m = X @ w
            if loss == "logistic":
                g = ((1 / (1 + np.exp(-m)) - y)[:, None] * X).mean(0)
            else:
                sg = 2 * y - 1; g = (np.where(sg * m < 1, -sg, 0)[:, None] * X).mean(0)
            w = w * (1 - s * reg) - s * g
        assert np.allclose(got[name], w, atol=1e-10)


def test_fixture_step_weights(spark):
    # Label 1: [1,0,1], [0,0,1], [1,0,1]; label 0: [1,1,0], [0,1,0].
    rows = [(1.0, 0.0, 1.0, 1.0), (0.0, 0.0, 1.0, 1.0), (1.0, 0.0, 1.0, 1.0), (1.0, 1.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    lr = fit_dense_gd(df, ["a", "b", "c"], "label", "logistic", 10, 0.0)
    svm = fit_dense_gd(df, ["a", "b", "c"], "label", "hinge", 10, 0.01)
    assert np.allclose(lr, [0.2467, -0.8431, 1.0591], atol=1e-4)
    assert np.allclose(svm, [0.0309, -1.1659, 1.0570], atol=1e-4)


def test_slots_for_more_categories_than_columns_allow(spark):
    n = 12_000
    rows = spark.range(n).selectExpr("id as line_no", "format_string('c%05d', id) as category")
    found = with_slot_array(rows).where("line_no in (0, 7, 11999)").selectExpr(
        "line_no", "size(slots) as n", "array_position(slots, 1.0D) - 1 as at", "aggregate(slots, 0.0D, (a, b) -> a + b) as total")
    assert sorted(map(tuple, found.collect())) == [(i, n, i, 1.0) for i in (0, 7, 11999)]


@pytest.mark.parametrize("n, kinds", [(60, 5), (12_000, 11_000)])
def test_experiment_takes_any_number_of_categories(spark, tmp_path, n, kinds):
    # Made-up page records: the label follows the first feature and, weakly, the category.
    rng = np.random.default_rng(4)
    kind, x = np.arange(n) % kinds, rng.integers(0, 9, n)
    y = (x + kind % 3 + rng.integers(0, 4, n) > 6).astype(int)
    lines = [(i, _line(["u", "1", "t", f"c{k:05d}", *_features([a]), b])) for i, (k, a, b) in enumerate(zip(kind, x, y))]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(str(tmp_path / "site_lines.parquet"))
    found = train_logistic_gd(spark, str(tmp_path)).where("variant = 'scaled_cat'").orderBy("position").toPandas()["weight"]

    def scaled(column):
        return (column - column.mean()) / column.std(ddof=1)

    sizes = np.bincount(kind, minlength=kinds)
    sd = np.sqrt(sizes * (n - sizes) / n / (n - 1))
    z, w, slots = scaled(x), 0.0, np.zeros(kinds)
    for t in range(1, 11):
        margin = z * w + (slots / sd)[kind] - (slots / sd) @ sizes / n
        off = (1 / (1 + np.exp(-margin)) - y) / t ** 0.5
        w -= off @ z / n
        slots -= (np.bincount(kind, off, kinds) - off.sum() * sizes / n) / sd / n
    assert len(found) == kinds + 22 and np.allclose(found[:kinds], slots, atol=1e-8)
    assert np.allclose(found[kinds:], [w] + [0] * 21, atol=1e-8)
    margin = z * w + (slots / sd)[kind] - (slots / sd) @ sizes / n
    shown = {(r.variant, r.model): r for r in feature_set_comparison(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert shown["scaled_cat", "lr"].tp == int(((margin > 0) & (y == 1)).sum())


def test_rejected_lines_keep_their_text(spark):
    # Made-up lines of two fields.
    lines = spark.createDataFrame([(1, '"a"\t"b"'), (1, '"a"\t"b"')], "line_no long, line string")
    assert [tuple(r) for r in rejected_pages(lines).collect()] == [(1, 2, '"a"\t"b"')] * 2
