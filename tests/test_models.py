import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.operators.linear import HingeSteps, LogisticSteps, fit_blocks, fit_text_hinge_gd, fit_text_logistic
from eventlens.operators.naive_bayes import class_priors, fit_text_naive_bayes, naive_bayes_linear
from eventlens.operators.text_models import TextModels, train_text_models
from eventlens.plans.text import score_rows

# Presence vectors over three terms: label 1 rows [1,0,1], [0,0,1], [1,0,1]; label 0 rows
# [1,1,0], [0,1,0].
VECTORS = [([0, 2], 1.0), ([2], 1.0), ([0, 2], 1.0), ([0, 1], 0.0), ([1], 0.0)]
TERMS = ["aaa", "bbb", "ccc"]


@pytest.fixture()
def toy(spark):
    examples = spark.createDataFrame([(i, "t", lab, True) for i, (_, lab) in enumerate(VECTORS)],
                                     "line_id long, topic string, label double, is_train boolean")
    vocab = spark.createDataFrame([("t", w, i) for i, w in enumerate(TERMS)], "topic string, term string, idx int")
    pairs = spark.createDataFrame([("t", lab, i) for idx, lab in VECTORS for i in idx],
                                  "topic string, label double, idx int")
    return examples, vocab, pairs


def test_naive_bayes_fixture(spark, toy):
    examples, vocab, pairs = toy
    nb = {(r.label, r.term): (r.prior, r.prob) for r in fit_text_naive_bayes(examples, vocab, pairs).collect()}
    assert nb[(0, "aaa")][0] == pytest.approx(3 / 7) and nb[(1, "aaa")][0] == pytest.approx(4 / 7)
    assert [nb[(0, w)][1] for w in TERMS] == pytest.approx([1 / 3, 1 / 2, 1 / 6])
    assert [nb[(1, w)][1] for w in TERMS] == pytest.approx([3 / 8, 1 / 8, 1 / 2])
    weights, biases = naive_bayes_linear(fit_text_naive_bayes(examples, vocab, pairs), class_priors(examples))
    w = {r.term: r.weight for r in weights.collect()}
    b = biases.first().bias
    for present, expected in ((["aaa", "ccc"], 9 / 11), (["bbb"], 1 / 4)):
        raw = b + sum(w[t] for t in present)
        assert 1 / (1 + math.exp(-raw)) == pytest.approx(expected)


def _two_topic_lists(spark, seed=5):
    rng = np.random.default_rng(seed)
    rows, mats = [], {}
    sizes = {"a": 6, "b": 4}
    line = 0
    for topic, d in sizes.items():
        X = (rng.random((30, d)) < 0.4).astype(float)
        y = ((X @ rng.normal(size=d) + rng.normal(scale=0.5, size=30)) > 0).astype(float)
        mats[topic] = (X, y)
        for x, lab in zip(X, y):
            rows.append((line, topic, float(lab), [int(i) for i in np.flatnonzero(x)]))
            line += 1
    lists = spark.createDataFrame(rows, "line_id long, topic string, label double, indices array<int>")
    offsets = spark.createDataFrame([("a", 0, 6, 30), ("b", 6, 4, 30)], "topic string, offset int, size int, n long")
    return lists, offsets, mats


def test_logistic_matches_newton_per_topic(spark):
    lists, offsets, mats = _two_topic_lists(spark)
    w = fit_text_logistic(lists, offsets, 10, 2, 0.01)
    for topic, (X, y), (lo, hi) in (("a", mats["a"], (0, 6)), ("b", mats["b"], (6, 10))):
        v = np.zeros(X.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-(X @ v)))
            grad = X.T @ (p - y) / len(y) + 0.01 * v
            hess = (X.T * (p * (1 - p))) @ X / len(y) + 0.01 * np.eye(len(v))
            v -= np.linalg.solve(hess, grad)
        assert np.allclose(w[lo:hi], v, rtol=1e-4, atol=1e-6)


def test_hinge_steps_match_numpy_per_topic(spark):
    lists, offsets, mats = _two_topic_lists(spark)
    w = fit_text_hinge_gd(lists, offsets, 10, 100, 0.01)
    for (X, y), (lo, hi) in ((mats["a"], (0, 6)), (mats["b"], (6, 10))):
        v = np.zeros(X.shape[1]); sg = 2 * y - 1
        for t in range(1, 101):
            s = 1 / math.sqrt(t); act = sg * (X @ v) < 1
            g = -(sg[act][:, None] * X[act]).sum(0) / len(y)
            v = v * (1 - s * 0.01) - s * g
        assert np.allclose(w[lo:hi], v, atol=1e-12)


def test_topics_in_several_blocks_get_the_same_weights(spark):
    lists, offsets, _ = _two_topic_lists(spark)
    for solver in (HingeSteps(0.01, 25), LogisticSteps(0.01, 1000, 1e-10)):
        whole, parts = (fit_blocks(lists, offsets, 10, solver, rows_per_block=n) for n in (30, 12))
        assert np.abs(whole).min() > 0 and np.allclose(parts, whole, atol=1e-8)


def test_more_steps_need_no_more_jobs(spark):
    """Gradients stay on the executors, so what reaches the driver doesn't grow with the steps."""
    lists, offsets, _ = _two_topic_lists(spark)
    jobs = []
    for steps in (2, 40):
        spark.sparkContext.setJobGroup(f"{steps} steps", "")
        fit_text_hinge_gd(lists, offsets, 10, steps, 0.01)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{steps} steps")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def _synthetic_lines(spark):
    # Made-up labelled posts with repeated topic words so every topic gets a vocabulary.
    pos = ["huge sale today at the mall", "flash sale discount deal", "deal deal discount sale now",
           "mall discount weekend sale", "sale sale price drop deal"]
    neg = ["quiet evening at home", "weather report rain today", "reading a book tonight",
           "home cooking evening dinner", "rain again evening walk"]
    rows, i = [], 0
    for rep in range(6):
        for t in pos:
            rows.append((i, "sale", f"1|||{t} {rep}----")); i += 1
        for t in neg:
            rows.append((i, "sale", f"0|||{t} {rep}----")); i += 1
    rows.append((i, "sale", "not a labelled line"))
    return spark.createDataFrame(rows, "line_id long, topic string, line string")


def test_saved_bundle_scores_like_the_trained_one(spark, tmp_path):
    models, examples = train_text_models(_synthetic_lines(spark), svm_steps=20)
    meta = {r.model: r for r in models.meta.collect()}
    assert meta["nb"].malformed == 1 and meta["nb"].vocab_size > 0
    path = str(tmp_path / "bundle")
    models.save(path)
    loaded = TextModels.load(spark, path)
    test = examples.where(~F.col("is_train"))
    before = {(r.line_id, r.model): r.score for r in score_rows(models, test, ["line_id", "label"]).collect()}
    after = {(r.line_id, r.model): r.score for r in score_rows(loaded, test, ["line_id", "label"]).collect()}
    assert before.keys() == after.keys() and len(before) > 0
    for k in before:
        assert after[k] == pytest.approx(before[k], abs=1e-12)
    examples.unpersist()


def test_logistic_weights_minimise_the_stated_objective(spark, small_dir):
    """The gradient of (1/n) sum log(1 + exp(-(2y-1) w.x)) + 0.005 |w|^2 vanishes at the
    fitted weights, so each weight is within |gradient| / 0.01 of the unique minimum."""
    import numpy as np

    from eventlens.plans import text

    weights = text.train_logistic(spark, small_dir).toPandas()
    vocab = text.vocabulary(spark, small_dir).toPandas()
    points = text.labeled_points(spark, small_dir).toPandas()
    for topic, rows in points[points["is_train"]].groupby("topic"):
        terms = vocab[vocab["topic"] == topic].sort_values("idx")["term"]
        w = weights[weights["topic"] == topic].set_index("term").loc[terms, "weight"].to_numpy()
        x = np.zeros((len(rows), len(terms)))
        for r, idx in enumerate(rows["indices"]):
            x[r, list(idx)] = 1.0
        y = rows["label"].to_numpy()
        grad = x.T @ (1.0 / (1.0 + np.exp(-(x @ w))) - y) / len(y) + 0.01 * w
        assert np.abs(grad).max() / 0.01 < 1e-6
