"""Cross-validation and retraining, compared with classifiers fitted by plain NumPy."""

import collections
import hashlib

import numpy as np
import pytest

from eventlens.config import MIN_TERM_COUNT, SVM_TEXT_STEPS, TEXT_REG
from eventlens.functions import text as tx
from eventlens.operators.text_models import TextModels
from eventlens.plans import experiments
from eventlens.plans.registry import examples
from eventlens.sources.posts import distinct_posts, scan_posts
from eventlens.sources.tables import read_table
from eventlens.sources.versions import newest


def _bucket(text, n):
    return int(hashlib.md5(f"17:{text}".encode()).hexdigest()[:8], 16) % n


def _presence(rows, place):
    x = np.zeros((len(rows), len(place)))
    for i, (terms, _) in enumerate(rows):
        x[i, [place[t] for t in terms if t in place]] = 1
    return x


def _raw_scores(train, test):
    """Log-odds or margins of ``test`` by model; rows are (terms, label)."""
    if not train:
        return {m: np.zeros(len(test)) for m in ("lr", "nb", "svm")}
    n = collections.Counter(t for terms, _ in train for t in terms)
    place = {t: i for i, t in enumerate(sorted(t for t in n if n[t] >= MIN_TERM_COUNT))}
    x, y, z = _presence(train, place), np.array([r[1] for r in train]), _presence(test, place)
    counts = [x[y == c].sum(0) for c in (0, 1)]
    log_prob = [np.log((c + 1) / (c.sum() + len(place))) for c in counts]
    nb = np.log(((y == 1).sum() + 1) / ((y == 0).sum() + 1)) + z @ (log_prob[1] - log_prob[0])
    svm, lr, sign = np.zeros(len(place)), np.zeros(len(place)), 2 * y - 1
    for t in range(1, SVM_TEXT_STEPS + 1):
        wrong = sign * (x @ svm) < 1
        svm = svm * (1 - TEXT_REG / t ** 0.5) + (sign * wrong) @ x / len(y) / t ** 0.5
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ lr)))
        curve = (x.T * (p * (1 - p))) @ x / len(y) + TEXT_REG * np.eye(len(place))
        lr = lr - np.linalg.solve(curve, (p - y) @ x / len(y) + TEXT_REG * lr)
    return {"lr": z @ lr, "nb": nb, "svm": z @ svm}


def _check(row, train, test, raw):
    labels = np.array([label for _, label in test], dtype=float)
    said = raw[row.model] > 0
    cells = [int(((labels == a) & (said == b)).sum()) for a, b in ((1, True), (0, True), (1, False), (0, False))]
    near = int((np.abs(raw[row.model]) < 0.004).sum()) if row.model == "lr" and train else 0
    assert (row.train_rows, row.test_rows) == (len(train), len(test))
    assert all(abs(a - b) <= near for a, b in zip((row.tp, row.fp, row.fn, row.tn), cells)), row
    assert row.precision == (row.tp / (row.tp + row.fp) if row.tp + row.fp else None)
    assert row.recall == (row.tp / (row.tp + row.fn) if row.tp + row.fn else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_fold_is_judged_by_models_of_the_others(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = collections.defaultdict(list)
    for r in examples(spark, base).collect():
        rows[r.topic].append((r.terms, r.label, _bucket(r.text, 5)))
    found = experiments.cross_validate_models(spark, base).collect()
    topics = {r.topic for r in read_table(spark, base, "labeled_lines").collect()}
    assert len(found) == len(topics) * 15 == len({(r.topic, r.fold, r.model) for r in found})
    scores = {}
    for r in found:
        train = [(t, y) for t, y, f in rows[r.topic] if f != r.fold]
        test = [(t, y) for t, y, f in rows[r.topic] if f == r.fold]
        if (r.topic, r.fold) not in scores:
            scores[r.topic, r.fold] = _raw_scores(train, test)
        _check(r, train, test, scores[r.topic, r.fold])


def test_labels_against_all_models_are_reviewed(spark, small_dir):
    rows = collections.defaultdict(list)
    for r in examples(spark, small_dir).collect():
        rows[r.topic].append((r.terms, r.label, r.text))
    sure, near = {}, set()
    for topic, own in rows.items():
        for fold in range(5):
            test = [r for r in own if _bucket(r[2], 5) == fold]
            raw = _raw_scores([r[:2] for r in own if _bucket(r[2], 5) != fold], [r[:2] for r in test])
            for i, (_, _, text) in enumerate(test):
                labels = [y for _, y, t in own if t == text]
                said = {bool(raw[m][i] > 0) for m in raw}
                if abs(raw["lr"][i]) < 0.004:
                    near.add((topic, text))
                if len(set(labels)) == 2 or said == {labels[0] == 0}:
                    sure[topic, text] = (sum(y == 1 for y in labels), sum(y == 0 for y in labels),
                                         "conflict" if len(set(labels)) == 2 else "contradicted",
                                         pytest.approx(1 / (1 + np.exp(-raw["nb"][i]))))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in experiments.review_labels(spark, small_dir).collect()}
    assert len(found) > 0 and {k for k in found.keys() ^ sure.keys()} <= near
    assert all(found[k] == sure[k] for k in found.keys() & sure.keys())


def test_retrained_models_saw_the_answers_and_are_saved(spark, small_dir, tmp_path):
    train, test, answers = collections.defaultdict(list), collections.defaultdict(list), {}
    for r in examples(spark, small_dir).where("is_train").collect():
        train[r.topic, "lines"].append((r.terms, r.label))
        train[r.topic, "lines+feed"].append((r.terms, r.label))
    for r in read_table(spark, small_dir, "feed_labels").orderBy("label_id").collect():
        if r.is_event is not None:
            answers[r.post_id, r.topic] = float(r.is_event)
    posts = distinct_posts(scan_posts(spark, small_dir)).fillna("", "text").withColumn("terms", tx.terms("text"))
    by_id = {r.post_id: r for r in posts.select("post_id", "text", "terms").collect()}
    for (post_id, topic), label in answers.items():
        if post_id in by_id:
            held_out = _bucket(by_id[post_id].text, 100) >= 60
            (test[topic] if held_out else train[topic, "lines+feed"]).append((by_id[post_id].terms, label))
    found = experiments.retrain_with_feed_labels(spark, small_dir, str(tmp_path)).collect()
    topics = {r.topic for r in read_table(spark, small_dir, "labeled_lines").collect()}
    assert {(r.topic, r.model, r.trained_on) for r in found} == {
        (t, m, v) for t in topics for m in ("lr", "nb", "svm") for v in ("lines", "lines+feed")}
    for r in found:
        rows = train[r.topic, r.trained_on]
        _check(r, rows, test[r.topic], _raw_scores(rows, test[r.topic]))
    saved = TextModels.load(spark, newest(spark, str(tmp_path)))
    assert {r.topic for r in saved.meta.collect()} == topics and saved.vocabulary.count() > 0
