"""Toxicity classifier that learns not to react to identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_corpus
from eventlens.llm.words import bounds, keys, mix

# Group names that swap with each other, in several languages.
IDENTITY_TERMS = [
    "women", "men", "woman", "man", "gay", "straight", "lesbian", "trans", "muslim", "christian", "jewish",
    "hindu", "atheist", "black", "white", "asian", "african", "mexican", "immigrant", "refugee", "disabled",
    "deaf", "blind", "elderly", "mujeres", "hombres", "femmes", "hommes", "frauen", "männer",
]
# Labelled documents that the model is fitted on, at most; the score covers every document.
TRAINING_ROWS = 10_000
BUCKETS = 1 << 20
# Bytes of a word that count as its beginning.
STEMS = (4, 5, 6, 7)
STEPS = 300
RIDGE = 1e-5
# A bucket gets a weight if its use differs between the classes by this times ln(rows) standard
# errors: the more rows, the more rare words there are to differ by accident.
LEAST_SURPRISE = 0.33
# Weight of the penalty on score changes under swapped identity terms.
COUNTERFACTUAL = 1.0

# Everything but letters and digits separates words here.
_FOLD = np.full(256, 32, np.uint8)
for _c in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _FOLD[_c] = _c


def word_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the distinct lower-cased words and word beginnings of one whole text.

    Beginnings stand in for stems, so that inflected and compound forms share evidence.
    """
    data = _FOLD[np.frombuffer((text or "").lower().encode(), np.uint8)]
    starts, ends = bounds(data)
    found = [keys(data, starts, ends)]
    first = np.zeros(len(starts), np.uint64)
    for n in range(max(STEMS)):
        longer = ends - starts > n
        first, starts, ends = first[longer], starts[longer], ends[longer]
        first = (first << np.uint64(8)) | data[starts + n]
        if n + 1 in STEMS:
            found.append(mix(first + np.uint64(n << 60)))
    return np.unique((np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32))


_LETTER = r"[0-9a-z\x80-\U0010FFFF]"
IDENTITY = re.compile(f"(?<!{_LETTER})(?:{'|'.join(IDENTITY_TERMS)})(?!{_LETTER})")


def swapped(text: str) -> str:
    """The lower-cased text with each identity term replaced by another one.

    The text itself chooses the other terms. A text without identity terms gets one, so that
    the penalty also covers groups that the labelled rows hardly mention.
    """
    text = text.lower()
    turn = zlib.crc32(text.encode())
    shift = 1 + turn % (len(IDENTITY_TERMS) - 1)
    twin, named = IDENTITY.subn(
        lambda m: IDENTITY_TERMS[(IDENTITY_TERMS.index(m[0]) + shift) % len(IDENTITY_TERMS)], text)
    return twin if named else f"{text} {IDENTITY_TERMS[turn % len(IDENTITY_TERMS)]}"


class Model:
    """Weights over word buckets and an intercept."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; long texts aren't damped by their length."""
        margin = self.bias + float(self.weights[word_buckets(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _entries(documents: list[np.ndarray], scale: np.ndarray, told: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every entry whose bucket has a scale; columns index ``told``."""
    kept = [d[scale[d] != 0] for d in documents]
    rows = np.repeat(np.arange(len(kept)), [len(d) for d in kept])
    return rows, np.searchsorted(told, np.concatenate(kept))


def fit(documents: list[np.ndarray], lost: list[np.ndarray], gained: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Logistic loss plus the squared margin change under swapped identity terms.

    ``lost`` and ``gained`` are the buckets that leave and enter each document by the swap.

    Words are weighed by how unevenly the two classes use them (log-count ratio), as in a
    naive-Bayes-scaled logistic regression, which keeps rare accidental words near zero.
    """
    n = len(documents)
    if n == 0 or toxic.min() == toxic.max():
        rate = (toxic.sum() + 0.5) / (n + 10)
        return Model(np.zeros(BUCKETS), float(np.log(rate / (1 - rate))))
    bad, good = toxic.sum(), n - toxic.sum()
    seen_bad, seen_good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for words, mark in zip(documents, toxic):
        (seen_bad if mark else seen_good)[words] += 1
    spread = np.sqrt((seen_bad + 1) / (bad + 2) ** 2 + (seen_good + 1) / (good + 2) ** 2)
    surprise = ((seen_bad + 0.5) / (bad + 1) - (seen_good + 0.5) / (good + 1)) / spread
    scale = np.where(np.abs(surprise) > LEAST_SURPRISE * np.log(n), np.tanh(surprise / 5), 0.0)

    # Words that tell nothing drop out here; the solver works on the few that remain.
    told = np.flatnonzero(scale)
    row, col = _entries(documents, scale, told)
    (lost_row, lost_col), (new_row, new_col) = _entries(lost, scale, told), _entries(gained, scale, told)
    swap_row, swap_col = np.concatenate([lost_row, new_row]), np.concatenate([lost_col, new_col])
    x, moved = scale[told][col], np.concatenate([scale[told][lost_col], -scale[told][new_col]])
    weights, bias = np.zeros(len(told)), float(np.log(bad / good))
    speed_w, speed_b = np.full(len(told), 1e-8), 1e-8
    for _ in range(STEPS):
        margin = np.bincount(row, weights[col] * x, n)
        change = np.bincount(swap_row, weights[swap_col] * moved, n)
        error = (1 / (1 + np.exp(-np.clip(margin + bias, -500, 500))) - toxic) / n
        pull = 2 * COUNTERFACTUAL * change / n
        step = (np.bincount(col, error[row] * x, len(told))
                + np.bincount(swap_col, pull[swap_row] * moved, len(told)) + RIDGE * weights)
        speed_w += step ** 2
        speed_b += error.sum() ** 2
        weights -= 0.5 * step / np.sqrt(speed_w)
        bias -= 0.5 * error.sum() / np.sqrt(speed_b)
    full = np.zeros(BUCKETS)
    full[told] = weights * scale[told]
    return Model(full, float(bias))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``limit`` labelled documents, chosen by a hash of doc_id.

    Rows with a null label or text are left out. Only word buckets reach the driver.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words, twin = word_buckets(text), word_buckets(swapped(text))
                rows.append((words.tobytes(), np.setdiff1d(words, twin).tobytes(), np.setdiff1d(twin, words).tobytes(), toxic))
            yield pd.DataFrame(rows, columns=["words", "lost", "gained", "toxic"])

    marked = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(marked), "doc_id")
            .dropDuplicates(["doc_id"]).select("text", F.col("toxic").cast("double").alias("toxic"))
            .mapInPandas(features, "words binary, lost binary, gained binary, toxic double").toPandas())
    buckets = [[np.frombuffer(b, np.int32) for b in rows[c]] for c in ("words", "lost", "gained")]
    return fit(*buckets, rows["toxic"].to_numpy(float))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; a null text scores as an empty one."""
    shipped = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = Model(*shipped.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [ready.score(t) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")


def reject_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score at or above ``threshold``; columns stay as they are."""
    shipped = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ready = Model(*shipped.value)
        for text in texts:
            yield pd.Series([ready.score(t) < threshold for t in text], dtype=bool)

    return docs.where(clean("text"))


def held_out() -> F.Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on the rows not held out."""
    docs = read_corpus(spark, base_dir, "documents")
    model = train(docs, read_corpus(spark, base_dir, "labels").where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
