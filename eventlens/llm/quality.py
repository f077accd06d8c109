"""Document quality from weak rules: votes, estimated accuracies and a posterior."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_corpus, stored
from eventlens.llm.words import SPACE, bounds, keys, windows

# Each rule votes "bad" at or beyond the first bound, "good" up to the second, else abstains.
RULES = {
    "few_words": ("-n_words", -50, -80),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.1, 0.02),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.3, 0.1),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.3, 0.1),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.4, 0.1),
    "shouting": ("n_exclaims / greatest(n_words, 1)", 0.2, 0.05),
    "bare_symbols": ("n_bare / greatest(n_words, 1)", 0.15, 0.03),
    "marks": ("n_marks / greatest(word_chars, 1)", 0.12, 0.07),
    "word_length": ("abs(word_chars / greatest(n_words, 1) - 6)", 4, 2),
}
# Prior share of good documents and accuracy of a rule before any evidence.
PRIOR_GOOD = 0.8
PRIOR_ACCURACY = 0.8
ROUNDS = 200

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[65:91] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_exclaims", "n_bare", "n_marks"]


def count_text(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one whole text; a null text counts as empty."""
    raw = (text or "").encode()
    data = np.frombuffer(raw, np.uint8)
    starts, ends = bounds(data)
    if not len(starts):
        return (0,) * len(COUNTS)
    triples = windows(keys(data, starts, ends), 3)
    _, which, times = np.unique(triples, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[which] > 1)
    repeated = np.zeros(len(starts), bool)
    for i in range(3):
        repeated[twice + i] = True
    lines = [line for line in raw.split(b"\n") if line.strip(b" \t\n\r\x0b\f")]
    letters = np.concatenate([[0], np.cumsum(LETTERS[data])])
    return (len(starts), int(np.count_nonzero(~SPACE[data] & ((data & 0xC0) != 0x80))),
            int(np.count_nonzero(SYMBOLS[data])), len(lines) - len(set(lines)),
            int(np.count_nonzero(repeated)), len(lines), int(np.count_nonzero(CAPITALS[data])),
            raw.count(b"!"), int(np.count_nonzero(letters[ends] == letters[starts])),
            int(np.count_nonzero(~SPACE[data] & ~LETTERS[data])))


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, COUNTS...) of (doc_id, text), in one pass over the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([count_text(t) for t in batch["text"]], columns=COUNTS, dtype="int64")
            counts.insert(0, "doc_id", batch["doc_id"])
            yield counts

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def estimate(votes: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of "good" per vote pattern, and (rule, class, vote) probabilities, by EM.

    ``votes`` holds -1, 0 or 1 per pattern and rule; ``weight`` says how many documents share
    the pattern. An abstention is a vote of its own kind, so it carries evidence too. Pseudo
    counts hold the rules to being better than chance while there is little evidence.
    """
    kinds = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    ahead = PRIOR_ACCURACY - 0.5
    pseudo = 10.0 * np.array([[0.5 + ahead, 0.5, 0.5 - ahead], [0.5 - ahead, 0.5, 0.5 + ahead]])
    bad, good = (votes == -1).sum(axis=1), (votes == 1).sum(axis=1)
    posterior = np.where(bad == 0, 0.95, np.where(2 * bad >= good, 0.05, 0.4))
    for _ in range(ROUNDS):
        share = (10 * PRIOR_GOOD + weight @ posterior) / (10 + weight.sum())
        seen = np.stack([np.einsum("p,prk->rk", weight * q, kinds) for q in (1 - posterior, posterior)], axis=1)
        chance = (seen + pseudo) / (seen + pseudo).sum(axis=2, keepdims=True)
        logs = np.einsum("prk,rck->pc", kinds, np.log(chance)) + np.log([1 - share, share])
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -700, 700)))
        if np.abs(posterior - before).max(initial=0) < 1e-9:
            break
    return posterior, chance


def judge_quality(counts: DataFrame) -> DataFrame:
    """Add ``quality``, the posterior probability that a document is good, to text counts.

    The rules' vote patterns are counted over all documents. There are at most 3 to the number
    of rules patterns, whatever the corpus, so the estimation and the broadcast stay small.
    """
    votes = [F.when(F.expr(f"{value} >= {bad}"), -1).when(F.expr(f"{value} <= {good}"), 1).otherwise(0)
             for value, bad, good in RULES.values()]
    voted = counts.withColumn("_votes", F.concat_ws(",", *votes))
    patterns = voted.groupBy("_votes").count().orderBy("_votes").toPandas()
    table = np.array([p.split(",") for p in patterns["_votes"]], int).reshape(-1, len(RULES))
    patterns["quality"] = estimate(table, patterns["count"].to_numpy(float))[0]
    judged = counts.sparkSession.createDataFrame(
        patterns[["_votes", "quality"]], "_votes string, quality double")
    return voted.join(F.broadcast(judged), "_votes").drop("_votes")


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts, the fixed base rules and the posterior verdict for every document."""
    counts = stored(text_counts(read_corpus(spark, base_dir, "documents")), "counts")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (judge_quality(counts).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= 0.5))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "quality"))
