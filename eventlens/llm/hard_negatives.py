"""Hard negatives for contrastive training, by Fagin's threshold algorithm over sorted dimensions."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored

# Components are multiplied by this and rounded down, so scores are whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of its positive's score, and at most all of it.
LEAST_PERCENT = 80

# Vectors whose dimensions are sorted together.
BLOCK_VECTORS = 8192
# Numbers of the anchor vectors that are broadcast together: 8 MB.
ANCHOR_NUMBERS = 1_000_000
# Places that the sorted access takes from every list in its first turn; each turn doubles them.
FIRST_DEPTH = 128

_NOTHING = np.iinfo(np.int64).min


class Block:
    """Candidate vectors with a sorted list for every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rising = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rising, axis=0)

    def scored(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Rows in the order of sorted access, their scores, and the most that any later row can score.

        The sign of an anchor's component says at which end its list is read. Each turn reads all
        lists further down, and every row met for the first time is scored on its whole vector.
        """
        n, seen, start, depth = len(self.ids), np.zeros(len(self.ids), bool), 0, FIRST_DEPTH
        used = np.flatnonzero(anchor)
        falling, weights = anchor[used] > 0, anchor[used]
        while start < n:
            end = min(n, start + depth)
            met = np.zeros(n, bool)
            met[self.rising[n - end:n - start, used[falling]]] = True
            met[self.rising[start:end, used[~falling]]] = True
            rows = np.flatnonzero(met & ~seen) if len(used) else np.arange(n)
            seen |= met
            last = np.where(falling, self.values[n - end, used], self.values[end - 1, used])
            yield rows, self.vectors[rows] @ anchor, int(last @ weights) if len(used) else _NOTHING
            if not len(used):
                return
            start, depth = end, 2 * depth


class Best:
    """The ``k`` highest-scoring rows with a score from ``low`` to ``high``, equal scores by smaller id."""

    def __init__(self, k: int, low: int | None = None, high: int | None = None):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = np.ones(len(scores), bool) if self.high is None else scores <= self.high
        fit &= scores >= self.needed()
        if fit.any():
            scores, ids = np.append(self.scores, scores[fit]), np.append(self.ids, ids[fit])
            if len(scores) > 50 * self.k:
                enough = scores >= np.partition(scores, len(scores) - self.k)[len(scores) - self.k]
                scores, ids = scores[enough], ids[enough]
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]

    def needed(self) -> int:
        """The least score that can still enter; equal ones can, by a smaller id."""
        least = _NOTHING if self.low is None else self.low
        return max(least, int(self.scores[-1])) if len(self.scores) == self.k else least


def search(block: Block, anchor: np.ndarray, allowed: np.ndarray, windows: list[Best]) -> None:
    """Add the block's ``allowed`` rows to the windows of one anchor. The search ends once no row
    that it has not met can reach any window, even by an equal score."""
    if not windows:
        return
    for rows, scores, most in block.scored(anchor):
        chosen = allowed[rows]
        rows, scores = rows[chosen], scores[chosen]
        enough = scores >= min(w.needed() for w in windows)
        for window in windows:
            window.add(scores[enough], block.ids[rows[enough]])
        if most < min(w.needed() for w in windows):
            return


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        for start in range(0, len(batch), BLOCK_VECTORS):
            held.append(batch.iloc[start:start + BLOCK_VECTORS])
            if sum(map(len, held)) >= BLOCK_VECTORS:
                yield _block(held)
                held = []
    if sum(map(len, held)):
        yield _block(held)


def _block(parts: list[pd.DataFrame]) -> Block:
    rows = pd.concat(parts)
    return Block(rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_numpy()))


def _search_all(rows: DataFrame, anchors: DataFrame, windows_of: Callable[[dict], dict[int, Best]],
                same_label: bool) -> DataFrame:
    """(anchor_id, window, score, id): what each task finds for each anchor's windows.

    Anchors go out in groups of bounded size, and each group meets all rows in one pass. A task
    keeps its windows from block to block, so later blocks end their search earlier.
    """
    spark = rows.sparkSession
    dimensions = rows.select(F.max(F.size("vector"))).first()[0] or 1
    groups = -(-anchors.count() * dimensions // ANCHOR_NUMBERS) or 1
    anchors = anchors.withColumn("_group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    found = []
    for group in range(groups):
        shipped = spark.sparkContext.broadcast(anchors.where(F.col("_group") == group).drop("_group").toPandas())

        def run(batches: Iterator[pd.DataFrame], shipped=shipped) -> Iterator[pd.DataFrame]:
            asked = [(a, np.asarray(a["vector"], np.int64), windows_of(a)) for a in shipped.value.to_dict("records")]
            for block in _blocks(batches):
                for a, vector, windows in asked:
                    allowed = (block.labels == a["label"]) == same_label
                    search(block, vector, allowed & (block.ids != a["id"]), list(windows.values()))
            out = [(a["id"], name, score, i) for a, _, windows in asked for name, window in windows.items()
                   for score, i in zip(window.scores.tolist(), window.ids.tolist())]
            yield pd.DataFrame(out, columns=["anchor_id", "window", "score", "id"], dtype="int64")

        found.append(stored(rows.mapInPandas(run, "anchor_id long, window long, score long, id long"), "found"))
    return functools.reduce(DataFrame.unionByName, found)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each anchor's windows over all tasks, numbered from 1 as ``rank``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_numbers(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) of usable rows: each component times ``scale``, rounded down.

    Rows without an id, label or vector, or with a null or non-finite component, are left out. Of
    rows that repeat an id, the one with the smallest label, then vector, counts.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where("id is not null and label is not null and vector is not null").where(finite)
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (usable.select(F.col("id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"),
                                                                        scaled.alias("vector")).alias("_row"))
            .groupBy("id").agg(F.min("_row").alias("_row")).select("id", "_row.label", "_row.vector"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` holds (id, label, vector) with vectors of one length; ``is_anchor`` picks the anchors
    by ``id``. A score is the whole-number inner product with the anchor; equal scores go by
    smaller id. An anchor's positives are its best other rows of the same label. For each of them,
    the negatives are the best rows of another label that score at most as much as the positive and
    at least ``least_percent`` of it; a positive without such rows is not listed.

    Unusable and repeated rows are treated as in :func:`whole_numbers`. Scores must fit 64 bits.
    """
    usable = stored(whole_numbers(rows, scale), "vectors")
    anchors = usable.where(is_anchor)
    alike = stored(_first(_search_all(usable, anchors, lambda a: {0: Best(positives)}, True), positives), "positives")
    found = alike.groupBy("anchor_id").agg(F.collect_list("id").alias("positives"), F.collect_list("score").alias("scores"))

    def windows_of(anchor: dict) -> dict[int, Best]:
        return {int(i): Best(negatives, int(-(-least_percent * s // 100)), int(s))
                for i, s in zip(anchor["positives"], anchor["scores"]) if s >= 0}

    asked = anchors.join(found, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    best = _first(_search_all(usable, asked, windows_of, False), negatives)
    scores = alike.select("anchor_id", F.col("id").alias("window"), F.col("score").alias("positive_score"))
    return best.join(scores, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
