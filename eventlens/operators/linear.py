"""Linear classifiers without intercept.

* ``fit_text_logistic``: L2-regularised logistic regression; every topic's weights are the minimum of
  ``(1/n) sum log(1 + exp(-(2y-1) w.x)) + reg/2 |w|^2``, found by accelerated gradient steps.
* ``fit_text_hinge_gd``: a linear SVM by a fixed number of full-batch (sub)gradient steps
  ``w <- w (1 - s reg) - s g`` with ``s = 1/sqrt(t)``.
* Both keep a topic's rows in blocks of bounded size on the executors (see ``fit_blocks``). Blocks
  exchange gradients among themselves, so the driver receives every weight once, however many steps
  a fit takes.
* ``fit_dense_gd_many``: the same fixed-step scheme for a handful of dense numeric columns,
  several models fused into one pass per step, with an optional one-of-many feature of any
  width; the driver receives one number per weight and step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Training rows per task of an iterative step over dense columns.
ROWS_PER_STEP_TASK = 250_000

# Most training rows of a block on average, about 100 MB at a dozen indices a row.
ROWS_PER_BLOCK = 2_000_000

# Rows of a block that are turned into margins at a time.
ROWS_AT_ONCE = 50_000

# Exchanges of gradients between two checkpoints.
ROUNDS_PER_JOB = 10

_PACKED = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("places", T.BinaryType()),
                        T.StructField("lengths", T.BinaryType()), T.StructField("signs", T.BinaryType())])


@dataclass(frozen=True)
class Topic:
    """A topic's feature block (``offset``, ``size``), its training rows and the blocks that hold them."""
    offset: int
    size: int
    rows: int
    blocks: range


@dataclass(frozen=True)
class HingeSteps:
    """``steps`` (sub)gradient steps on the hinge loss."""
    reg: float
    steps: int

    def start(self, size: int) -> dict:
        return {"w": np.zeros(size), "t": 0, "done": self.steps < 1}

    def sums(self, rows: list, state: dict) -> np.ndarray:
        return _feature_sums(rows, state["w"], lambda margin, _: np.where(margin < 1.0, -1.0, 0.0))

    def move(self, state: dict, g: np.ndarray) -> dict:
        t = state["t"] + 1
        s = 1.0 / math.sqrt(t)
        return {"w": state["w"] * (1.0 - s * self.reg) - s * g, "t": t, "done": t >= self.steps}


@dataclass(frozen=True)
class LogisticSteps:
    """Accelerated gradient steps on the logistic loss until the gradient is no longer than ``tol``.

    The minimum is then at most ``tol / reg`` away. The first sums bound the loss's curvature: the
    largest row sum of the features' co-occurrence matrix bounds its largest eigenvalue.
    """
    reg: float
    max_iter: int
    tol: float

    def start(self, size: int) -> dict:
        return {"w": np.zeros(size), "ahead": np.zeros(size), "curve": None, "t": 0, "done": self.max_iter < 1}

    def sums(self, rows: list, state: dict) -> np.ndarray:
        if state["curve"] is None:
            return _feature_sums(rows, state["ahead"], lambda _, signs_and_lengths: np.multiply(*signs_and_lengths))
        with np.errstate(over="ignore"):
            return _feature_sums(rows, state["ahead"], lambda margin, _: -1.0 / (1.0 + np.exp(margin)))

    def move(self, state: dict, g: np.ndarray) -> dict:
        if state["curve"] is None:
            return state | {"curve": g.max(initial=0.0) / 4.0 + self.reg}
        g = g + self.reg * state["ahead"]
        w = state["ahead"] - g / state["curve"]
        root = math.sqrt(self.reg / state["curve"])
        t = state["t"] + 1
        return state | {"w": w, "ahead": w + (1.0 - root) / (1.0 + root) * (w - state["w"]), "t": t,
                        "done": t >= self.max_iter or float(np.linalg.norm(g)) <= self.tol}


def _feature_sums(rows: list, w: np.ndarray, slope) -> np.ndarray:
    """Per feature, the sum of sign * slope over the rows that have it."""
    total = np.zeros(len(w))
    for places, lengths, signs in rows:
        row = np.repeat(np.arange(len(lengths)), lengths)
        margin = signs * np.bincount(row, weights=w[places], minlength=len(lengths))
        total += np.bincount(places, weights=(signs * slope(margin, (signs, lengths)))[row], minlength=len(w))
    return total


def _pack(batches):
    """The rows of each block in an Arrow batch as three arrays: indices, their number per row, signs."""
    for pdf in batches:
        for block, rows in pdf.groupby("block"):
            lists = rows["indices"].to_numpy()
            lengths = np.fromiter(map(len, lists), np.int32, len(lists))
            yield pd.DataFrame({"block": [block], "places": [np.concatenate(lists).astype(np.int32).tobytes()],
                                "lengths": [lengths.tobytes()],
                                "signs": [(2 * rows["label"].to_numpy() - 1).astype(np.int8).tobytes()]})


def _unpack(packed) -> list:
    """Packed rows as arrays of about ``ROWS_AT_ONCE`` rows."""
    out, waiting, n = [], [], 0
    for places, lengths, signs in packed:
        waiting.append((np.frombuffer(places, np.int32), np.frombuffer(lengths, np.int32), np.frombuffer(signs, np.int8)))
        n += len(signs)
        if n >= ROWS_AT_ONCE:
            out.append(tuple(map(np.concatenate, zip(*waiting))))
            waiting, n = [], 0
    return out + ([tuple(map(np.concatenate, zip(*waiting)))] if waiting else [])


def _turn(topics: list[Topic], solver):
    """What a block does with the gradient sums that its topic's blocks sent: a step, and new sums.

    Every block of a topic takes the same step, as it adds up the same sums in the same order. The
    only block of a topic takes all steps at once.
    """
    of_block = {b: topic for topic in topics for b in topic.blocks}

    def run(entry):
        block, (rows, mail) = entry
        topic, rows = of_block[block], [part for parts in rows for part in parts]
        mail = sorted(mail, key=lambda m: m[0])
        state = next(state for source, state, _ in mail if source == block)
        sums = [s for _, _, s in mail if s is not None]
        if sums:
            state = solver.move(state, sum(sums) / topic.rows)
        while len(topic.blocks) == 1 and not state["done"]:
            state = solver.move(state, solver.sums(rows, state) / topic.rows)
        if state["done"]:
            return [(block, (block, state, None))]
        new = solver.sums(rows, state)
        return [(b, (block, state if b == block else None, new)) for b in topic.blocks]
    return run


def fit_blocks(lists: DataFrame, offsets: DataFrame, total_size: int, solver,
               rows_per_block: int = ROWS_PER_BLOCK) -> np.ndarray:
    """The weights of all topics over global indices, fitted by ``solver``.

    ``lists``: training rows (line_id, topic, label, indices); ``offsets``: topic, offset, size, n
    (rows). A topic has a block for every ``rows_per_block`` rows; blocks send each other their
    gradient sums through Spark's shuffle.
    """
    topics, names, n_blocks = [], [], 0
    for r in offsets.collect():
        blocks = range(n_blocks, n_blocks + max(1, math.ceil(r["n"] / rows_per_block)))
        topics.append(Topic(r["offset"], r["size"], r["n"], blocks))
        names.append((r["topic"], blocks.start, len(blocks)))
        n_blocks = blocks.stop
    w = np.zeros(total_size)
    if total_size == 0 or not topics:
        return w
    spark = lists.sparkSession
    place = F.broadcast(spark.createDataFrame(names, "topic string, first int, blocks int"))
    block = (F.col("first") + F.pmod(F.xxhash64("line_id"), F.col("blocks"))).cast("int").alias("block")
    rows = (lists.join(place, "topic").select(block, "label", "indices").mapInPandas(_pack, _PACKED).rdd
            .map(lambda r: (r[0], tuple(map(bytes, r[1:])))).groupByKey(n_blocks).mapValues(_unpack)
            .persist(StorageLevel.MEMORY_AND_DISK))
    mail = spark.sparkContext.parallelize(
        [(b, (b, size, None)) for b, size in ((b, t.size) for t in topics for b in t.blocks)], n_blocks)
    mail = mail.mapValues(lambda m: (m[0], solver.start(m[1]), None)).partitionBy(n_blocks)
    turn, several = _turn(topics, solver), any(len(t.blocks) > 1 for t in topics)
    try:
        while True:
            before = mail
            for _ in range(ROUNDS_PER_JOB if several else 1):
                mail = rows.cogroup(mail, numPartitions=n_blocks).flatMap(turn).partitionBy(n_blocks)
            mail.persist(StorageLevel.MEMORY_AND_DISK)
            if several:
                mail.checkpoint()
            working = mail.filter(lambda m: m[1][1] is not None and not m[1][1]["done"]).count()
            before.unpersist()
            if not working:
                break
        firsts = {t.blocks.start: t for t in topics}
        keys = set(firsts)
        for b, fitted in mail.filter(lambda m: m[0] in keys).mapValues(lambda m: m[1]["w"]).collect():
            w[firsts[b].offset:firsts[b].offset + firsts[b].size] = fitted
    finally:
        mail.unpersist()
        rows.unpersist()
    return w


def fit_text_logistic(lists: DataFrame, offsets: DataFrame, total_size: int, n_topics: int,
                      reg: float, max_iter: int = 1000, tol: float = 1e-10) -> np.ndarray:
    """Logistic regression of every topic; returns the coefficient vector over global indices."""
    return fit_blocks(lists, offsets, total_size, LogisticSteps(reg, max_iter, tol))


def fit_text_hinge_gd(lists: DataFrame, offsets: DataFrame, total_size: int, steps: int,
                      reg: float) -> np.ndarray:
    """Fixed-step hinge-loss gradient descent of every topic; the coefficient vector over global indices."""
    return fit_blocks(lists, offsets, total_size, HingeSteps(reg, steps))


@dataclass(frozen=True)
class Slots:
    """A standardised one-of-many feature: a row has 1 in the slot that ``column`` numbers, else 0.

    ``mean`` and ``sd`` hold each slot's mean and standard deviation (0: the slot counts as 0). The
    slots are never spelled out, so a row stays one number long however many there are.
    """
    column: str
    mean: np.ndarray
    sd: np.ndarray

    def per_slot(self, values: np.ndarray) -> np.ndarray:
        return np.divide(values, self.sd, out=np.zeros(len(self.sd)), where=self.sd > 0)

    def margins(self, w: np.ndarray) -> np.ndarray:
        """What a row in each slot adds to the margin under the slots' weights ``w``."""
        scaled = self.per_slot(w)
        return scaled - scaled @ self.mean


_SUMS = T.StructType([T.StructField("model", T.IntegerType()), T.StructField("position", T.IntegerType()),
                      T.StructField("value", T.DoubleType())])


def _dense_partial_gradients(layout, ws):
    """Per-partition gradient sums of several dense models over the same rows.

    ``layout``: (columns, loss, slots or None) per model. Each task multiplies its Arrow batches as
    NumPy matrices and emits its sums as (model, position, value): one per column, one for every
    slot that occurs, and at position -1 the sum of all rows' coefficients. Model -1 counts rows.
    """
    def run(batches):
        sums = [np.zeros(len(cols)) for cols, _, _ in layout]
        in_slot = [np.zeros(len(slots.mean) if slots else 0) for _, _, slots in layout]
        totals, n = np.zeros(len(layout)), 0
        added = [slots.margins(w[:len(slots.mean)]) if slots else None for (_, _, slots), w in zip(layout, ws)]
        for pdf in batches:
            if pdf.empty:
                continue
            y = pdf["_y"].to_numpy(dtype=float)
            n += len(y)
            for k, (cols, loss, slots) in enumerate(layout):
                x = pdf[cols].to_numpy(dtype=float)
                margin = x @ ws[k][len(in_slot[k]):]
                if slots:
                    place = pdf[slots.column].to_numpy(dtype=np.int64)
                    margin = margin + added[k][place]
                if loss == "logistic":
                    with np.errstate(over="ignore"):
                        coef = 1.0 / (1.0 + np.exp(-margin)) - y
                else:
                    sign = 2.0 * y - 1.0
                    coef = np.where(sign * margin < 1.0, -sign, 0.0)
                sums[k] += coef @ x
                totals[k] += coef.sum()
                if slots:
                    in_slot[k] += np.bincount(place, weights=coef, minlength=len(in_slot[k]))
        yield pd.DataFrame({"model": [-1], "position": [0], "value": [float(n)]})
        for k in range(len(layout)):
            used = np.flatnonzero(in_slot[k])
            places = np.concatenate([[-1], used, len(in_slot[k]) + np.arange(len(sums[k]))])
            yield pd.DataFrame({"model": k, "position": places, "value": np.concatenate([[totals[k]], in_slot[k][used], sums[k]])})
    return run


def fit_dense_gd_many(df: DataFrame, label_col: str, specs: dict, steps: int) -> dict:
    """Several fixed-step full-batch gradient descents over the same rows, fused.

    ``specs`` maps a name to ``(columns, loss, reg)`` with ``loss`` either ``"logistic"``
    (gradient (sigmoid(w.x) - y) x) or ``"hinge"`` (gradient -(2y - 1) x where
    (2y - 1) w.x < 1). A fourth entry, ``Slots``, puts a one-of-many feature before the columns.
    Every model starts at zero and takes ``w <- w (1 - s reg) - s g`` with ``s = 1/sqrt(t)``, ``g``
    the mean gradient over all rows. Each step is one pass over the persisted rows: the current
    weights ship with the task, the tasks' gradient sums are added up on the executors, and
    one number per weight reaches the driver.
    """
    names = list(specs)
    for name in names:
        if specs[name][1] not in ("logistic", "hinge"):
            raise ValueError(f"unknown loss {specs[name][1]!r}")
    layout = [(list(specs[name][0]), specs[name][1], specs[name][3] if len(specs[name]) > 3 else None) for name in names]
    needed = dict.fromkeys(c for cols, _, _ in layout for c in cols)
    base = df.select(F.col(label_col).cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in needed],
                     *{slots.column for _, _, slots in layout if slots}).persist()
    # Tasks sized by rows for the repeated passes (narrow coalescing over the cached rows).
    wanted = max(1, math.ceil(base.count() / ROWS_PER_STEP_TASK))
    passes = base.coalesce(wanted) if wanted < base.rdd.getNumPartitions() else base
    weights = [np.zeros(len(cols) + (len(slots.mean) if slots else 0)) for cols, _, slots in layout]
    try:
        for t in range(1, steps + 1):
            s = 1.0 / math.sqrt(t)
            sums = (passes.mapInPandas(_dense_partial_gradients(layout, list(weights)), _SUMS)
                    .groupBy("model", "position").agg(F.sum("value").alias("value")).toPandas())
            n = sums.loc[sums["model"] == -1, "value"].sum()
            for k, name in enumerate(names):
                own = sums[sums["model"] == k]
                g = np.zeros(len(weights[k]) + 1)
                g[own["position"].to_numpy()] = own["value"].to_numpy()
                g, total, slots = g[:-1], g[-1], layout[k][2]
                if slots:
                    m = len(slots.mean)
                    g[:m] = slots.per_slot(g[:m] - total * slots.mean)
                weights[k] = weights[k] * (1.0 - s * specs[name][2]) - s * (g / n if n else g)
    finally:
        base.unpersist()
    return dict(zip(names, weights))


def fit_dense_gd(df: DataFrame, cols: list[str], label_col: str, loss: str, steps: int,
                 reg: float) -> np.ndarray:
    """One fixed-step gradient descent (see ``fit_dense_gd_many``)."""
    return fit_dense_gd_many(df, label_col, {"m": (cols, loss, reg)}, steps)["m"]
