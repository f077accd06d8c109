"""Sample a mixture of sources to target weights, balanced on documents and tokens."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import WORD, read_corpus, stored, with_position

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# A source is repeated at most this often.
MAX_REPEATS = 3
# Units that one flight phase handles at once.
BLOCK_UNITS = 20_000
# Units kept out of a source's last flight, so that the landing has choices.
LANDING_UNITS = 10
SEED = 29

UNIT = "source string, doc_id {id}, size long, share double, copies long"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target size per source from (source, source_size).

    Sources share the total size by weight. A target above ``max_repeats`` times its source is
    cut to that, and the excess is shared again by weight until no target is above.
    """
    ranked = with_position(sizes, [F.col("source").asc_nulls_last()], "_rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = stored(ranked.select("source", "source_size",
                                 F.get(cycle, F.col("_rank") % len(weights)).alias("_weight")), "targets")
    room = F.col("source_size") * float(max_repeats)
    level, capped = 0.0, -1
    while True:
        full = room <= F.col("_weight") * level
        row = table.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, room)).alias("used"),
                        F.sum(F.when(~full, F.col("_weight"))).alias("open"),
                        F.sum(full.cast("int")).alias("capped")).first()
        if not row["total"] or row["open"] is None or row["capped"] == capped:
            break
        capped = row["capped"]
        level = (row["total"] - (row["used"] or 0.0)) / row["open"]
    return table.select("source", "source_size", F.least(room, F.col("_weight") * level).alias("target"))


def flight(share: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move fractional inclusion probabilities to 0 or 1, keeping two totals fixed.

    Three open units at a time move along the null space of the constraints (number of
    documents, sum of sizes), which is the cross product of the two rows; the step is drawn so
    that each unit's expected value stays. At most two units stay fractional.
    """
    x = share.copy()
    draws = rng.random(len(x) + 3)
    open_units: list[int] = []
    for i in range(len(x)):
        if not 0.0 < x[i] < 1.0:
            continue
        open_units.append(i)
        if len(open_units) < 3:
            continue
        a, b, c = open_units
        move = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if move == (0.0, 0.0, 0.0):
            move = (1.0, -1.0, 0.0)
        _step(x, open_units, move, draws[i])
        open_units = [j for j in open_units if 0.0 < x[j] < 1.0]
    return x


def _step(x: np.ndarray, units: list[int], move: tuple[float, ...], draw: float) -> None:
    """Go up or down along ``move`` until a unit lands; the draw keeps expectations."""
    up = min((1 - x[j]) / m if m > 0 else -x[j] / m for j, m in zip(units, move) if m)
    down = min(x[j] / m if m > 0 else (x[j] - 1) / m for j, m in zip(units, move) if m)
    way = up if draw * (up + down) < down else -down
    for j, m in zip(units, move):
        value = x[j] + way * m
        x[j] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value


def land(x: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Solve the small landing problem: the 0/1 choice that misses the two totals least."""
    x = x.copy()
    units = np.flatnonzero((x > 0) & (x < 1))
    choices = (np.arange(1 << len(units))[:, None] >> np.arange(len(units))) & 1
    moved = choices - x[units]
    scale = max(1.0, float(size[units].mean())) if len(units) else 1.0
    missed = np.abs(moved @ size[units]) / scale + 0.02 * np.abs(moved.sum(axis=1))
    x[units] = choices[missed.argmin()]
    return x


def _decide(landing: bool, seed: int):
    def block(key: tuple, units: pd.DataFrame) -> pd.DataFrame:
        # The largest fly first, so that small ones stay open; middling ones wait to land.
        units = units.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        rng = np.random.default_rng(zlib.crc32(repr((seed, *map(str, key))).encode()))
        flying = len(units) - (LANDING_UNITS if landing else 0)
        if flying > 0:
            middle = np.arange(flying // 2, flying // 2 + len(units) - flying)
            units = units.iloc[np.append(np.delete(np.arange(len(units)), middle), middle)]
        size, x = units["size"].to_numpy(float), units["share"].to_numpy(float)
        if flying > 0:
            x = np.concatenate([flight(x[:flying], size[:flying], rng), x[flying:]])
        units["share"] = land(x, size) if landing else x
        return units.drop(columns="_block")
    return block


def balanced_sample(units: DataFrame, seed: int = SEED, block_units: int = BLOCK_UNITS) -> DataFrame:
    """Draw (source, doc_id, size, share, copies) units; ``copies`` gains 1 where drawn.

    Each source is cut into blocks of bounded size. A block's flight phase leaves at most two
    fractional units; these meet in the next pass, until one block per source can land.
    """
    schema = UNIT.format(id=units.schema["doc_id"].dataType.simpleString())
    done, level = [], 0
    while True:
        counts = units.groupBy(F.col("source").alias("_of")).agg(
            F.ceil(F.count(F.lit(1)) / block_units).alias("_blocks"))
        counts = stored(counts, "blocks")
        last = (counts.agg(F.max("_blocks")).first()[0] or 1) <= 1
        blocks = (units.join(counts, F.col("source").eqNullSafe(F.col("_of")))
                  .withColumn("_block", F.pmod(F.xxhash64(F.lit(seed + level), "doc_id"), "_blocks"))
                  .drop("_of", "_blocks"))
        moved = stored(blocks.groupBy("source", "_block")
                       .applyInPandas(_decide(last, seed + level), schema), "flight")
        landed = F.col("share").isin(0.0, 1.0)
        done.append(moved.where(landed))
        if last:
            break
        units, level = moved.where(~landed), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumn("copies", F.col("copies") + F.col("share").cast("long"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mixture takes each document: (source, doc_id, source_size, target, copies).

    ``docs`` has source, doc_id and size. A source whose target is r times its size takes every
    document floor(r) times and a balanced sample of the rest once more. Rows that share source
    and doc_id (repeats, or null ids) are one unit: taken together, with their sizes added.
    """
    units = stored(docs.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), "units")
    targets = stored(source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size"))),
                     "targets").withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = (units.join(targets, F.col("source").eqNullSafe(F.col("_source")))
             .select("source", "doc_id", "size", (rate - F.floor(rate)).alias("share"),
                     F.floor(rate).alias("copies")))
    return (balanced_sample(rated).join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("source", "doc_id", "source_size", "target", "copies"))


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def take_mixture(docs: DataFrame) -> DataFrame:
    """The mixture itself: each document repeated as often as the sample takes it.

    Null texts have size 0. Documents without a source form a source of their own, and rows that
    repeat a source and doc_id are taken together. An empty table gives an empty mixture.
    """
    sized = docs.select("source", "doc_id", word_count("text").alias("size"))
    copies = mix_sources(sized).select(F.col("source").alias("_source"), F.col("doc_id").alias("_id"), "copies")
    taken = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")).join(
        copies.where("copies > 0"),
        F.col("_row.source").eqNullSafe(F.col("_source")) & F.col("_row.doc_id").eqNullSafe(F.col("_id")))
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_row.*"))


def mixture_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mixture takes from every document, beside its source's target."""
    docs = stored(read_corpus(spark, base_dir, "documents")
                  .select("source", "doc_id", word_count("text").alias("size")), "sizes")
    drawn = mix_sources(docs).withColumnsRenamed({"source": "_source", "doc_id": "_id"})
    return (docs.join(drawn, docs["source"].eqNullSafe(drawn["_source"]) & docs["doc_id"].eqNullSafe(drawn["_id"]))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))
