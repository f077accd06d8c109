"""Deal rows into training shards so that every shard has the corpus mixture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_corpus, with_position

SHARDS = 24
SEED = 17


def cuts(total: int, shards: int) -> tuple[Column, Column]:
    """Shard of the row at ``_place`` among ``total``, and the first place of shard ``_shard``.

    Only whole numbers are divided: a rounded quotient would move rows next to a cut.
    """
    shard = F.expr(f"cast(_place as decimal(20,0)) * {shards} div {max(total, 1)}")
    start = F.expr(f"(cast(_shard as decimal(20,0)) * {total} + {shards - 1}) div {shards}")
    return shard, start


def interleave(rows: DataFrame, shards: int = SHARDS, stratum: str = "source",
               key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows are shuffled within each stratum by a seeded hash of ``key`` and get the fractional
    rank (rank + 1/2) / stratum size. Ordered by that fraction, the strata are interleaved in
    proportion, so equal cuts differ by at most one row and each holds the same mixture.

    All columns are kept; existing ``shard`` and ``slot`` columns are replaced. A null stratum
    is a stratum of its own. Rows with the same key are placed next to each other in the
    shuffle, and exact repeats are interchangeable. An empty table gives an empty result.
    """
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"),
                         F.col(f"`{stratum}`").alias("_stratum"), F.col(f"`{key}`").alias("_key"))
    shuffled = with_position(
        packed.withColumn("_hash", F.xxhash64(F.lit(seed), "_key")),
        [F.col("_stratum"), F.col("_hash"), F.col("_key")], "_at")
    strata = (shuffled.groupBy(F.col("_stratum").alias("_of"))
              .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size")))
    ranked = (shuffled.join(strata, F.col("_stratum").eqNullSafe(F.col("_of")))
              .select("_row", "_stratum", "_hash",
                      ((F.col("_at") - F.col("_first") + 0.5) / F.col("_size")).alias("_fraction")))
    order = [F.col("_fraction"), F.xxhash64(F.lit(seed), "_stratum"), F.col("_hash")]
    placed = with_position(ranked, order, "_place")
    total = placed.count()
    kept = [F.col(f"_row.`{c}`").alias(c) for c in rows.columns if c not in ("shard", "slot")]
    shard, start = cuts(total, shards)
    return (placed.withColumn("_shard", shard)
            .select(*kept, F.col("_shard").cast("int").alias("shard"), (F.col("_place") - start).alias("slot")))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; shard sizes are at most one row apart."""
    docs = read_corpus(spark, base_dir, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
