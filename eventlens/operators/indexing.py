"""Order-dependent numbering without pulling a whole group into one task.

A window ``partitionBy(group).orderBy(x)`` sends every row of a group to one task. For a
corpus-sized group (a topic's vocabulary, a topic's distinct scores) that does not scale.
These helpers range-partition on (group, order), number rows inside each range partition,
and add per-partition offsets computed from a table with one row per (group, partition).
The range-partitioned intermediate is checkpointed to the shared checkpoint folder so the
partition assignment is fixed before it is used twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from eventlens.operators.materialize import materialize


def _parts(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, group_cols: list[str], order: list[Column]) -> DataFrame:
    ranged = (df.repartitionByRange(_parts(df), *[F.col(g) for g in group_cols], *order)
              .withColumn("_pid", F.spark_partition_id()))
    return materialize(ranged)


def dense_index(df: DataFrame, group_cols: list[str], order_col: str, out_col: str = "idx") -> DataFrame:
    """Number rows 0, 1, ... within each group in ascending ``order_col`` (unique per group)."""
    ranged = _ranged(df, group_cols, [F.col(order_col).asc()])
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group_cols, "_pid").orderBy(order_col)) - 1)
    counts = ranged.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), [*group_cols, "_pid"])
            .withColumn(out_col, (F.col("_local") + F.col("_off")).cast("int"))
            .drop("_pid", "_local", "_off"))


def totals_above(df: DataFrame, group_cols: list[str], score_col: str, value_cols: list[str]) -> DataFrame:
    """For rows unique in (group, score): sums of ``value_cols`` over rows of the same group
    with a strictly larger score, as ``<col>_above`` columns."""
    ranged = _ranged(df, group_cols, [F.col(score_col).desc()])
    w_local = (Window.partitionBy(*group_cols, "_pid").orderBy(F.col(score_col).desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged
    for c in value_cols:
        local = local.withColumn(f"_l_{c}", F.coalesce(F.sum(c).over(w_local), F.lit(0)))
    parts = ranged.groupBy(*group_cols, "_pid").agg(*[F.sum(c).alias(f"_p_{c}") for c in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*group_cols, "_pid",
                           *[F.coalesce(F.sum(f"_p_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                             for c in value_cols])
    out = local.join(F.broadcast(offsets), [*group_cols, "_pid"])
    for c in value_cols:
        out = out.withColumn(f"{c}_above", F.col(f"_l_{c}") + F.col(f"_o_{c}"))
    return out.drop("_pid", *[f"_l_{c}" for c in value_cols], *[f"_o_{c}" for c in value_cols])
