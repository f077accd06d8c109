"""Classification metrics as single aggregations.

Every confusion cell comes from one ``agg`` (no per-metric action). Ranking areas use the
counts per distinct score and the totals of strictly higher scores, computed without pulling
a whole group into one task (see ``indexing.totals_above``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.indexing import totals_above


def confusion(df: DataFrame, group_cols: list[str], label: Column, prediction: Column) -> DataFrame:
    """group_cols + n, tp, fp, fn, tn."""
    pos, hit = label == 1, prediction == 1
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos & hit).alias("tp"),
        F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"),
        F.count_if(~pos & ~hit).alias("tn"),
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def accuracy(tp="tp", fp="fp", fn="fn", tn="tn") -> Column:
    c = F.col
    return ratio(c(tp) + c(tn), c(tp) + c(fp) + c(fn) + c(tn))


def precision(tp="tp", fp="fp") -> Column:
    return ratio(F.col(tp), F.col(tp) + F.col(fp))


def recall(tp="tp", fn="fn") -> Column:
    return ratio(F.col(tp), F.col(tp) + F.col(fn))


def ranking_areas(df: DataFrame, group_cols: list[str], score: Column, label: Column) -> DataFrame:
    """group_cols + roc_area, pr_area of a score against 0/1 labels.

    roc_area: share of (positive, negative) pairs where the positive scores higher, ties
    counting one half (NULL without positives or negatives). pr_area: for each distinct
    score from high to low the point (recall, precision) of predicting 1 at or above it; the
    curve starts at (0, first precision) and joins points by straight lines (NULL without
    positives).
    """
    per_score = (df.select(*group_cols, score.alias("score"), label.alias("label"))
                 .groupBy(*group_cols, "score")
                 .agg(F.count_if(F.col("label") == 1).alias("pos"),
                      F.count_if(F.col("label") != 1).alias("neg")))
    ranked = totals_above(per_score, group_cols, "score", ["pos", "neg"])
    tp_in = F.col("pos_above") + F.col("pos")
    fp_in = F.col("neg_above") + F.col("neg")
    prec_here = tp_in / (tp_in + fp_in)
    prev_den = F.col("pos_above") + F.col("neg_above")
    prec_prev = F.when(prev_den > 0, F.col("pos_above") / prev_den).otherwise(prec_here)
    parts = ranked.select(
        *group_cols, "pos", "neg",
        (F.col("neg") * (F.col("pos_above") + 0.5 * F.col("pos"))).alias("roc_part"),
        (F.col("pos") * (prec_here + prec_prev) / 2.0).alias("pr_part"))
    sums = parts.groupBy(*group_cols).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum("roc_part").alias("roc_sum"), F.sum("pr_part").alias("pr_sum"))
    return sums.select(
        *group_cols,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("roc_sum") / (F.col("P") * F.col("N"))).alias("roc_area"),
        F.when(F.col("P") > 0, F.col("pr_sum") / F.col("P")).alias("pr_area"))
