"""Scoring rows with linear models stored as (model keys, term, weight) tables.

Every text model here, naive Bayes included, scores as ``raw = bias + sum of the weights of
the distinct known terms present``. Rows are exploded into (row, term) pairs, joined to the
weight table (broadcast when its size is proven small) and summed back per row; the partial
aggregation before the shuffle keeps the shuffled data at about one row per input row. A row
with no known term still gets ``raw = bias``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.lookup import join_lookup


def linear_raw(rows: DataFrame, key_cols: list[str], model_cols: list[str], weights: DataFrame,
               biases: DataFrame, weight_rows: int | None, terms_col: str = "terms") -> DataFrame:
    """``key_cols + model_cols + raw`` for every input row (one row per distinct key)."""
    pairs = rows.select(*key_cols, *model_cols, F.explode_outer(F.array_distinct(terms_col)).alias("term"))
    looked = join_lookup(pairs, weights.select(*model_cols, "term", "weight"), [*model_cols, "term"],
                         how="left", small_rows=weight_rows)
    sums = looked.groupBy(*key_cols, *model_cols).agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("dot"))
    return (sums.join(F.broadcast(biases.select(*model_cols, "bias")), model_cols, "left")
            .select(*key_cols, *model_cols, (F.col("dot") + F.coalesce("bias", F.lit(0.0))).alias("raw")))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def model_score(model: Column, raw: Column) -> Column:
    """lr and nb: probability of class 1; svm: the raw margin."""
    return F.when(model == "svm", raw).otherwise(sigmoid(raw))


def default_prediction(model: Column, raw: Column, score: Column) -> Column:
    """lr: probability > 0.5; svm: margin > 0; nb: class 1 only when strictly more likely."""
    return (F.when(model == "lr", (score > 0.5))
            .when(model == "svm", (raw > 0.0))
            .otherwise(raw > 0.0)).cast("double")
