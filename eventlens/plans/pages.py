"""The tabular experiment over tab-separated web-page records.

Raw, standardised and standardised-plus-category features feed fixed-step logistic
regression; a linear SVM and multinomial naive Bayes run on the raw features. Everything is
trained and evaluated on all rows, as the experiment does. Feature statistics and category
lists are model-sized (one value per feature or category) and are the only things that
reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.config import BROADCAST_ROW_LIMIT, TABULAR_STEPS, TABULAR_SVM_REG, fresh_dir
from eventlens.operators.indexing import dense_index
from eventlens.operators.linear import Slots, fit_dense_gd, fit_dense_gd_many
from eventlens.operators.metrics import accuracy, confusion, ranking_areas, ratio
from eventlens.sources.labeled import plain_number
from eventlens.sources.pages import FEATURES, N_FEATURES, feature_array, rejected_pages, typed_pages, with_fields
from eventlens.sources.tables import read_table
from eventlens.operators.materialize import materialize
from eventlens.functions.sqlexpr import ident, sql_double, sql_string


def _site(spark, base_dir):
    return read_table(spark, base_dir, "site_lines")


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed 27-field page records."""
    return typed_pages(_site(spark, base_dir))


def strip_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_fields(_site(spark, base_dir))


def project_label_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any-width records: fields 4..second-last as doubles and the last field as the label."""
    fl = with_fields(_site(spark, base_dir))
    feats = F.slice(F.col("fields"), 5, F.greatest(F.col("n_fields") - 5, F.lit(0)))
    values = F.transform(feats, lambda v: F.when(v == "?", F.lit(0.0)).otherwise(plain_number(v)))
    return fl.select("line_no", F.size(feats).cast("int").alias("n_features"), values.alias("features"),
                     F.get(F.col("fields"), F.col("n_fields") - 1).try_cast("int").alias("label"))


def scan_tsv(spark: SparkSession, base_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Typed records; lines with another field count are written to a reject table."""
    site = _site(spark, base_dir)
    reject_dir = reject_dir or fresh_dir(spark, "rejected-pages")
    rejected_pages(site).write.mode("overwrite").parquet(reject_dir)
    return typed_pages(site)


def impute_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    fl = with_fields(_site(spark, base_dir)).where(F.col("n_fields") == 27)
    raw = F.slice(F.col("fields"), 5, N_FEATURES)
    return fl.select("line_no",
                     F.size(F.filter(raw, lambda v: v == "?")).cast("int").alias("missing"),
                     F.transform(raw, lambda v: F.when(v == "?", F.lit(0.0)).otherwise(plain_number(v))).alias("features"))


def clip_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pages(spark, base_dir)
    arr = feature_array()
    return p.select("line_no",
                    F.size(F.filter(arr, lambda v: v < 0)).cast("int").alias("clipped"),
                    F.transform(arr, lambda v: F.when(v < 0, F.lit(0.0)).otherwise(v)).alias("features"))


def feature_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per feature: mean, min, max, sample variance, non-zero count (one pass)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.var_samp(c).alias(f"{c}__var"), F.count_if(F.col(c) != 0).alias(f"{c}__nz")]
    wide = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                               F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                               F.col(f"{c}__var").alias("variance"), F.col(f"{c}__nz").alias("nonzero"))
                      for c in cols])
    return wide.select(F.explode(cells).alias("s")).select("s.*")


def column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_stats(pages(spark, base_dir), FEATURES)


def category_index_table(p: DataFrame) -> DataFrame:
    """category, idx (code-point order from 0), rows."""
    counts = p.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    return dense_index(counts, [], "category", "idx").select("category", "idx", "rows")


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_index_table(pages(spark, base_dir))


def category_label_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pages(spark, base_dir)
    return (p.groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
            .select("category", "rows", "positives", ratio(F.col("positives"), F.col("rows")).alias("share")))


def with_slot(p: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """``p`` with ``slot``, the number of its category; the category table and its size."""
    index = category_index_table(p).select(F.col("category").alias("_category"), F.col("idx").alias("slot"), "rows")
    n = index.count()
    named = index.drop("rows")
    joined = p.join(F.broadcast(named) if n <= BROADCAST_ROW_LIMIT else named,
                    F.col("category").eqNullSafe(F.col("_category"))).drop("_category")
    return joined, index, n


def with_slot_array(p: DataFrame) -> DataFrame:
    """Adds ``slots``: one 0/1 value per category, in code-point order, for any number of them."""
    joined, _, n = with_slot(p)
    slots = F.transform(F.sequence(F.lit(0), F.lit(max(n - 1, 0))), lambda i: (i == F.col("slot")).cast("double"))
    return joined.withColumn("slots", slots).drop("slot")


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_slot_array(pages(spark, base_dir)).select("line_no", "slots")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    p = with_slot_array(pages(spark, base_dir))
    return p.select("line_no", F.col("label").cast("double").alias("label"),
                    F.concat("slots", feature_array()).alias("features"))


def _scaling(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of every column, from one aggregation."""
    row = df.selectExpr(*[f"avg({ident(c)}) AS m{i}" for i, c in enumerate(cols)],
                        *[f"stddev_samp({ident(c)}) AS s{i}" for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def _z(c: str, stats: dict[str, tuple[float, float]]) -> str:
    """(x - mean) / sd as a SQL expression, 0.0 where the sd is 0 or undefined."""
    m, s = stats[c]
    if s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
        return "0.0D"
    return f"({ident(c)} - {sql_double(m)}) / {sql_double(s)}"


def standardized(df: DataFrame, cols: list[str], prefix: str = "z_") -> tuple[DataFrame, list[str]]:
    """Adds (x - mean) / sample sd for every column (0 where the sd is 0)."""
    stats = _scaling(df, cols)
    return (df.selectExpr("*", *[f"{_z(c, stats)} AS {ident(prefix + c)}" for c in cols]),
            [prefix + c for c in cols])


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pages(spark, base_dir)
    df, zcols = standardized(p, FEATURES)
    return df.selectExpr("line_no", f"array({', '.join(ident(c) for c in zcols)}) AS features")


def experiment_frame(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, tuple]]:
    """Page records with the columns of every feature set, and per set its columns and slots.

    The sets are raw f0-f21, standardised f0-f21, and standardised category slots followed by
    standardised f0-f21.
    """
    p, index, _ = with_slot(materialize(pages(spark, base_dir)))
    # One number per category, as many as the model has weights for them.
    rows = index.select("slot", "rows").toPandas().sort_values("slot")["rows"].to_numpy(dtype=float)
    n = rows.sum()
    slots = Slots("slot", rows / max(n, 1), np.sqrt(rows * (n - rows) / max(n * (n - 1), 1)))
    full, zcols = standardized(p, FEATURES)
    return materialize(full), {"raw": (FEATURES, None), "scaled": (zcols, None), "scaled_cat": (zcols, slots)}


def fit_experiment(df: DataFrame, sets: dict[str, tuple], svm: bool = True) -> dict[tuple[str, str], np.ndarray]:
    """Weights of lr on every feature set and of svm on the raw set, from one fused loop."""
    specs = {(v, "lr"): (cols, "logistic", 0.0, slots) for v, (cols, slots) in sets.items()}
    if svm:
        specs[("raw", "svm")] = (sets["raw"][0], "hinge", TABULAR_SVM_REG)
    return fit_dense_gd_many(df, "label", specs, TABULAR_STEPS)


def train_logistic_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    weights = fit_experiment(*experiment_frame(spark, base_dir), svm=False)
    rows = pd.concat([pd.DataFrame({"variant": v, "position": np.arange(len(w)), "weight": w}) for (v, _), w in weights.items()])
    return spark.createDataFrame(rows, "variant string, position int, weight double")


def train_svm_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pages(spark, base_dir)
    w = fit_dense_gd(p, FEATURES, "label", "hinge", TABULAR_STEPS, TABULAR_SVM_REG)
    return spark.createDataFrame([(j, float(x)) for j, x in enumerate(w)], "position int, weight double")


def fit_naive_bayes_pages(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Priors (2,) and feature probabilities (2, 22) of multinomial NB with smoothing 1 on
    the raw features raised to zero, from one conditional-sum aggregation."""
    aggs = ["count_if(label = 0) AS n0", "count_if(label = 1) AS n1"]
    for c in (0, 1):
        aggs += [f"sum(CASE WHEN label = {c} THEN greatest({f}, 0.0D) ELSE 0.0D END) AS s{c}_{j}"
                 for j, f in enumerate(FEATURES)]
    row = df.selectExpr(*aggs).first()
    n = [row["n0"], row["n1"]]
    prior = np.array([(n[c] + 1) / (n[0] + n[1] + 2) for c in (0, 1)])
    sums = np.array([[row[f"s{c}_{j}"] or 0.0 for j in range(N_FEATURES)] for c in (0, 1)])
    prob = (sums + 1.0) / (sums.sum(axis=1, keepdims=True) + N_FEATURES)
    return prior, prob


def train_naive_bayes_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    prior, prob = fit_naive_bayes_pages(pages(spark, base_dir))
    rows = [(c, j, float(prior[c]), float(prob[c, j])) for c in (0, 1) for j in range(N_FEATURES)]
    return spark.createDataFrame(rows, "label int, position int, prior double, prob double")


def _predictions(spark, base_dir) -> DataFrame:
    """line_no, label, variant, model, prediction for every model of the experiment, from
    one pass over the rows (each row emits one prediction per model)."""
    df, sets = experiment_frame(spark, base_dir)
    fitted = fit_experiment(df, sets)
    prior, prob = fit_naive_bayes_pages(df)
    diff = np.log(prob[1]) - np.log(prob[0])
    nb_margin = " + ".join([sql_double(np.log(prior[1]) - np.log(prior[0]))] +
                           [f"greatest({f}, 0.0D) * {sql_double(d)}" for f, d in zip(FEATURES, diff)])
    margins = {}
    for (variant, model), w in fitted.items():
        cols, slots = sets[variant]
        terms = [f"{ident(c)} * {sql_double(x)}" for c, x in zip(cols, w[-len(cols):])]
        if slots:
            added = slots.margins(w[:-len(cols)])
            table = spark.createDataFrame(pd.DataFrame({"slot": np.arange(len(added)), "slot_margin": added}),
                                          "slot int, slot_margin double")
            df = df.join(F.broadcast(table) if len(added) <= BROADCAST_ROW_LIMIT else table, "slot")
            terms.append("slot_margin")
        margins[variant, model] = " + ".join(terms)
    margins[("raw", "nb")] = nb_margin
    cells = ", ".join(f"named_struct('variant', {sql_string(v)}, 'model', {sql_string(m)}, "
                      f"'prediction', CAST(({expr}) > 0 AS DOUBLE))" for (v, m), expr in margins.items())
    return df.selectExpr("line_no", "label", f"inline(array({cells}))")


def _roc_hard(tp="tp", fp="fp", fn="fn", tn="tn") -> Column:
    c = F.col
    return (ratio(c(tp), c(tp) + c(fn)) + ratio(c(tn), c(tn) + c(fp))) / 2.0


def feature_set_comparison(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training-set metrics of every (feature variant, model); also written as a table."""
    out_dir = out_dir or fresh_dir(spark, "feature-sets")
    preds = _predictions(spark, base_dir)
    rows = materialize(confusion(preds, ["variant", "model"], F.col("label"), F.col("prediction"))
                       .select("variant", "model", "tp", "fp", "fn", "tn", accuracy().alias("accuracy"),
                               _roc_hard().alias("roc_area")))
    rows.write.mode("overwrite").parquet(out_dir)
    return rows


def page_model_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC and PR areas of each model's hard predictions on its training rows."""
    preds = _predictions(spark, base_dir)
    return ranking_areas(preds, ["variant", "model"], F.col("prediction"), F.col("label")) \
        .select("variant", "model", "roc_area", "pr_area")
