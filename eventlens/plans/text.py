"""Jobs over the labelled corpus: parsing, split, vocabulary, features, classifiers, metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.config import fresh_dir
from eventlens.functions import text as tx
from eventlens.functions.sqlexpr import sql_double, sql_string
from eventlens.functions.split import is_train
from eventlens.operators.metrics import accuracy, confusion, precision, ranking_areas, recall
from eventlens.operators.scoring import default_prediction, linear_raw, model_score
from eventlens.operators.text_models import TextModels
from eventlens.operators.vocabulary import build_vocabulary, presence_lists
from eventlens.plans.registry import examples, text_models, train_and_save
from eventlens.sources.labeled import parse_lines, scan_labeled
from eventlens.sources.posts import distinct_posts, scan_posts
from eventlens.sources.tables import read_table
from eventlens.sources.versions import output_folder, publish
from eventlens.operators.materialize import materialize

# Decision thresholds of the comparison report: probability for lr, raw margin for svm.
REPORT_THRESHOLDS = {"lr": (0.5, 0.8), "svm": (0.0, 0.8)}
# Threshold grids of the precision/recall sweep.
LR_GRID = [round(0.05 * i, 2) for i in range(1, 20)]
SVM_GRID = [round(-1.0 + 0.1 * i, 1) for i in range(21)]
PREVIEW_ROWS = 20
TOP_TERMS = 25
AREA_DECIMALS = 12


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "labeled_lines")


def scan_labeled_text(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid lines as topic, label, text; malformed lines go to a quarantine table."""
    quarantine_dir = quarantine_dir or fresh_dir(spark, "quarantine-labeled")
    return scan_labeled(_lines(spark, base_dir), on_malformed="drop", quarantine_path=quarantine_dir)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return examples(spark, base_dir).select("line_id", "topic", "is_train")


def labeled_corpus_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: malformed lines by kind, repeats, class balance and split sizes."""
    p = parse_lines(_lines(spark, base_dir))
    valid = F.col("reason").isNull()
    with_split = p.withColumn("is_train", F.when(valid, is_train(F.col("text"))))
    return with_split.groupBy("topic").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == "no_separator").alias("no_separator"),
        F.count_if(F.col("reason") == "bad_label").alias("bad_label"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & F.col("extra_separator")).alias("extra_separator"),
        F.count_if(valid & ~F.col("has_terminator")).alias("no_terminator"),
        F.count_if(valid & (F.col("text") == "")).alias("empty_text"),
        (F.count_if(valid) - F.count_distinct(F.when(valid, F.col("line")))).alias("repeated"),
        F.count_if(valid & (F.col("label") == 1.0)).alias("positives"),
        F.count_if(valid & F.col("is_train")).alias("train_rows"),
        F.count_if(valid & ~F.col("is_train")).alias("test_rows"),
    )


def trim_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    v = scan_labeled(_lines(spark, base_dir), on_malformed="drop")
    return v.select("line_id", tx.trim_chars("text", "- ").alias("trimmed_text"),
                    tx.trimmed_space_tokens("text").alias("tokens"))


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_vocabulary(examples(spark, base_dir))


def _lists(spark, base_dir):
    ex = examples(spark, base_dir)
    vocab = materialize(build_vocabulary(ex))
    return presence_lists(ex, vocab, vocab.count())


def binary_bag_of_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lists(spark, base_dir).select("line_id", "topic", "size", "indices")


def labeled_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lists(spark, base_dir).select("line_id", "topic", "is_train", "label", "size", "indices")


def topic_top_words(spark: SparkSession, base_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """Per topic and label, the ``k`` most frequent training terms (partial top-k per task)."""
    ex = examples(spark, base_dir).where("is_train")
    counts = (tx.explode_terms(ex, ["topic", "label"], "terms")
              .groupBy("topic", "label", "term").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("topic", "label").orderBy(F.desc("n"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("topic", "label", "rank", "term", "n"))


def _model_weights(spark, base_dir, model):
    m = text_models(spark, base_dir)
    return m.weights.where(F.col("model") == model).select("topic", "term", "weight")


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_weights(spark, base_dir, "lr")


def train_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_weights(spark, base_dir, "svm")


def train_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_models(spark, base_dir).naive_bayes.select("topic", "label", "term", "prior", "prob")


def train_text_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save every model of every topic; one summary row per topic and model."""
    models, _ = train_and_save(spark, base_dir)
    return models.meta.select("topic", "model", "train_rows", "test_rows",
                              F.col("vocab_size").cast("long").alias("vocab_size"))


def score_rows(models: TextModels, rows: DataFrame, key_cols: list[str], which=("lr", "nb", "svm")) -> DataFrame:
    """Score ``rows`` (with ``topic`` and ``terms``) by every model in ``which``.

    Returns key_cols + topic, model, raw, score, prediction (default thresholds).
    """
    expanded = rows.select(*key_cols, "topic", "terms",
                           F.explode(F.array(*[F.lit(m) for m in which])).alias("model"))
    raw = linear_raw(expanded, key_cols, ["topic", "model"], models.weights.where(F.col("model").isin(list(which))),
                     models.meta, models.weight_rows)
    return (raw.withColumn("score", model_score(F.col("model"), F.col("raw")))
            .withColumn("prediction", default_prediction(F.col("model"), F.col("raw"), F.col("score"))))


def _test_scores(spark, base_dir, which=("lr", "nb", "svm")) -> DataFrame:
    models = text_models(spark, base_dir)
    test = examples(spark, base_dir).where(~F.col("is_train"))
    return score_rows(models, test, ["line_id", "label"], which)


def predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_scores(spark, base_dir).select("line_id", "topic", "model", "label", "score", "prediction")


def apply_threshold(spark: SparkSession, base_dir: str, thresholds=REPORT_THRESHOLDS) -> DataFrame:
    """Re-decide lr and svm test predictions at several thresholds; models are unchanged."""
    s = _test_scores(spark, base_dir, tuple(thresholds))
    grid = F.map_from_arrays(F.array(*[F.lit(m) for m in thresholds]),
                             F.array(*[F.array(*[F.lit(float(t)) for t in ts]) for ts in thresholds.values()]))
    return (s.select("line_id", "model", "score", F.explode(grid[F.col("model")]).alias("threshold"))
            .select("line_id", "model", "threshold", (F.col("score") > F.col("threshold")).cast("double").alias("prediction")))


def model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and pair of models: how often they agree on held-out rows, and who says yes alone."""
    says = {m: F.max(F.when(F.col("model") == m, F.col("prediction") == 1)).alias(m) for m in ("lr", "nb", "svm")}
    rows = _test_scores(spark, base_dir).groupBy("topic", "line_id").agg(*says.values())
    pairs = [("lr", "nb"), ("lr", "svm"), ("nb", "svm")]
    aggs = ["count(1) AS test_rows", "count_if(lr = nb AND nb = svm) AS all_agree"]
    cells = []
    for a, b in pairs:
        cases = {"both_1": f"{a} AND {b}", "a_only": f"{a} AND NOT {b}", "b_only": f"{b} AND NOT {a}",
                 "both_0": f"NOT {a} AND NOT {b}"}
        aggs += [f"count_if({test}) AS {a}_{b}_{name}" for name, test in cases.items()]
        cells.append(f"named_struct('model_a', '{a}', 'model_b', '{b}', "
                     + ", ".join(f"'{name}', {a}_{b}_{name}" for name in cases) + ")")
    wide = _every_topic(text_models(spark, base_dir), rows.groupBy("topic").agg(*[F.expr(a) for a in aggs]))
    return (wide.selectExpr("topic", "test_rows", "all_agree", f"inline(array({', '.join(cells)}))")
            .select("topic", "model_a", "model_b", "test_rows", "both_1", "a_only", "b_only", "both_0",
                    F.try_divide(F.col("both_1") + F.col("both_0"), "test_rows").alias("agreement"), "all_agree"))


def _every_topic(models: TextModels, counts: DataFrame) -> DataFrame:
    """``counts`` with a row for every trained topic; one without test rows counts nothing."""
    return models.meta.select("topic").distinct().join(counts, "topic", "left").fillna(0)


def _nb_test(spark, base_dir) -> DataFrame:
    return _test_scores(spark, base_dir, ("nb",))


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _nb_test(spark, base_dir)
    counts = confusion(s, ["topic"], F.col("label"), F.col("prediction"))
    return _every_topic(text_models(spark, base_dir), counts).select("topic", "n", "tp", "fp", "fn", "tn")


def accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return confusion_counts(spark, base_dir).select("topic", accuracy().alias("accuracy"))


def precision_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return confusion_counts(spark, base_dir).select("topic", precision().alias("precision"))


def recall_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return confusion_counts(spark, base_dir).select("topic", recall().alias("recall"))


def _nb_areas(spark, base_dir):
    s = _nb_test(spark, base_dir)
    areas = ranking_areas(s, ["topic"], F.round("score", AREA_DECIMALS), F.col("label"))
    return text_models(spark, base_dir).meta.select("topic").distinct().join(areas, "topic", "left")


def area_under_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _nb_areas(spark, base_dir).select("topic", F.col("roc_area").alias("area"))


def area_under_pr(spark: SparkSession, base_dir: str) -> DataFrame:
    return _nb_areas(spark, base_dir).select("topic", F.col("pr_area").alias("area"))


def preview_predictions(spark: SparkSession, base_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    s = _nb_test(spark, base_dir)
    w = Window.partitionBy("topic").orderBy("line_id")
    return (s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .select("topic", "line_id", "label", "prediction"))


def _threshold_counts(models: TextModels, scores: DataFrame, grids: dict[str, list[float]]) -> DataFrame:
    """tp/fp/fn/tn per topic, model and threshold, from one aggregation over the scores
    (a conditional count per cell, so no score row is copied per threshold)."""
    aggs, cells = [], []
    for m, ts in grids.items():
        for i, t in enumerate(ts):
            hit = f"model = {sql_string(m)} AND score > {sql_double(t)}"
            miss = f"model = {sql_string(m)} AND NOT (score > {sql_double(t)})"
            name = f"{m}_{i}"
            aggs += [f"count_if({hit} AND label = 1.0) AS {name}_tp", f"count_if({hit} AND label <> 1.0) AS {name}_fp",
                     f"count_if({miss} AND label = 1.0) AS {name}_fn", f"count_if({miss} AND label <> 1.0) AS {name}_tn"]
            cells.append(f"named_struct('model', {sql_string(m)}, 'threshold', {sql_double(t)}, 'tp', {name}_tp, "
                         f"'fp', {name}_fp, 'fn', {name}_fn, 'tn', {name}_tn)")
    wide = _every_topic(models, scores.groupBy("topic").agg(*[F.expr(a) for a in aggs]))
    return wide.selectExpr("topic", f"inline(array({', '.join(cells)}))")


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _test_scores(spark, base_dir, ("lr", "svm"))
    counts = _threshold_counts(text_models(spark, base_dir), s, {"lr": LR_GRID, "svm": SVM_GRID})
    return counts.select("topic", "model", "threshold", "tp", "fp", "fn", "tn",
                         precision().alias("precision"), recall().alias("recall"))


def compare_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, model and threshold: confusion cells and accuracy, precision, recall,
    checkpointed (the held-out scores are cached only while the report is computed)."""
    s = _test_scores(spark, base_dir).persist()
    try:
        return materialize(_compare_from_scores(text_models(spark, base_dir), s))
    finally:
        s.unpersist()


def _compare_from_scores(models: TextModels, s: DataFrame) -> DataFrame:
    thresholded = _threshold_counts(models, s.where(F.col("model") != "nb"),
                                    {m: list(ts) for m, ts in REPORT_THRESHOLDS.items()})
    nb = (_every_topic(models, confusion(s.where(F.col("model") == "nb"), ["topic"], F.col("label"), F.col("prediction")))
          .select("topic", F.lit("nb").alias("model"), F.lit(None).cast("double").alias("threshold"),
                  "tp", "fp", "fn", "tn"))
    rows = thresholded.unionByName(nb)
    return rows.select("topic", "model", "threshold", "tp", "fp", "fn", "tn",
                       accuracy().alias("accuracy"), precision().alias("precision"), recall().alias("recall"))


def _fmt(c: Column, decimals: int = 6) -> Column:
    return F.when(c.isNull(), F.lit("null")).otherwise(F.format_string(f"%.{decimals}f", c))


def report_lines(rows: DataFrame) -> DataFrame:
    """Readable tab-separated lines, one per report row."""
    thr = F.when(F.col("threshold").isNull(), F.lit("null")).otherwise(F.col("threshold").cast("string"))
    line = F.concat_ws("\t", F.col("topic"), F.col("model"), thr,
                       F.concat(F.lit("accuracy="), _fmt(F.col("accuracy"))),
                       F.concat(F.lit("precision="), _fmt(F.col("precision"))),
                       F.concat(F.lit("recall="), _fmt(F.col("recall"))))
    return rows.withColumn("line", line)


def write_report(rows: DataFrame, out_dir: str) -> None:
    """Metrics table as Parquet and one text file of lines per topic, replacing earlier ones."""
    rows.write.mode("overwrite").parquet(f"{out_dir}/table")
    (report_lines(rows).select("topic", "line").orderBy("topic", "model", "threshold")
     .write.mode("overwrite").partitionBy("topic").text(f"{out_dir}/text"))


def compare_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare topics, models and thresholds on held-out rows and publish the report.

    The report is the newest version in ``out_dir``, by default a folder kept for this input.
    """
    rows = compare_rows(spark, base_dir)
    publish(spark, out_dir or output_folder(spark, "report", base_dir), lambda path: write_report(rows, path))
    return rows


def metrics_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = compare_models(spark, base_dir, out_dir)
    return report_lines(rows).select("topic", "model", "threshold", "accuracy", "precision", "recall", "line")


def filter_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts each topic's naive Bayes model accepts (class 1 strictly more likely)."""
    models = text_models(spark, base_dir)
    topics = [r["topic"] for r in models.meta.select("topic").distinct().collect()]
    posts = distinct_posts(scan_posts(spark, base_dir).select("post_id", "received_at", "text"))
    rows = posts.select("post_id", tx.terms("text").alias("terms"),
                        F.explode(F.array(*[F.lit(t) for t in sorted(topics)])).alias("topic"))
    s = score_rows(models, rows, ["post_id"], ("nb",))
    return s.where(F.col("raw") > 0).select("topic", "post_id")
