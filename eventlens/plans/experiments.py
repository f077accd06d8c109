"""Experiments that fit the text classifiers on several choices of rows and compare them.

Every choice of rows is a variant of its topic, and all variants are fitted in one training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import text as tx
from eventlens.functions.split import is_train, split_bucket
from eventlens.operators.materialize import materialize
from eventlens.operators.metrics import accuracy, confusion, precision, recall
from eventlens.operators.text_models import (MODELS, TextModels, as_variant, fit_text_models, variant_name,
                                             variant_topic)
from eventlens.operators.vocabulary import build_vocabulary, number_terms
from eventlens.plans.labeling import last_answers
from eventlens.plans.registry import examples
from eventlens.plans.text import score_rows
from eventlens.sources.posts import distinct_posts, scan_posts
from eventlens.sources.tables import read_table
from eventlens.sources.versions import output_folder, publish

FOLDS = 5


def _results(topics: DataFrame, variants: list[str], models: TextModels, rows: DataFrame) -> DataFrame:
    """Counts of the held-out ``rows`` for every topic, variant and model, zeros included.

    They are checkpointed, and the persisted ``rows`` are freed.
    """
    scores = score_rows(models, rows.where(~F.col("is_train")), ["line_id", "label"])
    counts = confusion(scores, ["topic", "model"], F.col("label"), F.col("prediction")).drop("n")
    found = models.meta.select("topic", "model", "train_rows", "test_rows").join(counts, ["topic", "model"], "left")
    every = topics.select(F.explode(F.array(*[as_variant(F.lit(v)) for v in variants])).alias("topic")).select(
        "topic", F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"))
    results = materialize(every.join(found, ["topic", "model"], "left").fillna(0)
                          .withColumns({"variant": variant_name(), "topic": variant_topic()}))
    rows.unpersist()
    return results


def _fit_folds(spark: SparkSession, base_dir: str, folds: int) -> tuple[DataFrame, DataFrame, TextModels]:
    """The persisted labelled lines, their rows as each fold's training sees them, and all models.

    Equal texts share a fold. Terms are counted once per fold; the vocabulary of a training adds
    up the counts of its folds. Without training rows every prediction is 0.
    """
    every = F.sequence(F.lit(0), F.lit(folds - 1))
    lines = examples(spark, base_dir).withColumn("fold", split_bucket("text", buckets=folds)).persist()
    counts = (tx.explode_terms(lines, ["topic", "fold"], "terms").groupBy("topic", "fold", "term")
              .agg(F.count(F.lit(1)).alias("n")))
    others = counts.withColumn("tested", F.explode(every)).where("tested <> fold")
    vocab = number_terms(others.groupBy(as_variant(F.col("tested")).alias("topic"), "term").agg(F.sum("n").alias("n")))
    rows = lines.withColumn("tested", F.explode(every)).select(
        "line_id", as_variant(F.col("tested")).alias("topic"), "label",
        (F.col("fold") != F.col("tested")).alias("is_train"), "terms").persist()
    return lines, rows, fit_text_models(rows, vocab)


def cross_validate_models(spark: SparkSession, base_dir: str, folds: int = FOLDS) -> DataFrame:
    """Judge every topic's classifiers on each fold of its lines, trained on the other folds."""
    lines, rows, models = _fit_folds(spark, base_dir, folds)
    topics = read_table(spark, base_dir, "labeled_lines").select("topic").distinct()
    results = _results(topics, [str(i) for i in range(folds)], models, rows)
    lines.unpersist()
    return results.select(
        "topic", F.col("variant").cast("int").alias("fold"), "model", "train_rows", "test_rows", "tp", "fp", "fn", "tn",
        accuracy().alias("accuracy"), precision().alias("precision"), recall().alias("recall"))


def review_labels(spark: SparkSession, base_dir: str, folds: int = FOLDS) -> DataFrame:
    """Labelled texts worth a second look: labelled both ways, or against all three classifiers.

    The classifiers were trained on the other folds, so no copy of the text took part. Without
    other folds to train on, nothing is contradicted and the score is 0.5.
    """
    lines, rows, models = _fit_folds(spark, base_dir, folds)
    trained = models.meta.where("model = 'nb'").select("topic", (F.col("train_rows") > 0).alias("trained"))
    said = (score_rows(models, rows.where("not is_train"), ["line_id"]).groupBy("topic", "line_id")
            .agg(F.sum("prediction").alias("yes"), F.max(F.when(F.col("model") == "nb", F.col("score"))).alias("score"))
            .join(trained, "topic").drop("topic"))
    texts = lines.select("line_id", "topic", "text", "label").join(said, "line_id").groupBy("topic", "text").agg(
        F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros"),
        F.max("yes").alias("yes"), F.max("trained").alias("trained"), F.max("score").alias("score"))
    opposite = F.col("trained") & (F.col("yes") == F.when(F.col("ones") > 0, 0).otherwise(len(MODELS)))
    reason = F.when((F.col("ones") > 0) & (F.col("zeros") > 0), "conflict").when(opposite, "contradicted")
    found = materialize(texts.withColumn("reason", reason).where("reason is not null")
                        .select("topic", "text", "ones", "zeros", "reason", "score"))
    rows.unpersist()
    lines.unpersist()
    return found


def retrain_with_feed_labels(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Do hand-made answers to posts of the feed, added to the labelled lines, improve the classifiers?

    Both trainings are judged on held-out posts of the feed. The models that saw the answers are
    published in ``out_dir``, by default a folder kept for this input.
    """
    topics = read_table(spark, base_dir, "labeled_lines").select("topic").distinct()
    lines = examples(spark, base_dir).where("is_train").select(
        F.concat(F.lit("line "), "line_id").alias("line_id"), "topic", "label", "is_train", "terms",
        F.explode(F.array(F.lit("lines"), F.lit("lines+feed"))).alias("variant"))
    answers = last_answers(read_table(spark, base_dir, "feed_labels")).join(topics, "topic", "left_semi")
    posts = scan_posts(spark, base_dir).select("post_id", "received_at", "text")
    answered = distinct_posts(posts.join(answers.select("post_id").distinct(), "post_id", "left_semi"))
    text = F.coalesce("text", F.lit(""))
    feed = answered.join(answers, "post_id").select(
        F.concat(F.lit("post "), "post_id").alias("line_id"), "topic", F.col("is_event").cast("double").alias("label"),
        is_train(text).alias("is_train"), tx.terms(text).alias("terms"),
        F.explode(F.array(F.lit("lines"), F.lit("lines+feed"))).alias("variant"))
    rows = (lines.unionByName(feed.where("variant = 'lines+feed' or not is_train"))
            .withColumn("topic", as_variant(F.col("variant"))).drop("variant").persist())
    models = fit_text_models(rows, build_vocabulary(rows))
    publish(spark, out_dir or output_folder(spark, "models-with-feed", base_dir), models.variant("lines+feed").save)
    return _results(topics, ["lines", "lines+feed"], models, rows).select(
        "topic", "model", F.col("variant").alias("trained_on"), "train_rows", "test_rows", "tp", "fp", "fn", "tn",
        precision().alias("precision"), recall().alias("recall"))
