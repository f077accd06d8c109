"""Jobs that keep the labelled lines in step with the feed: new sheets to label, and drifting words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.config import MIN_TERM_COUNT
from eventlens.functions import text as tx
from eventlens.operators.materialize import materialize
from eventlens.operators.metrics import precision, recall
from eventlens.operators.presets import Preset, explode_passing, load_presets, with_words
from eventlens.operators.text_models import TextModels
from eventlens.operators.vocabulary import term_counts
from eventlens.plans.corpus import records
from eventlens.plans.posts import word_counts
from eventlens.plans.registry import examples, text_models
from eventlens.plans.text import score_rows
from eventlens.sources.posts import distinct_posts, scan_posts
from eventlens.sources.tables import read_table
from eventlens.sources.versions import output_folder, publish
from eventlens.streaming.monitor import in_place, monitor_scores


def one_line(text: Column) -> Column:
    """The text as a field of a labelled line: without line feeds and field separators."""
    return F.regexp_replace(F.replace(text, F.lit("\n"), F.lit(" ")), r"\|{3,}", "|")


def prepare_labeling_round(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collected texts that nobody has labelled yet, with the label that naive Bayes suggests.

    Each topic's sheet of labelled lines is published in ``out_dir``, by default a folder kept for
    this input. A topic without training rows gets the score 0.5.
    """
    collected = (records(spark, base_dir).where("complete").select("topic", one_line(F.col("text")).alias("text"))
                 .groupBy("topic", "text").agg(F.count(F.lit(1)).alias("copies")))
    labeled = examples(spark, base_dir).select("topic", one_line(F.col("text")).alias("text"))
    new = materialize(collected.join(labeled, ["topic", "text"], "left_anti")
                      .withColumn("row", F.monotonically_increasing_id()))
    scores = score_rows(text_models(spark, base_dir), new.select("row", "topic", tx.terms("text").alias("terms")),
                        ["row"], ("nb",))
    suggested = (F.col("score") > 0.5).cast("int")
    sheet = materialize(new.join(scores.select("row", "score"), "row").select(
        "topic", "text", "copies", "score", suggested.alias("suggested"),
        F.concat(suggested.cast("string"), F.lit("|||"), "text", F.lit("----")).alias("line")))
    publish(spark, out_dir or output_folder(spark, "labeling-sheets", base_dir),
            lambda path: sheet.select("topic", "line").write.option("lineSep", "\n").partitionBy("topic").text(path))
    return sheet


def vocabulary_drift(spark: SparkSession, base_dir: str, min_count: int = MIN_TERM_COUNT) -> DataFrame:
    """Vocabulary terms that are rare in the feed, and frequent feed terms that the vocabulary lacks.

    Both sides use the vocabulary's cut-off, with the feed scaled to the size of the topic's
    training rows: a term is frequent if feed_n * (all training terms) >= cut-off * (all feed terms).
    """
    train = materialize(term_counts(examples(spark, base_dir)).withColumnRenamed("n", "train_n"))
    feed = materialize(word_counts(spark, base_dir).withColumnRenamed("n", "feed_n"))
    in_feed = feed.agg(F.sum("feed_n")).first()[0] or 0
    # One number per topic, and there are few topics.
    sizes = {r.topic: r.size for r in train.groupBy("topic").agg(F.sum("train_n").alias("size")).collect()}

    def frequent(size: int) -> Column:
        whole = "decimal(19,0)"
        return F.col("feed_n").cast(whole) * F.lit(size).cast(whole) >= F.lit(min_count * in_feed).cast("decimal(38,0)")

    topics = F.filter(F.array(F.lit(None).cast("string"), *[F.when(frequent(n), F.lit(t)) for t, n in sizes.items()]),
                      lambda t: t.isNotNull())
    found = feed.select("term", "feed_n", topics.alias("topics"))
    known = train.where(F.col("train_n") >= min_count).join(found, "term", "left").where(
        F.lit(in_feed == 0) | ~F.coalesce(F.array_contains("topics", F.col("topic")), F.lit(False)))
    missing = (found.select("term", "feed_n", F.explode("topics").alias("topic"))
               .join(train, ["topic", "term"], "left").where(F.coalesce("train_n", F.lit(0)) < min_count))
    return known.withColumn("kind", F.lit("rare")).unionByName(
        missing.withColumn("kind", F.lit("missing")), allowMissingColumns=True).select(
        "topic", "term", "kind", F.coalesce("train_n", F.lit(0)).cast("long").alias("train_n"),
        F.coalesce("feed_n", F.lit(0)).cast("long").alias("feed_n"))


def last_answers(answers: DataFrame) -> DataFrame:
    """(post_id, topic, is_event): the last answer of each post and topic that says something."""
    return (answers.where("is_event is not null").groupBy("post_id", "topic")
            .agg(F.max_by("is_event", "label_id").alias("is_event")))


def judge_monitors(posts: DataFrame, answers: DataFrame, monitors: list[Preset], models: TextModels) -> DataFrame:
    """(preset, post_id, text, is_event, gated, alerted, score) of flat ``posts`` that have an answer for the monitor's topic.

    ``answers`` holds (label_id, post_id, topic, is_event); a post's last answer that says
    something counts. A monitor with a circle or box is judged on posts in its place. ``gated``
    says that the post passes language and keywords, ``alerted`` that the model accepts it, too;
    ``score`` is the model's, null for posts that it never sees.
    """
    last = last_answers(answers)
    posts = materialize(distinct_posts(posts.join(last.select("post_id").distinct(), "post_id", "left_semi")))
    passed = F.array(*[F.when(p.lang_ok() & p.keyword_ok(), F.lit(p.preset)) for p in monitors])
    judged = explode_passing(with_words(posts).withColumn("passed", passed).join(last, "post_id"),
                             {p.preset: (F.col("topic") == p.topic) & in_place(p) for p in monitors})
    scores = monitor_scores(posts, monitors, models).select("preset", "post_id", "score", (F.col("prediction") == 1).alias("alerted"))
    return judged.join(scores, ["preset", "post_id"], "left").select(
        "preset", "post_id", "text", "is_event", "score", F.coalesce(F.array_contains("passed", F.col("preset")), F.lit(False)).alias("gated"),
        F.coalesce("alerted", F.lit(False)).alias("alerted"))


def monitor_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many events each monitor finds, misses or invents, by hand-made answers to posts of its feed."""
    monitors = [p for p in load_presets(read_table(spark, base_dir, "topic_presets")) if p.mode == "monitor"]
    judged = judge_monitors(scan_posts(spark, base_dir), read_table(spark, base_dir, "feed_labels"), monitors,
                            text_models(spark, base_dir))
    counts = judged.groupBy("preset").agg(
        F.count(F.lit(1)).alias("labelled"), F.expr("count_if(is_event and alerted) as tp"),
        F.expr("count_if(not is_event and alerted) as fp"), F.expr("count_if(is_event and not alerted) as fn"),
        F.expr("count_if(not is_event and not alerted) as tn"), F.expr("count_if(is_event and not gated) as gate_misses"))
    every = spark.createDataFrame([(p.preset,) for p in monitors], "preset string")
    return every.join(counts, "preset", "left").fillna(0).select(
        "preset", "labelled", "tp", "fp", "fn", "tn", "gate_misses", precision().alias("precision"), recall().alias("recall"))


def suggest_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of events that a monitor's keywords miss, and how many posts each word would let in.

    Only posts in the monitor's languages and place count, each once for every word.
    """
    monitors = [p for p in load_presets(read_table(spark, base_dir, "topic_presets")) if p.mode == "monitor"]
    topics = spark.createDataFrame([(p.preset, p.topic) for p in monitors], "preset string, topic string")
    posts = with_words(distinct_posts(scan_posts(spark, base_dir)))
    missed = explode_passing(posts, {p.preset: p.lang_ok() & in_place(p) & ~p.keyword_ok() for p in monitors})
    answered = (missed.select("preset", "post_id", tx.terms("text").alias("terms")).join(F.broadcast(topics), "preset")
                .join(last_answers(read_table(spark, base_dir, "feed_labels")), ["post_id", "topic"], "left"))
    return (tx.explode_terms(answered, ["preset", "is_event"], F.array_distinct("terms")).groupBy("preset", "term")
            .agg(F.expr("count_if(is_event)").alias("events"), F.expr("count_if(not is_event)").alias("others"),
                 F.count(F.lit(1)).alias("feed_posts")).where("events > 0"))
