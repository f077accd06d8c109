"""What the monitors' accepted posts amount to: events, stories, and better thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventlens.functions.split import is_train
from eventlens.functions.text import word_runs
from eventlens.operators.materialize import materialize
from eventlens.operators.metrics import precision, recall
from eventlens.operators.presets import Preset, load_presets
from eventlens.plans.labeling import judge_monitors
from eventlens.plans.registry import text_models
from eventlens.plans.text import LR_GRID, SVM_GRID
from eventlens.sources.posts import distinct_posts, scan_posts
from eventlens.sources.tables import read_table
from eventlens.sources.versions import output_folder, publish
from eventlens.streaming.monitor import monitor_alerts

# An hour is compared with the same hour of this many days before.
USUAL_DAYS = 7
# Standard deviations of a Poisson count above the usual one that make an hour busy.
DEVIATIONS = 3
GRIDS = {"lr": LR_GRID, "svm": SVM_GRID}
# Where the models decide if a preset sets no threshold.
DEFAULTS = {"lr": 0.5, "svm": 0.0}


def _monitors(spark: SparkSession, base_dir: str) -> list[Preset]:
    return [p for p in load_presets(read_table(spark, base_dir, "topic_presets")) if p.mode == "monitor"]


def accepted_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(preset, post_id, created_at, text, user_id): every post once for each monitor that accepts it."""
    feed = scan_posts(spark, base_dir)
    alerts = monitor_alerts(distinct_posts(feed), _monitors(spark, base_dir), text_models(spark, base_dir))
    authors = distinct_posts(feed.select("post_id", "received_at", "user_id")).select("post_id", "user_id")
    return alerts.select("preset", "post_id", "created_at", "text").join(authors, "post_id")


def busy_hours(accepted: DataFrame, first_hour: int) -> DataFrame:
    """(preset, hour, usual, event) of the hours in which unusually many people reported something.

    ``hour`` counts from 1970. Consecutive busy hours share an ``event``. An hour whose usual days
    begin before ``first_hour`` is never busy.
    """
    hours = accepted.groupBy("preset", "hour").agg(F.count_distinct("user_id").alias("r"))
    same_hour = (Window.partitionBy("preset", F.pmod("hour", F.lit(24))).orderBy(F.floor(F.col("hour") / 24))
                 .rangeBetween(-USUAL_DAYS, -1))
    above = F.col("r") * USUAL_DAYS - F.col("s")
    busy = ((F.col("r") >= 2) & (above > 0) & (above * above > DEVIATIONS ** 2 * USUAL_DAYS * F.col("s"))
            & (F.col("hour") >= first_hour + 24 * USUAL_DAYS))
    return hours.withColumn("s", F.coalesce(F.sum("r").over(same_hour), F.lit(0))).where(busy).select(
        "preset", "hour", (F.col("s") / USUAL_DAYS).alias("usual"),
        (F.col("hour") - F.row_number().over(Window.partitionBy("preset").orderBy("hour"))).alias("event"))


def detect_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times at which unusually many people write posts that a monitor accepts."""
    def hour(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / 3600)

    accepted = materialize(accepted_posts(spark, base_dir).select("preset", "user_id", hour("created_at").alias("hour")))
    first = scan_posts(spark, base_dir).agg(hour(F.min("created_at"))).first()[0]
    busy = materialize(busy_hours(accepted, first or 0))
    posts = accepted.join(busy, ["preset", "hour"]).groupBy("preset", "event").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("reporters"))
    spans = busy.groupBy("preset", "event").agg(
        F.timestamp_seconds(F.min("hour") * 3600).alias("started_at"),
        F.timestamp_seconds((F.max("hour") + 1) * 3600).alias("ended_at"), F.sum("usual").alias("usual"))
    return spans.join(posts, ["preset", "event"]).select("preset", "started_at", "ended_at", "posts", "reporters", "usual")


def story(text: Column) -> Column:
    """What retweets and copies of a post have in common: its words without 'RT @name: ' and links."""
    own = F.regexp_replace(text, r"^(?:RT @[^\s\p{IsWhite_Space}:]+: )+", "")
    return F.array_join(word_runs(F.regexp_replace(own, r"(?i)https?://[^ \t\r\n]*", "")), " ")


def alert_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One entry per monitor and story, with its first post and how many posts and people repeat it."""
    first = F.min_by(F.struct("post_id", "text"), F.struct("created_at", "post_id"))
    return (accepted_posts(spark, base_dir).withColumn("story", story(F.col("text"))).groupBy("preset", "story")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("accounts"), first.alias("first"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
            .select("preset", "story", "posts", "accounts", F.col("first.post_id").alias("first_post_id"), "first_at",
                    "last_at", F.col("first.text").alias("text")))


def tune_monitors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The threshold with the best F1 on one part of the hand-judged posts, checked on the other part.

    All presets are published with the new thresholds in ``out_dir``, by default a folder kept for
    this input. A monitor without judged posts keeps its threshold.
    """
    monitors = [p for p in _monitors(spark, base_dir) if p.model in GRIDS]
    current = {p.preset: DEFAULTS[p.model] if p.threshold is None else p.threshold for p in monitors}
    choices = spark.createDataFrame(
        [(p.preset, float(current[p.preset]), float(t)) for p in monitors for t in {*GRIDS[p.model], current[p.preset]}],
        "preset string, old_threshold double, threshold double")
    if monitors:
        judged = judge_monitors(scan_posts(spark, base_dir), read_table(spark, base_dir, "feed_labels"), monitors,
                                text_models(spark, base_dir))
        answers = judged.select("preset", "is_event", "score", is_train(F.coalesce("text", F.lit(""))).alias("tunes"))
    else:
        answers = spark.createDataFrame([], "preset string, is_event boolean, score double, tunes boolean")
    says = "coalesce(score > threshold, false)"
    cells = {"tp": f"is_event and {says}", "fp": f"not is_event and {says}", "fn": f"is_event and not {says}"}
    counts = choices.join(answers, "preset", "left").groupBy("preset", "old_threshold", "threshold").agg(
        *[F.expr(f"count_if({side} and {test})").alias(f"{name}{end}")
          for side, end in (("tunes", ""), ("not tunes", "_check")) for name, test in cells.items()])
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    moved = F.round(F.abs(F.col("threshold") - F.col("old_threshold")), 6)
    checked = F.struct("threshold", precision("tp_check", "fp_check").alias("precision"),
                       recall("tp_check", "fn_check").alias("recall"))
    tuned = materialize(counts.groupBy("preset", "old_threshold").agg(
        F.max_by(checked, F.struct(f1, -moved, "threshold")).alias("new"),
        F.max_by(checked, F.col("threshold") == F.col("old_threshold")).alias("old")).select(
        "preset", "old_threshold", F.col("new.threshold").alias("new_threshold"),
        F.col("old.precision").alias("old_precision"), F.col("old.recall").alias("old_recall"),
        F.col("new.precision").alias("new_precision"), F.col("new.recall").alias("new_recall")))
    presets = read_table(spark, base_dir, "topic_presets")
    changed = presets.join(tuned.select("preset", "new_threshold"), "preset", "left").withColumn(
        "threshold", F.coalesce("new_threshold", "threshold")).select(presets.columns)
    publish(spark, out_dir or output_folder(spark, "tuned-presets", base_dir), changed.write.parquet)
    return tuned
