"""Event monitors: score posts with saved text models and emit the accepted ones.

A monitor preset names a topic, keywords, languages, an optional circle or box, a model kind
(``lr``, ``nb`` or ``svm``) and a decision threshold (probability for lr, raw margin for
svm). Gating is a single pass of column expressions; scoring joins the post's distinct terms
to the saved weights (broadcast when the bundle's size allows) and sums them per post. The
same ``monitor_scores`` function serves the batch backfill and every streaming micro-batch,
so alerts from a stream equal the batch result over the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions import text as tx
from eventlens.operators.lookup import fits_every_task
from eventlens.operators.presets import Preset, explode_passing, with_words
from eventlens.operators.scoring import linear_raw, model_score
from eventlens.operators.text_models import TextModels
from eventlens.sources.posts import stream_posts
from eventlens.streaming.sinks import read_sink, write_batch

ALERTS = T.StructType([
    T.StructField("preset", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("miles", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])


def in_place(p: Preset) -> Column:
    """The circle and box tests of a monitor preset, as far as it has them."""
    cond = F.lit(True)
    if p.has_circle:
        cond = cond & F.col("lat").isNotNull() & F.col("lon").isNotNull() & p.gate_circle()
    if p.has_box:
        cond = cond & p.inside_box()
    return cond


def gate(p: Preset) -> Column:
    """Language, keyword and (when set) circle or box tests of a monitor preset."""
    return p.lang_ok() & p.keyword_ok() & in_place(p)


def _lookup(monitors: list[Preset], value) -> Column:
    pairs = []
    for p in monitors:
        pairs += [F.lit(p.preset), F.lit(value(p))]
    return F.create_map(*pairs)[F.col("preset")]


def monitor_scores(posts: DataFrame, monitors: list[Preset], models: TextModels) -> DataFrame:
    """Every (input row, monitor) passing the monitor's gates, with score and prediction.

    ``posts``: flat posts. Output: preset, post_id, received_at, text, miles, created_at, score,
    prediction (INT). One output row per input row and passing monitor: redeliveries are
    scored again, and exact copies of a row get one output row each.
    """
    if not monitors:
        raise ValueError("no monitor presets")
    # Only posts in a language of some monitor are split into words.
    spoken = posts.where(F.col("lang").isin(list(dict.fromkeys(lang for p in monitors for lang in p.languages))))
    rows = with_words(spoken.select("post_id", "created_at", "received_at", "text", "lang", "lat", "lon"))
    gated = explode_passing(rows, {p.preset: gate(p) for p in monitors})
    miles = F.lit(None).cast("double")
    for p in monitors:
        if p.has_circle:
            miles = F.when(F.col("preset") == p.preset, p.miles()).otherwise(miles)
    # Rows equal in (post_id, received_at) are copies of one delivery: score each delivery
    # once per monitor, keyed deterministically, and emit it once per copy.
    deliveries = (gated.groupBy("preset", "post_id", "received_at")
                  .agg(F.any_value("text").alias("text"), F.any_value(miles).alias("miles"),
                       F.any_value("created_at").alias("created_at"), F.count(F.lit(1)).alias("copies")))
    keyed = deliveries.select(
        "preset", "post_id", "received_at", "text", "miles", "created_at", "copies",
        _lookup(monitors, lambda p: p.topic).alias("topic"),
        _lookup(monitors, lambda p: p.model).alias("model"),
        tx.terms("text").alias("terms"))
    key, rest = ["preset", "post_id", "received_at"], ["text", "miles", "created_at", "copies"]
    # Broadcast weights leave a delivery's terms where they are, so its other columns stay with them and
    # the feed is read once. Larger weights shuffle every term, which then travels without the text.
    stay = fits_every_task(models.weight_rows)
    raw = linear_raw(keyed, key + rest if stay else key, ["topic", "model"], models.weights, models.meta,
                     models.weight_rows)
    if not stay:
        raw = raw.join(keyed.select(*key, *rest), key)
    thr = _lookup(monitors, lambda p: p.threshold)
    score = model_score(F.col("model"), F.col("raw"))
    decided = F.when(thr.isNull(), F.col("raw") > 0).otherwise(score > thr)
    return raw.select(
        "preset", "post_id", "received_at", "text", "miles", "created_at", score.alias("score"),
        decided.cast("int").alias("prediction"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")


def monitor_alerts(posts: DataFrame, monitors: list[Preset], models: TextModels) -> DataFrame:
    """Rows predicted 1, with the columns of ``ALERTS``."""
    return (monitor_scores(posts, monitors, models).where(F.col("prediction") == 1)
            .select(*ALERTS.fieldNames()))


def start_monitor(posts: DataFrame, models: TextModels, monitors: list[Preset], sink_dir: str,
                  checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Score a stream of flat posts and append alerts, until the query is stopped.

    ``trigger`` is what ``DataStreamWriter.trigger`` takes, e.g. ``processingTime="10 seconds"``;
    without it a micro-batch starts as soon as the one before has ended.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(monitor_alerts(batch, monitors, models), batch_id, sink_dir)

    writer = posts.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(**trigger) if trigger else writer).start()


def run_monitor(spark: SparkSession, source_dir: str, model_path: str, monitors: list[Preset],
                sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score everything the feed holds now with the saved bundle and append alerts.

    The bundle is loaded once at start (never retrained). Progress is checkpointed; running
    again with the same checkpoint continues after the last committed micro-batch.
    """
    models = TextModels.load(spark, model_path)
    models.weights.persist()
    stream = stream_posts(spark, source_dir, max_files_per_trigger)
    try:
        start_monitor(stream, models, monitors, sink_dir, checkpoint_dir, availableNow=True).awaitTermination()
    finally:
        models.weights.unpersist()
    return read_sink(spark, sink_dir, ALERTS)
