"""Jobs over the post feed: scans, selections, text preparation and collection."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions import text as tx
from eventlens.operators.presets import explode_passing, load_presets, with_words
from eventlens.sources.corpus import read_corpus, write_corpus
from eventlens.sources.posts import distinct_deliveries, distinct_posts, scan_posts
from eventlens.sources.tables import read_table
from eventlens.sources.versions import output_folder, publish
from eventlens.operators.materialize import materialize

DEFAULT_LANGUAGES = ("en",)
DEFAULT_SINCE = datetime(2026, 3, 15, tzinfo=timezone.utc)
RECENT_CAP = 200
TOP_WORDS = 100
BOX_PRESET = "sale_box_monitor"
GATE_PRESET = "sale_local_monitor"


def presets(spark: SparkSession, base_dir: str):
    return load_presets(read_table(spark, base_dir, "topic_presets"))


def _preset(spark, base_dir, name):
    for p in presets(spark, base_dir):
        if p.preset == name:
            return p
    raise KeyError(name)


def scan_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered row, flattened."""
    return scan_posts(spark, base_dir)


def filter_language(spark: SparkSession, base_dir: str, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """Delivered rows whose language code is exactly one of ``languages``."""
    p = scan_posts(spark, base_dir)
    return p.where(F.col("lang").isin(list(languages))).select("post_id", "received_at", "lang")


def filter_retweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows that are not retweets; a NULL flag counts as not a retweet."""
    p = scan_posts(spark, base_dir)
    return p.where(~F.coalesce(F.col("is_retweet"), F.lit(False))).select("post_id", "received_at")


def filter_since(spark: SparkSession, base_dir: str, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Rows written at or after ``since`` (creation time, not delivery time)."""
    p = scan_posts(spark, base_dir)
    return p.where(F.col("created_at") >= F.lit(since)).select("post_id", "received_at", "created_at")


def filter_bbox(spark: SparkSession, base_dir: str, preset: str = BOX_PRESET) -> DataFrame:
    """Rows whose point lies inside the preset's west/south/east/north box."""
    pr = _preset(spark, base_dir, preset)
    p = scan_posts(spark, base_dir)
    return p.where(pr.inside_box()).select("post_id", "received_at", "lat", "lon")


def filter_distance_gate(spark: SparkSession, base_dir: str, preset: str = GATE_PRESET) -> DataFrame:
    """Rows with a point whose rounded-up miles to the preset's centre are below its limit."""
    pr = _preset(spark, base_dir, preset)
    p = scan_posts(spark, base_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (p.withColumn("miles_ceil", F.ceil(pr.miles()).cast("long"))
            .where(F.col("miles_ceil") < F.lit(pr.radius_miles))
            .select("post_id", "received_at", "miles_ceil"))


def filter_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each collection preset with a circle, rows within its radius, with the distance."""
    circles = [p for p in presets(spark, base_dir) if p.mode == "collect" and p.has_circle]
    posts = scan_posts(spark, base_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    dist = F.array(*[F.struct(F.lit(p.preset).alias("preset"), p.miles().alias("miles"),
                              F.lit(p.radius_miles).alias("radius")) for p in circles])
    return (posts.select("post_id", "received_at", F.explode(dist).alias("d"))
            .where(F.col("d.miles") <= F.col("d.radius"))
            .select(F.col("d.preset").alias("preset"), "post_id", "received_at", F.col("d.miles").alias("miles")))


def filter_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every preset, the delivered rows whose text matches one of its keywords."""
    ps = presets(spark, base_dir)
    posts = with_words(scan_posts(spark, base_dir).select("post_id", "received_at", "text"))
    conds = {p.preset: p.keyword_ok() for p in ps}
    return explode_passing(posts, conds).select("preset", "post_id", "received_at")


def great_circle_miles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance from each distinct located post to the centre of every preset that has one."""
    centred = [p for p in presets(spark, base_dir) if p.center_lat is not None and p.center_lon is not None]
    posts = distinct_posts(scan_posts(spark, base_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                           .select("post_id", "received_at", "lat", "lon"))
    dist = F.array(*[F.struct(F.lit(p.preset).alias("preset"), p.miles().alias("miles")) for p in centred])
    return posts.select("post_id", F.explode(dist).alias("d")).select("post_id", "d.preset", "d.miles")


def format_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``@name:text`` per distinct delivery."""
    p = distinct_deliveries(scan_posts(spark, base_dir))
    return p.select("post_id", "received_at", tx.format_post("screen_name", "text").alias("line"))


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    p = distinct_deliveries(scan_posts(spark, base_dir).select("post_id", "received_at", "text"))
    return p.select("post_id", "received_at", tx.normalize("text").alias("norm"))


def tokenize_wordpunct(spark: SparkSession, base_dir: str) -> DataFrame:
    p = distinct_deliveries(scan_posts(spark, base_dir).select("post_id", "received_at", "text"))
    return p.select("post_id", "received_at", tx.wordpunct_tokens(tx.normalize("text")).alias("tokens"))


def filter_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    p = distinct_deliveries(scan_posts(spark, base_dir).select("post_id", "received_at", "text"))
    return p.select("post_id", "received_at",
                    tx.keep_terms(tx.wordpunct_tokens(tx.normalize("text"))).alias("tokens"))


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    p = distinct_deliveries(scan_posts(spark, base_dir).select("post_id", "received_at", "text"))
    return p.select("post_id", "received_at", tx.terms("text").alias("tokens"))


def tokenize_spaces(spark: SparkSession, base_dir: str) -> DataFrame:
    p = distinct_deliveries(scan_posts(spark, base_dir).select("post_id", "received_at", "text"))
    return p.select("post_id", "received_at", tx.space_tokens("text").alias("tokens"))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every term over all distinct posts (stop words removed).

    A common word is a hot key; the partial aggregation before the shuffle collapses it to
    one row per map task.
    """
    p = distinct_posts(scan_posts(spark, base_dir).select("post_id", "received_at", "text"))
    return (tx.explode_terms(p, [], tx.terms("text"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


def top_words(spark: SparkSession, base_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent terms, ties by term; a top-k (TakeOrderedAndProject) plan."""
    top = word_counts(spark, base_dir).orderBy(F.desc("n"), F.asc("term")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("term"))).cast("int").alias("rank"),
                      "term", "n")


def cap_recent_posts(spark: SparkSession, base_dir: str, n: int = RECENT_CAP) -> DataFrame:
    """The ``n`` most recent distinct posts (created_at, then post_id, descending)."""
    p = distinct_posts(scan_posts(spark, base_dir).select("post_id", "received_at", "created_at"))
    order = [F.desc("created_at"), F.desc("post_id")]
    top = p.orderBy(*order).limit(n)
    return top.select("post_id", "created_at", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def topic_preset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts surviving each stage of every collection preset, in one aggregation."""
    collect = [p for p in presets(spark, base_dir) if p.mode == "collect"]
    posts = with_words(distinct_posts(scan_posts(spark, base_dir)))
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, p in enumerate(collect):
        s1 = p.lang_ok()
        s2 = s1 & p.not_retweet()
        s3 = s2 & p.keyword_ok()
        s4 = s3 & p.in_circle() if p.has_circle else s3
        aggs += [F.count_if(s1).alias(f"a{i}"), F.count_if(s2).alias(f"b{i}"),
                 F.count_if(s3).alias(f"c{i}"), F.count_if(s4).alias(f"d{i}")]
    row = posts.agg(*aggs)
    per = F.array(*[F.struct(F.lit(p.preset).alias("preset"), F.col(f"a{i}").alias("lang_ok"),
                             F.col(f"b{i}").alias("not_retweet"), F.col(f"c{i}").alias("keyword"),
                             F.col(f"d{i}").alias("in_circle"),
                             F.lit(p.max_posts).cast("long").alias("max_posts"))
                    for i, p in enumerate(collect)])
    return (row.select("total", F.explode(per).alias("s"))
            .select("s.preset", "total", "s.lang_ok", "s.not_retweet", "s.keyword", "s.in_circle",
                    F.when(F.col("s.max_posts").isNull(), F.col("s.in_circle"))
                    .otherwise(F.least("s.in_circle", "s.max_posts")).alias("kept")))


def collect_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts passing each collection preset, ranked newest first per topic and cut
    at the preset's ``max_posts``. The per-topic limit runs as a partial top-k on every map
    task before the shuffle, so no task ever holds a whole topic."""
    collect = [p for p in presets(spark, base_dir) if p.mode == "collect"]
    posts = with_words(distinct_posts(scan_posts(spark, base_dir)))
    conds = {p.preset: p.collect_ok() for p in collect}
    caps = {p.preset: p.max_posts for p in collect}
    topic_of = F.create_map(*[x for p in collect for x in (F.lit(p.preset), F.lit(p.topic))])
    cap_of = F.create_map(*[x for p in collect for x in (F.lit(p.preset), F.lit(caps[p.preset] or 2**31 - 1))])
    passing = explode_passing(posts, conds)
    ranked = passing.select(
        topic_of[F.col("preset")].alias("topic"), "preset", "post_id", "created_at", "screen_name", "text",
        cap_of[F.col("preset")].alias("cap"))
    w = Window.partitionBy("topic").orderBy(F.desc("created_at"), F.desc("post_id"))
    ranked = ranked.withColumn("rank", F.row_number().over(w).cast("int"))
    if all(c is not None for c in caps.values()) and caps:
        # A literal bound lets the optimizer insert a per-task group limit before the shuffle.
        ranked = ranked.where(F.col("rank") <= F.lit(max(caps.values())))
    return (ranked.where(F.col("rank") <= F.col("cap"))
            .select("topic", "post_id", "created_at", "screen_name", "text", "rank"))


def collect_topic_corpora(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write one raw text corpus per topic; returns the collected posts.

    Each run publishes a version, with a folder of terminated records per topic, in ``out_dir``, by
    default a folder kept for this input, and reads it back to confirm that it holds the same texts.
    """
    rows = materialize(collect_candidates(spark, base_dir))
    out_dir = publish(spark, out_dir or output_folder(spark, "corpora", base_dir),
                      lambda path: write_corpus(rows.select("topic", "text"), path))
    back = read_corpus(spark, out_dir)
    missing = rows.select("topic", "text").exceptAll(back.select("topic", "text")).limit(1).count()
    if missing:
        raise RuntimeError("written corpus does not read back to the collected texts")
    return rows


def service_query_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post that each collection preset's search query matches, with the query itself.

    The gates run on each delivery; what is shuffled to find a post's earliest delivery are the
    names of the presets that it passes, not its text.
    """
    collect = [p for p in presets(spark, base_dir) if p.mode == "collect"]
    passed = F.filter(F.array(F.lit(None).cast("string"), *[F.when(p.collect_ok(), F.lit(p.preset)) for p in collect]),
                      lambda name: name.isNotNull())
    deliveries = with_words(scan_posts(spark, base_dir)).select("post_id", "received_at", passed.alias("passed"))
    first = deliveries.groupBy("post_id").agg(F.min_by("passed", "received_at").alias("passed"))
    query = F.lit(None).cast("string")
    for p in collect:
        query = F.when(F.col("preset") == p.preset, F.lit(p.query)).otherwise(query)
    return first.select(F.explode("passed").alias("preset"), "post_id").select("preset", query.alias("query"), "post_id")
