"""Declared schemas of every input table; no reader infers a schema."""

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
])

POINT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

# The feed as delivered: nested author and GeoJSON-like point (longitude first).
POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user", USER),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("coordinates", POINT),
])

# The flat post table every later stage works on.
FLAT_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

LABELED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("line", T.StringType()),
])

CORPUS_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

SITE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOPIC_PRESETS = T.StructType([
    T.StructField("preset", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("exclude_retweets", T.BooleanType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lon", T.DoubleType()),
    T.StructField("radius_miles", T.DoubleType()),
    T.StructField("box", T.ArrayType(T.DoubleType())),
    T.StructField("max_posts", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])

# Hand-made answers: whether a post of the feed tells of an event of the topic.
FEED_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("is_event", T.BooleanType()),
])

TABLES = {
    "posts": POSTS,
    "labeled_lines": LABELED_LINES,
    "corpus_files": CORPUS_FILES,
    "site_lines": SITE_LINES,
    "topic_presets": TOPIC_PRESETS,
    "feed_labels": FEED_LABELS,
}
