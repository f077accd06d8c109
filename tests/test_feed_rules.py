"""Text and number rules at their edges, and streams over tables kept as part files."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventlens.functions.text import normalize, wordpunct_tokens
from eventlens.plans.registry import saved_models
from eventlens.schemas import POSTS
from eventlens.sources.labeled import parse_lines
from eventlens.streaming.ingest import ingest, read_post_table
from eventlens.streaming.jobs import stream_posts_job


def test_unicode_blanks_and_final_sigma(spark):
    row = spark.createDataFrame([("ΟΔΟΣ a　! b",)], "t string").select(
        normalize("t").alias("n"), wordpunct_tokens(normalize("t")).alias("w")).first()
    assert row.n.startswith("οδοσ") and row.w == ["οδοσ", "a", "!", "b"]


def test_labels_are_plain_numbers(spark):
    lines = [(1, "t", "1d|||x----"), (2, "t", " 1　|||x----"), (3, "t", "1.0|||x----"), (4, "t", "0f|||x")]
    found = {r.line_id: r.label for r in parse_lines(spark.createDataFrame(lines, "line_id long, topic string, line string")).collect()}
    assert found == {1: None, 2: 1.0, 3: 1.0, 4: None}


def test_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    posts = spark.read.parquet(f"{small_dir}/posts.parquet")
    posts.repartition(3).write.parquet(str(tmp_path / "posts.parquet"))
    assert stream_posts_job(spark, str(tmp_path)).count() == posts.count() == stream_posts_job(spark, small_dir).count()


def test_ingest_keeps_the_earliest_delivery_out_of_order(spark, tmp_path):
    created = datetime(2026, 3, 2, 12)
    for name, minutes in (("late", 30), ("early", 1)):
        row = (1, created, created + timedelta(minutes=minutes), (7, "ann"), "x", "en", False, None)
        spark.createDataFrame([row], POSTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        ingest(spark, str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "progress"))
    stored = read_post_table(spark, str(tmp_path / "table")).select((F.col("received_at") - F.col("created_at")).alias("d")).collect()
    assert [r.d for r in stored] == [timedelta(minutes=1)]


def test_saved_models_are_found_again(spark, small_dir):
    assert saved_models(spark, small_dir) == saved_models(spark, small_dir)
