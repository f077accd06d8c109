"""Continuous ingestion of the delivered feed into a flat post table keyed by ``post_id``.

The feed redelivers posts (same content, another ``received_at``) and repeats rows; the table
keeps the earliest delivery of each post. Its folders are

    created_day=<day>/generation=<n>/batch_id=<m>

A micro-batch compares its posts with the stored ones of the same days. New posts are added to
the day's current generation. Where a stored post turns out to have an earlier delivery, the
batch writes that day again, merged, as a new generation; no other day is touched. Readers take
the newest generation of each day, which becomes visible as a whole. A replayed micro-batch
looks at earlier batches only and rewrites only its own folders, so a restart neither repeats
nor loses posts. Replaced generations stay until the table's owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.schemas import FLAT_POSTS
from eventlens.sources.posts import distinct_posts, flatten_posts, read_post_stream
from eventlens.streaming.sinks import run_available

LATE_AFTER = "INTERVAL 10 MINUTES"


def _day(ts: str = "created_at"):
    return F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("long")


def _generations(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, int]:
    """The newest generation of each stored day, as earlier batches than ``before`` left it."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/created_day=*/generation=*")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders) or []
    newest: dict[int, int] = {}
    for status in found:
        path = status.getPath()
        day, generation = (int(p.getName().partition("=")[2]) for p in (path.getParent(), path))
        if before is None or generation < before:
            newest[day] = max(generation, newest.get(day, generation))
    return newest


def _read(spark: SparkSession, table_dir: str, generations: dict[int, int]) -> DataFrame:
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FLAT_POSTS)}, " \
             "created_day long, generation long, batch_id long"
    folders = [f"{table_dir}/created_day={day}/generation={n}" for day, n in generations.items()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*folders)


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge nested posts into the table; the days that a batch touches fit on the driver."""
    spark = batch.sparkSession
    first = distinct_posts(flatten_posts(batch)).withColumn("created_day", _day()).persist()
    days = {r["created_day"] for r in first.select("created_day").distinct().collect()}
    # Generations are numbered by the batch that wrote them; the first of a day is -1.
    current = {day: n for day, n in _generations(spark, table_dir, batch_id).items() if day in days}
    stored = _read(spark, table_dir, current).where(F.col("batch_id") < batch_id)
    known = stored.select("created_day", "post_id", F.col("received_at").alias("stored_at"))
    compared = first.join(known, ["created_day", "post_id"], "left").persist()
    earlier = F.col("received_at") < F.col("stored_at")
    outdated = [r["created_day"] for r in compared.where(earlier).select("created_day").distinct().collect()]
    again = F.col("created_day").isin(outdated)
    numbers = F.create_map(*[F.lit(v) for pair in (current or {0: -1}).items() for v in pair])
    generation = F.coalesce(F.try_element_at(numbers, F.col("created_day").cast("int")), F.lit(-1))
    added = (compared.where(F.col("stored_at").isNull() & ~again).drop("stored_at")
             .withColumn("generation", generation.cast("long")))
    columns = [*FLAT_POSTS.fieldNames(), "created_day"]
    merged = distinct_posts(stored.where(again).select(columns).unionByName(first.where(again).select(columns)))
    (added.unionByName(merged.withColumn("generation", F.lit(batch_id).cast("long")))
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("created_day", "generation", "batch_id").parquet(table_dir))
    compared.unpersist()
    first.unpersist()


def ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
           max_files_per_trigger: int | None = None) -> None:
    """Ingest everything the feed holds now; resumable from ``checkpoint_dir``."""
    stream = read_post_stream(spark, source_dir, max_files_per_trigger)
    run_available(stream.writeStream
                  .foreachBatch(lambda df, bid: merge_batch(df, bid, table_dir))
                  .option("checkpointLocation", checkpoint_dir))


def read_post_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored posts, each once, with the ``late`` flag (delivered over 10 minutes after creation)."""
    stored = _read(spark, table_dir, _generations(spark, table_dir)).select(*FLAT_POSTS.fieldNames())
    return stored.withColumn("late", F.col("received_at") > F.col("created_at") + F.expr(LATE_AFTER))
