"""Collector corpus files: post texts, each followed by ``----\\n``.

A record may span lines and hold blank lines or dashes. Splitting after every terminator
gives the records; a non-empty tail after the last terminator is a cut-off record. Writing
uses Spark's text sink with ``----\\n`` as line separator, and the same option reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "----\n"


def corpus_records(files: DataFrame) -> DataFrame:
    """One row per file and record: ``file_id, record_no, topic, text, complete``.

    ``record_no`` counts from 1 in file order. Empty records are kept; a trailing empty piece
    (content ending in a terminator) is not a record.
    """
    pieces = F.split(F.col("content"), RECORD_END, -1)
    exploded = files.select("file_id", "topic", F.size(pieces).alias("_n"),
                            F.posexplode(pieces).alias("_pos", "text"))
    is_last = F.col("_pos") == F.col("_n") - 1
    return (exploded
            .where(~is_last | (F.col("text") != ""))
            .select("file_id", (F.col("_pos") + 1).cast("int").alias("record_no"), "topic", "text",
                    (~is_last).alias("complete")))


def write_corpus(records: DataFrame, path: str, partition_by: str | None = "topic") -> None:
    """Write ``text`` values as records ended by ``----\\n``, replacing earlier output.

    With ``partition_by`` each value of that column gets its own folder, so a reader can
    prune to one topic. A text that holds the terminator itself turns into several records;
    ``pieces``, the innermost folder, says how many records each of its texts has.
    """
    folders = [partition_by] if partition_by else []
    pieces = F.when(F.contains("text", F.lit(RECORD_END)), F.size(F.split("text", RECORD_END, -1))).otherwise(1)
    (records.select("text", *folders, pieces.alias("pieces"))
     .write.mode("overwrite").option("lineSep", RECORD_END).partitionBy(*folders, "pieces").text(path))


def read_folders(spark: SparkSession, path: str, folders: dict[str, str], **options) -> DataFrame:
    """``value`` and the folder columns, by name and type, of text files; a corpus without any
    file has no folders, and no rows."""
    found = spark.read.text(path, **options)
    return found.select("value", *[(F.col(c) if c in found.columns else F.lit(None)).cast(kind).alias(c)
                                   for c, kind in folders.items()])


def read_corpus(spark: SparkSession, path: str, partition_by: str | None = "topic") -> DataFrame:
    """Texts of a written corpus folder, and the column that it was partitioned by.

    The few texts of several records are put together from whole files, where order is kept.
    """
    folders = ({partition_by: "string"} if partition_by else {}) | {"pieces": "int"}
    single = read_folders(spark, path, folders, lineSep=RECORD_END).where("pieces = 1")
    several = read_folders(spark, path, folders, wholetext=True).where("pieces > 1")
    records = F.split("value", RECORD_END, -1)
    starts = F.sequence(F.lit(1), F.size(records) - F.col("pieces"), F.col("pieces"))
    texts = F.transform(starts, lambda at: F.array_join(F.slice(records, at, F.col("pieces")), RECORD_END))
    joined = several.withColumn("value", F.explode(texts))
    return single.unionByName(joined).withColumnRenamed("value", "text").drop("pieces")
