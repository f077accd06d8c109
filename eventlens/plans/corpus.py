"""Jobs over collector corpus files: record round trip, de-duplication and keyword coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import word_runs
from eventlens.operators.presets import load_presets
from eventlens.sources.corpus import RECORD_END, corpus_records, read_folders
from eventlens.sources.tables import read_table
from eventlens.sources.versions import output_folder, publish
from eventlens.operators.materialize import materialize


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus_records(read_table(spark, base_dir, "corpus_files"))


def write_records(recs: DataFrame, out_dir: str) -> None:
    """Write every record as its text followed by ``----\\n``, one folder per input file,
    records in file order, replacing earlier output. A cut-off record gets its terminator
    on the way out, as the collector writes every record; the folder's ``cut_off`` says so."""
    (recs.select("file_id", "record_no", "text", "complete")
     .repartition("file_id")
     .withColumn("cut_off", ~F.every("complete").over(Window.partitionBy("file_id")))
     .sortWithinPartitions("file_id", "record_no")
     .select("file_id", "cut_off", "text")
     .write.mode("overwrite").option("lineSep", RECORD_END).partitionBy("file_id", "cut_off").text(out_dir))


def read_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """Whole written files back as (file_id, content), cut-off ones without the last terminator."""
    kept = F.when(F.col("cut_off"), F.length("value") - len(RECORD_END)).otherwise(F.length("value"))
    folders = {"file_id": "long", "cut_off": "boolean"}
    return (read_folders(spark, out_dir, folders, wholetext=True)
            .select("file_id", F.substring("value", F.lit(1), kept).alias("content")))


def raw_corpus_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split corpus files into records, write them back in the record format, and check
    that the written corpus parses into the same records.

    The corpus is the newest version in ``out_dir``, by default a folder kept for this input.
    """
    files = read_table(spark, base_dir, "corpus_files")
    recs = materialize(corpus_records(files))
    out_dir = publish(spark, out_dir or output_folder(spark, "written-corpus", base_dir),
                      lambda path: write_records(recs, path))
    back = corpus_records(read_written(spark, out_dir).join(files.select("file_id", "topic"), "file_id"))
    key = ["file_id", "record_no", "topic", "text", "complete"]
    diff = (recs.select(*key).exceptAll(back.select(*key)).limit(1).count()
            + back.select(*key).exceptAll(recs.select(*key)).limit(1).count())
    if diff:
        raise RuntimeError("written corpus does not read back to the same records")
    return recs


def dedupe_corpus_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per topic and exact text with its copy count and first location.

    A text repeated across a third of the records is a hot key; the partial aggregation
    before the shuffle reduces it to one row per map task.
    """
    r = records(spark, base_dir)
    return (r.groupBy("topic", "text")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("file_id", "record_no")).alias("first"))
            .select("topic", "text", "copies", F.col("first.file_id").alias("first_file_id"),
                    F.col("first.record_no").alias("first_record_no")))


def corpus_keyword_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: records, records matching the topic's collection keywords, and their share.

    A file without records has no share.
    """
    collect = [p for p in load_presets(read_table(spark, base_dir, "topic_presets")) if p.mode == "collect"]
    files = read_table(spark, base_dir, "corpus_files")
    r = corpus_records(files).withColumn("words", word_runs(F.col("text")))
    match = F.lit(False)
    for p in collect:
        match = F.when(F.col("topic") == p.topic, p.keyword_ok()).otherwise(match)
    # Every file adds a row that counts for nothing, so that one without records is listed, too.
    counted = r.select("file_id", "topic", F.lit(1).alias("record"), match.alias("match")).unionByName(
        files.select("file_id", "topic", F.lit(0).alias("record"), F.lit(False).alias("match")))
    return (counted.groupBy("file_id", "topic")
            .agg(F.sum("record").alias("records"), F.count_if("match").alias("matching"))
            .select("file_id", "topic", "records", "matching",
                    F.try_divide("matching", "records").alias("share")))
