from pyspark.sql import functions as F

from eventlens.plans.corpus import corpus_keyword_coverage, read_written, write_records
from eventlens.sources.corpus import corpus_records, read_corpus, write_corpus

# Made-up collector files: multi-line records with blank lines, a record ending in a dash,
# an empty record, dashes in mid-line, and a cut-off file.
FILES = [
    (1, "sale", "one----\ntwo\n\nlines----\nthree-----\n----\nmid ----- dash----\n"),
    (2, "party", "whole----\ncut off tail"),
]


def _files(spark):
    return spark.createDataFrame(FILES, "file_id long, topic string, content string")


def test_records(spark):
    rows = corpus_records(_files(spark)).orderBy("file_id", "record_no").collect()
    assert [(r.file_id, r.record_no, r.text, r.complete) for r in rows] == [
        (1, 1, "one", True), (1, 2, "two\n\nlines", True), (1, 3, "three-", True),
        (1, 4, "", True), (1, 5, "mid ----- dash", True),
        (2, 1, "whole", True), (2, 2, "cut off tail", False),
    ]


def test_records_rebuild_content(spark):
    rows = corpus_records(_files(spark)).orderBy("file_id", "record_no").collect()
    rebuilt = {}
    for r in rows:
        rebuilt[r.file_id] = rebuilt.get(r.file_id, "") + r.text + ("----\n" if r.complete else "")
    assert rebuilt == {f: c for f, _, c in FILES}


def test_written_records_read_back(spark, tmp_path):
    recs = corpus_records(_files(spark))
    out = str(tmp_path / "out")
    write_records(recs, out)
    back = corpus_records(read_written(spark, out).join(_files(spark).select("file_id", "topic"), "file_id"))
    key = ["file_id", "record_no", "text", "complete"]
    assert sorted(back.select(*key).collect()) == sorted(recs.select(*key).collect())


def test_topic_corpus_round_trip(spark, tmp_path):
    recs = corpus_records(_files(spark))
    out = str(tmp_path / "corpus")
    write_corpus(recs.select("topic", "text"), out)
    back = read_corpus(spark, out)
    assert sorted(back.select("topic", "text").collect()) == sorted(recs.select("topic", "text").collect())


def test_texts_with_terminators_read_back(spark, tmp_path):
    # Made-up texts that hold the record terminator.
    texts = [("sale", t) for t in ("a----\nb", "c----\n", "----\n----\nd", "e----\nf", "plain", "")]
    written = spark.createDataFrame(texts, "topic string, text string").coalesce(1)
    for _ in range(2):  # a second run replaces the first
        write_corpus(written, str(tmp_path / "corpus"))
    back = read_corpus(spark, str(tmp_path / "corpus"))
    assert sorted((r.topic, r.text) for r in back.collect()) == sorted(texts)


def test_coverage_lists_files_without_records(spark, small_dir, tmp_path):
    for table in ("corpus_files", "topic_presets"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    files = spark.read.parquet(f"{small_dir}/corpus_files.parquet")
    empty = files.limit(1).withColumn("file_id", F.lit(-1).cast("long")).withColumn("content", F.lit(""))
    empty.write.mode("append").parquet(f"{tmp_path}/corpus_files.parquet")
    found = corpus_keyword_coverage(spark, str(tmp_path))
    assert found.count() == files.count() + 1
    row = found.where("file_id = -1").first()
    assert (row.records, row.matching, row.share) == (0, 0, None)
