import hashlib

import pytest
from pyspark.sql import functions as F

from eventlens.functions.split import is_train
from eventlens.operators.text_models import train_text_models
from eventlens.sources.labeled import (MalformedLinesError, labeled_file_lines, parse_lines, read_labeled_files,
                                       scan_labeled)
from eventlens.sources.tables import read_table

# Made-up labelled lines: a duplicate pair, emoji, single pipes without terminator, a
# second separator, an empty text, readable labels and malformed lines.
LINES = [
    "1|||Big SALE on lamps today #deal----",
    "1|||Big SALE on lamps today #deal----",
    "0|||Missed the bus, no big deal 🙂----",
    "1|||Boots | coats | hats at half price",
    "0|||kept|||lost----",
    "0|||----",
    " 1 |||spaced label----",
    "1.0|||decimal label",
    "no separator here",
    "yes|||worded label----",
    "|||empty label----",
    "?|||unknown----",
    "2|||out of range----",
]


def _lines(spark):
    return spark.createDataFrame([(i, "sale", line) for i, line in enumerate(LINES)],
                                 "line_id long, topic string, line string")


def test_fails_by_default(spark):
    with pytest.raises(MalformedLinesError):
        scan_labeled(_lines(spark))


def test_drop_keeps_valid_rows(spark, tmp_path):
    q = str(tmp_path / "quarantine")
    rows = scan_labeled(_lines(spark), on_malformed="drop", quarantine_path=q).orderBy("line_id").collect()
    assert [(r.label, r.text) for r in rows] == [
        (1.0, "Big SALE on lamps today #deal"),
        (1.0, "Big SALE on lamps today #deal"),
        (0.0, "Missed the bus, no big deal 🙂"),
        (1.0, "Boots | coats | hats at half price"),
        (0.0, "kept"),
        (0.0, ""),
        (1.0, "spaced label"),
        (1.0, "decimal label"),
    ]
    bad = {r.line_id: r.reason for r in spark.read.parquet(q).collect()}
    assert bad == {8: "no_separator", 9: "bad_label", 10: "bad_label", 11: "bad_label", 12: "bad_label"}


def test_shape_flags(spark):
    p = {r.line_id: r for r in parse_lines(_lines(spark)).collect()}
    assert p[4].extra_separator and not p[0].extra_separator
    assert not p[3].has_terminator and p[0].has_terminator


def test_split_matches_md5_rule_and_ignores_partitioning(spark):
    texts = [f"text {i} ünï" for i in range(300)] + [""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = {t: int(hashlib.md5(f"17:{t}".encode()).hexdigest()[:8], 16) % 100 < 60 for t in texts}
    for parts in (1, 7):
        got = {r.text: r.tr for r in df.repartition(parts).select("text", is_train("text").alias("tr")).collect()}
        assert got == expected
    share = sum(expected.values()) / len(expected)
    assert 0.45 < share < 0.75


def test_files_end_lines_only_at_line_feeds(spark, tmp_path):
    # Invented labelled lines; the last one of a file may lack its line feed.
    (tmp_path / "a.txt").write_bytes("1|||one\r\u2028 two----\r\n0 |||x|||y\n\nno label\n 1|||last----".encode())
    (tmp_path / "b.txt").write_bytes(b"")
    files = {"party": str(tmp_path / "a.txt"), "sale": str(tmp_path / "b.txt")}
    found = read_labeled_files(spark, files, str(tmp_path / "bad"))
    assert sorted(map(tuple, found.collect())) == [
        ("party", 0.0, "x"), ("party", 1.0, "last"), ("party", 1.0, "one\r\u2028 two----\r")]
    bad = spark.read.parquet(str(tmp_path / "bad")).select("topic", "line", "reason")
    assert sorted(map(tuple, bad.collect())) == [("party", "", "no_separator"), ("party", "no label", "no_separator")]


def test_classifiers_train_from_files_as_from_the_table(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "labeled_lines").where("not contains(line, '\n')")
    files = {r.topic: str(tmp_path / r.topic) for r in lines.select("topic").distinct().collect()}
    for topic, path in files.items():
        lines.where(F.col("topic") == topic).select("line").write.option("lineSep", "\n").text(path)
    tables = [train_text_models(rows, models=("nb",))[0].weights.select("topic", "term", F.round("weight", 9))
              for rows in (lines, labeled_file_lines(spark, files))]
    assert tables[0].exceptAll(tables[1]).isEmpty() and tables[1].exceptAll(tables[0]).isEmpty()
