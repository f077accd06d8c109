"""Labelled training lines: ``<label>|||<text>----`` per line.

A line is valid when it holds ``|||`` and its first field, with surrounding white space
removed, reads as the number 0 or 1. The text is the second field with one trailing ``----``
removed; anything after a second ``|||`` is ignored. Malformed lines are quarantined with a
reason instead of being silently dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = "|||"
TERMINATOR = "----"
BLANKS_AROUND = r"^[\s\p{Z}\x1C-\x1F\x85]+|[\s\p{Z}\x1C-\x1F\x85]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_number(text: Column) -> Column:
    """The number that a text reads as; NULL for anything else, such as ``1d``."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """All lines with parse results: label, text, reason (NULL when valid) and shape flags."""
    line = F.col("line")
    fields = F.split(line, r"\|\|\|", -1)
    field0 = F.regexp_replace(F.get(fields, 0), BLANKS_AROUND, "")
    number = plain_number(F.col("_f0"))
    has_sep = F.instr(line, SEPARATOR) > 0
    parsed = (lines
              .withColumn("_fields", fields)
              .withColumn("_f0", field0)
              .withColumn("_num", number)
              .withColumn("_raw_text", F.get(F.col("_fields"), 1)))
    reason = (F.when(~has_sep, F.lit("no_separator"))
              .when(~F.coalesce(F.col("_num").isin(0.0, 1.0), F.lit(False)), F.lit("bad_label")))
    raw_text = F.col("_raw_text")
    text = F.when(raw_text.endswith(TERMINATOR),
                  F.substring(raw_text, F.lit(1), F.length(raw_text) - 4)).otherwise(raw_text)
    return (parsed
            .withColumn("reason", reason)
            .withColumn("label", F.when(F.col("reason").isNull(), F.col("_num")))
            .withColumn("text", F.when(F.col("reason").isNull(), text))
            .withColumn("extra_separator", F.size("_fields") > 2)
            .withColumn("has_terminator", F.coalesce(raw_text.endswith(TERMINATOR), F.lit(False)))
            .drop("_fields", "_f0", "_num", "_raw_text"))


def labeled_file_lines(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """(line_id, topic, line) of labelled text files, given as the path of each topic's file.

    Only a line feed ends a line; carriage returns and other separators belong to it. ``line_id``
    is the line's place in the files as Spark splits them. Classifiers train on the result as
    they do on a table of labelled lines.
    """
    def read(topic: str, path: str) -> DataFrame:
        return spark.read.option("lineSep", "\n").text(path).select(F.lit(topic).alias("topic"), F.col("value").alias("line"))

    lines = reduce(DataFrame.unionByName, [read(*file) for file in sorted(files.items())],
                   spark.createDataFrame([], "topic string, line string"))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "topic", "line")


def read_labeled_files(spark: SparkSession, files: dict[str, str], quarantine_path: str | None = None) -> DataFrame:
    """(topic, label, text) of the valid lines in labelled text files, one file for each topic.

    Malformed lines go to ``quarantine_path``, if given, with their topic and the reason.
    """
    lines = labeled_file_lines(spark, files)
    return scan_labeled(lines, on_malformed="drop", quarantine_path=quarantine_path).select("topic", "label", "text")


class MalformedLinesError(ValueError):
    """Raised when malformed labelled lines are found and the caller asked to fail."""


def scan_labeled(lines: DataFrame, on_malformed: str = "fail",
                 quarantine_path: str | None = None) -> DataFrame:
    """Valid labelled lines as ``line_id, topic, label, text``.

    ``on_malformed``: ``"fail"`` raises when any line is malformed, ``"drop"`` keeps going.
    When ``quarantine_path`` is given, malformed lines are written there with their reason.
    """
    parsed = parse_lines(lines)
    if quarantine_path is not None:
        (parsed.where(F.col("reason").isNotNull())
         .select("line_id", "topic", "line", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
    if on_malformed == "fail":
        bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "reason").limit(5).collect()
        if bad:
            raise MalformedLinesError(
                f"malformed labelled lines, e.g. {[(r.line_id, r.reason) for r in bad]}")
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    return (parsed.where(F.col("reason").isNull())
            .select("line_id", "topic", "label", "text"))
