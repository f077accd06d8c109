"""Tab-separated web-page records of the tabular experiment.

Each record has 27 tab-separated fields wrapped in double quotes and no header: url, page id,
page content, category, 22 numeric features (``?`` = missing) and a 0/1 label. Splitting
does no quote handling, so a tab inside the content field yields an extra field; such lines
are set aside by the typed reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.sqlexpr import sql_string
from eventlens.sources.labeled import NUMBER

N_FIELDS = 27
N_FEATURES = 22
FEATURES = [f"f{i}" for i in range(N_FEATURES)]
MISSING = "?"


def fields(line="line") -> Column:
    """The line split at every tab, with every double quote removed from each field."""
    line = F.col(line) if isinstance(line, str) else line
    return F.transform(F.split(line, "\t", -1), lambda f: F.replace(f, F.lit('"'), F.lit("")))


def with_fields(site_lines: DataFrame) -> DataFrame:
    """``line_no, n_fields, fields`` for every line, whatever its width."""
    return (site_lines
            .select("line_no", fields("line").alias("fields"))
            .select("line_no", F.size("fields").alias("n_fields"), "fields"))


def typed_pages(site_lines: DataFrame) -> DataFrame:
    """Typed columns of the 27-field lines: url, page_id, category, f0-f21 and label."""
    fl = with_fields(site_lines).where(F.col("n_fields") == N_FIELDS)
    numbers = [f"CASE WHEN get(fields, {4 + i}) = '{MISSING}' THEN 0.0D "
               f"WHEN get(fields, {4 + i}) RLIKE {sql_string(NUMBER)} THEN try_cast(get(fields, {4 + i}) AS DOUBLE) END AS {name}"
               for i, name in enumerate(FEATURES)]
    return fl.selectExpr(
        "line_no", "get(fields, 0) AS url", "try_cast(get(fields, 1) AS BIGINT) AS page_id", "get(fields, 3) AS category",
        *numbers, f"try_cast(get(fields, {N_FIELDS - 1}) AS INT) AS label")


def rejected_pages(site_lines: DataFrame) -> DataFrame:
    """Lines set aside because their field count is not 27, with the count found."""
    counted = site_lines.select("line_no", F.size(fields("line")).alias("n_fields"), "line")
    return counted.where(F.col("n_fields") != N_FIELDS)


def feature_array(cols=FEATURES) -> Column:
    return F.array(*[F.col(c) for c in cols])
