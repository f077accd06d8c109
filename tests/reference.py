"""Runs reference SQL in DuckDB and compares result sets with Spark's."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import numpy as np
import pandas as pd

TABLES = ["posts", "labeled_lines", "corpus_files", "site_lines", "topic_presets"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _canon(v):
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 4):+.4f}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: Iterable[str]) -> list[tuple]:
    cols = list(columns)
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_canon(v) for v in rec))
    return sorted(out, key=_sort_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([[r[c] for c in cols] for r in rows], columns=cols, dtype=object)
    pdf = pdf.map(lambda v: pd.Timestamp(v) if hasattr(v, "tzinfo") and hasattr(v, "year") else v)
    return cols, rows_of(pdf, cols)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-6) -> list[str]:
    """Problems found (empty when the two result sets agree as multisets)."""
    cols, got = spark_rows(spark_df)
    ref_pdf = con.execute(sql).df()
    problems = []
    if list(ref_pdf.columns) != cols:
        problems.append(f"columns differ: spark {cols} vs sql {list(ref_pdf.columns)}")
        return problems
    want = rows_of(ref_pdf.astype(object).where(ref_pdf.notna(), None), cols)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs sql {bad[0][1]}")
    return problems
