"""Reference SQL, one statement per query, for DuckDB over the input tables as views.

Each ``<query>.sql`` file states in plain SQL what the query of the same name returns, so a
second engine can check the Spark job. Queries whose result comes from an iterative solver
(logistic regression, linear SVM, fixed-step gradient descent) or from a streaming sink
have no file here; their tests check the solver or compare the stream with the batch job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
