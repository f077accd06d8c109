"""Literals and names for Spark SQL expression strings.

Wide projections and aggregations (dozens of features, thresholds or keywords) are written as
one SQL expression string each and handed to ``F.expr`` / ``selectExpr``: the JVM parses the
whole expression in one call instead of one call per operator, and the plan is the same.
"""

from __future__ import annotations

import math


def sql_string(value: str) -> str:
    """A single-quoted Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    """An exact DOUBLE literal (shortest round-trip form with the D suffix)."""
    x = float(value)
    if math.isnan(x) or math.isinf(x):
        raise ValueError(f"not a finite double: {x}")
    text = repr(x)
    return f"({text}D)" if x < 0 or text.startswith("-") else f"{text}D"


def ident(name: str) -> str:
    """A back-quoted column name."""
    return "`" + name.replace("`", "``") + "`"
