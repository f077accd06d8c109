"""Keyword matching on whole words.

A text's words are its maximal runs of Unicode letters, digits and underscore after
lower-casing, so ``#Deal`` gives ``deal`` while ``wholesale`` is not ``sale``. Keyword
entries are alternatives; an entry of several words matches when all of them occur, in any
order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.sqlexpr import ident, sql_string

_WORD = re.compile(r"[^\W]+", re.UNICODE)


def entry_words(entry: str) -> list[str]:
    """Words of one keyword entry, lower-cased, as the text side splits them."""
    return _WORD.findall(entry.lower())


def matches_any_sql(words: str, keywords: Sequence[str]) -> str:
    """SQL condition: every word of at least one keyword entry is in array column ``words``.

    Entries without any word never match. A plain boolean expression of ``array_contains``
    calls, so it stays inside whole-stage code generation.
    """
    conds = []
    for entry in keywords:
        ws = entry_words(entry)
        if ws:
            conds.append("(" + " AND ".join(f"array_contains({ident(words)}, {sql_string(w)})"
                                            for w in dict.fromkeys(ws)) + ")")
    return " OR ".join(conds) if conds else "false"


def matches_any(words: str, keywords: Sequence[str]) -> Column:
    """``matches_any_sql`` as a Column."""
    return F.expr(matches_any_sql(words, keywords))
