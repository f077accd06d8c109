"""Text normalisation and tokenisation as JVM-side Column expressions.

Every function takes and returns a Column, so the same expression serves a batch scan, a
streaming query and a test. Word characters are Unicode letters, Unicode numbers and the
underscore; Java's ``\\w`` would be ASCII-only and would cut accented words apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.config import STOP_WORDS

WORD_RUN = r"[\p{L}\p{N}_]+"
WORD_OR_PUNCT_RUN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x1C-\x1F\x85]+"
HAS_ASCII_LETTER = "[a-z]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lower(text: Column) -> Column:
    """Lower-case each character by itself: a capital sigma never becomes a final one."""
    return F.lower(F.translate(text, "Σ", "σ"))


def normalize(text) -> Column:
    """Carriage returns become spaces, then the text is lower-cased; NULL stays NULL."""
    return _lower(F.translate(_col(text), "\r", " "))


def wordpunct_tokens(text) -> Column:
    """Runs of word characters and runs of other non-blank characters, in order.

    Applied to already normalised text; NULL text gives an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(WORD_OR_PUNCT_RUN), 0),
        F.array().cast("array<string>"),
    )


def word_runs(text) -> Column:
    """Maximal runs of word characters of lower-cased text; NULL gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(_lower(_col(text)), F.lit(WORD_RUN), 0),
        F.array().cast("array<string>"),
    )


def keep_terms(tokens) -> Column:
    """Keep tokens of at least three characters that contain an ASCII letter."""
    return F.filter(_col(tokens), lambda t: (F.length(t) >= 3) & t.rlike(HAS_ASCII_LETTER))


def drop_stop_words(tokens) -> Column:
    """Remove every token equal to a stop word; other tokens keep order and repeats."""
    stop = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS)])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, t))


def terms(text) -> Column:
    """Terms of a raw text as the classifiers see them: normalised word runs of 3+ characters
    with a letter, stop words removed. Punctuation runs never hold a letter, so word runs
    alone give the same result as word-and-punctuation tokens followed by the filter."""
    runs = F.coalesce(
        F.regexp_extract_all(normalize(text), F.lit(WORD_RUN), 0),
        F.array().cast("array<string>"),
    )
    return drop_stop_words(keep_terms(runs))


def space_tokens(text) -> Column:
    """Older tokenizer: normalised text split at single spaces, keeping pieces of at least
    two characters that contain an ASCII letter."""
    pieces = F.coalesce(F.split(normalize(text), " ", -1), F.array().cast("array<string>"))
    return F.filter(pieces, lambda t: (F.length(t) >= 2) & t.rlike(HAS_ASCII_LETTER))


def trim_chars(c, chars: str) -> Column:
    """Remove any of ``chars`` from both ends of a string."""
    return F.btrim(_col(c), F.lit(chars))


def trimmed_space_tokens(text) -> Column:
    """Space-split tokens with ``,.#@`` and spaces trimmed from their ends, then the
    two-character, has-a-letter rule."""
    pieces = F.coalesce(F.split(normalize(text), " ", -1), F.array().cast("array<string>"))
    trimmed = F.transform(pieces, lambda t: F.btrim(t, F.lit(",.#@ ")))
    return F.filter(trimmed, lambda t: (F.length(t) >= 2) & t.rlike(HAS_ASCII_LETTER))


def explode_terms(df, keep: list[str], terms, alias: str = "term"):
    """One row per kept column set and term of ``terms`` (rows with no term vanish).

    Written as ``explode_outer`` plus a null test: with ``explode`` the optimizer infers a
    non-empty filter and pushes it below the projection, running the tokenizer twice.
    """
    return df.select(*keep, F.explode_outer(_col(terms)).alias(alias)).where(F.col(alias).isNotNull())


def format_post(screen_name, text) -> Column:
    """``@name:text``; NULL when either part is NULL."""
    return F.concat(F.lit("@"), _col(screen_name), F.lit(":"), _col(text))
