"""Personal data in texts: fixed formats, and identifiers found through their contexts."""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_corpus, stored

KINDS = ("email", "ip", "card", "phone", "secret")

# Every search reads a long run of letters or digits once, not again from each of its characters.
ALPHANUMERIC = string.ascii_letters + string.digits
MAILBOX = ALPHANUMERIC + "._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Credentials that seed the search: values given to a credential word, and cloud key ids.
SECRET = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\x20]?[=:][\x20]?[\"']?([A-Za-z0-9_/+-]{8,})"
                    r"|(?<![A-Za-z0-9])(AKIA[0-9A-Z]{16})(?![A-Za-z0-9])")

# What no plain word has: digits, or a capital behind a small letter.
UNUSUAL = re.compile(r"[0-9]+|[a-z](?=[A-Z])")
# Any value given to a name; these are candidates even if they are plain words.
GIVEN = re.compile(r"[=:][\x20]?[\"']?([A-Za-z0-9_/+-]{8,})")
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
TOKEN = ALPHANUMERIC + "_/+-"
TOKEN_AFTER = re.compile(r"[A-Za-z0-9_/+-]*")
CUE = re.compile(r"(\w*\W{0,4})\Z")

# Shortest value that can be an identifier, and the length at which one is cut for its form.
LEAST_VALUE = 8
LONGEST_VALUE = 256
# Words and numbers have parts of this many characters on average; random values have shorter ones.
PLAIN_PART = 3.5
# A pattern needs this many distinct values, and this share of confirmed ones among those that
# are known or plain, to be trusted.
LEAST_SUPPORT = 5
CONFIDENT = 0.8
ROUNDS = 3

SPAN = "array<struct<rank:int,start:int,end:int,base:boolean,value:long,plain:boolean,cue:string,form:string>>"


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()]
    doubled = (d * 2 - 9 if d > 4 else d * 2 for d in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def run_before(text: str, signs: str, first: int, end: int) -> int:
    """Where the run of ``signs`` that ends before ``end`` starts, at ``first`` or later."""
    return first + len(text[first:end].rstrip(signs))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each address: a host after an @, and the mailbox in front of it."""
    done, sign = 0, text.find("@")
    while sign >= 0:
        start, host = run_before(text, MAILBOX, done, sign), MAIL_HOST.match(text, sign)
        done = sign + 1
        if start < sign and host:
            done = host.end()
            yield start, done
        sign = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed formats, in order; matches that fail a check are dropped."""
    found = [(0, *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if 16 <= sum(map(str.isdigit, m[0])) <= 19 and luhn(m[0]):
            found.append((2, *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def form_of(value: str) -> str:
    """Length and kinds of characters: what a value looks like, whatever it says."""
    signs = {"9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in value[:LONGEST_VALUE]}
    return "".join(sorted(signs)) + str(min(len(value), LONGEST_VALUE))


def is_plain(value: str) -> bool:
    """Whether a value is spelt like words and numbers, as in garden12, and not like a random key."""
    return value.isdigit() or len(value) >= PLAIN_PART * len(PART.findall(value[:LONGEST_VALUE]))


def text_spans(text: str | None) -> list[dict]:
    """Base spans, credential seeds (rank 4) and open candidates (rank -1) of one whole text."""
    text = text or ""
    base = base_spans(text)
    # Where the spans up to each one end at the latest.
    taken = sorted((s, e) for _, s, e in base)
    reach = list(itertools.accumulate((e for _, e in taken), max))
    seeds = [m.span(m.lastindex) for m in SECRET.finditer(text)] if "=" in text or ":" in text or "AKIA" in text else []
    given = [m.span(1) for m in GIVEN.finditer(text)] if "=" in text or ":" in text else []
    others, done = [(4, *span) for span in seeds], 0
    known = set(seeds)
    others += [(-1, *span) for span in given if span not in known]
    ends = {end for _, end in given}
    for m in UNUSUAL.finditer(text):
        if m.start() < done:
            continue
        start = run_before(text, TOKEN, max(done, m.start() - LONGEST_VALUE), m.start())
        done = TOKEN_AFTER.match(text, m.end()).end()
        if done - start >= LEAST_VALUE and (start, done) not in known and done not in ends:
            others.append((-1, start, done))
    free = [(k, s, e) for k, s, e in others
            if (before := bisect.bisect_left(taken, (e,))) == 0 or reach[before - 1] <= s]
    rows = []
    for rank, start, end in base + free:
        value, cue = text[start:end], CUE.search(text[max(0, start - 24):start])[1].lower()
        plain = is_plain(value)
        # A plain word is a credential only where its cue says so, and its form says nothing.
        word = plain and not UNUSUAL.search(value)
        known_as = f"{cue}\0{value}" if word else value
        rows.append({"rank": rank, "start": start, "end": end, "base": 0 <= rank < 4,
                     "value": int.from_bytes(hashlib.blake2b(known_as.encode(), digest_size=8).digest(), "big", signed=True),
                     "plain": plain, "cue": cue, "form": None if word else form_of(value)})
    return rows


def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([text_spans(t) for t in batch], dtype=object)


def confident_values(spans: DataFrame) -> DataFrame:
    """Score the graph of patterns and values; (value, rank) of all confirmed and trusted values.

    A pattern is the cue before a value or the form of the value. Its score for a kind is the
    confirmed share of its distinct values, and an open value takes its best pattern's score,
    round after round. Open values that look random may be what is sought and don't count
    against a pattern; plain words and numbers do. Only counts per pattern and per value are
    exchanged.
    """
    edges = stored(spans.select("value", "plain", F.explode(F.array(F.concat(F.lit("cue "), "cue"), F.concat(F.lit("form "), "form")))
                                .alias("pattern")).where("pattern is not null").distinct(), "patterns")
    seeds = stored(spans.where("rank >= 0").groupBy("value").agg(F.max("rank").alias("rank")), "seeds")
    support = edges.groupBy("pattern").count().where(F.col("count") >= LEAST_SUPPORT)
    scores = seeds.withColumn("score", F.lit(1.0))
    for _ in range(ROUNDS):
        known = (edges.join(scores, "value", "left").where("rank is not null or plain")
                 .groupBy("pattern", "rank").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("known")))
        patterns = (known.groupBy("pattern").agg(F.max(F.struct("score", "rank")).alias("best"), F.sum("known").alias("known"))
                    .join(support, "pattern").where(F.col("best.score") >= CONFIDENT * LEAST_SUPPORT)
                    .select("pattern", "best.rank", (F.col("best.score") / F.col("known")).alias("score"))
                    .where(F.col("score") >= CONFIDENT))
        reached = (edges.join(patterns, "pattern").groupBy("value")
                   .agg(F.max_by("rank", F.struct("score", "rank")).alias("rank"), F.max("score").alias("score"))
                   .join(seeds.select("value"), "value", "left_anti"))
        scores = stored(seeds.withColumn("score", F.lit(1.0)).unionByName(reached), "scores")
    return scores.select("value", F.col("rank").alias("_rank"))


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """(row, spans): the ``keep`` columns of every row as a struct, and all its personal data.

    ``docs`` needs a text column; a null text is empty. Spans are (rank, start, end, base) in
    order of kind and start, in code points; ``base`` marks the fixed formats.
    """
    table = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                               F.monotonically_increasing_id().alias("_at"), F.pandas_udf(_spans, SPAN)("text").alias("_spans")), "spans")
    spans = stored(table.select("_at", F.inline("_spans")), "occurrences")
    reached = (spans.where("rank < 0").join(confident_values(spans), "value")
               .groupBy(F.col("_at").alias("_of"))
               .agg(F.collect_list(F.struct(F.col("_rank").alias("rank"), "start", "end", "base")).alias("_more")))
    known = F.transform(F.filter("_spans", lambda s: s["rank"] >= 0),
                        lambda s: F.struct(s["rank"].alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
                                           s["base"].alias("base")))
    return (table.join(reached, F.col("_at") == F.col("_of"), "left")
            .select("row", F.array_sort(F.concat(known, F.coalesce("_more", F.array().cast(
                "array<struct<rank:int,start:int,end:int,base:boolean>>")))).alias("spans")))


def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans):
        if text is not None and len(found):
            parts, at = [], 0
            for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    parts += [text[at:span["start"]], f"<{KINDS[span['rank']].upper()}>"]
                at = max(at, span["end"])
            text = "".join(parts) + text[at:]
        out.append(text)
    return pd.Series(out, dtype=object)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``<EMAIL>``."""
    found = find_personal_data(docs, docs.columns)
    text = F.when(F.size("spans") > 0, F.pandas_udf(_masked, "string")("row.text", "spans")).otherwise(F.col("row.text"))
    return found.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the fixed formats and all spans of personal data, for every document."""
    found = find_personal_data(read_corpus(spark, base_dir, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s["base"])

    def count(rank: int) -> Column:
        return F.size(F.filter(base, lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")

    return found.select("row.doc_id", *[count(k) for k in range(4)],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
