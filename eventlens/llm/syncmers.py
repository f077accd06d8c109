"""Document fingerprints from closed syncmers, compared by position."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_corpus
from eventlens.llm.words import mix, powers

# Code points of an anchor and of its inner substrings.
ANCHOR = 16
INNER = 6
# A fingerprint keeps every anchor whose hash lies below this share of all hashes, so it grows
# with its text, and at least this many of the smallest ones, so short texts are well covered.
SHARE = 1 / 16
AT_LEAST = 48
# Anchors match if their places differ by at most this share of the longer text.
DRIFT = 0.1


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def _window_keys(points: np.ndarray, n: int) -> np.ndarray:
    count = len(points) - n + 1
    sums = np.zeros(count, np.uint64)
    for i, power in enumerate(powers(n)):
        sums += (points[i:i + count] + np.uint64(1)) * power
    return mix(sums)


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and 32-bit hash of every closed syncmer.

    A window of ANCHOR code points is one if its smallest inner substring is the first or the
    last. That depends on the window alone, so equal passages have equal anchors wherever they
    stand. A shorter text, or one without any, is a single anchor.
    """
    if len(points) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    if len(points) < ANCHOR:
        whole = _window_keys(points.astype(np.uint64), len(points))
        return np.zeros(1, np.int64), (whole >> np.uint64(32)).astype(np.uint32)
    inner = _window_keys(points.astype(np.uint64), INNER)
    width = ANCHOR - INNER + 1
    least, reach = inner, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first, last = inner[:len(least)], inner[width - 1:]
    places = np.flatnonzero((first == least) | (last == least))
    middle = inner[places + (width - 1) // 2]
    spread = mix(first[places] + np.uint64(3) * middle + np.uint64(7) * last[places])
    return places, (spread >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str | None) -> np.ndarray:
    """(hash, place) of the kept anchors and, first, the text's length. Equal texts are equal."""
    points = code_points(text)
    places, hashes = anchors(points)
    hashes, first = np.unique(hashes, return_index=True)
    kept = max(AT_LEAST, int(np.searchsorted(hashes, SHARE * 2 ** 32)))
    return np.concatenate([[len(points)], hashes[:kept], places[first[:kept]]]).astype(np.uint32)


def _known_below(hashes: np.ndarray) -> float:
    """The largest hash up to which a fingerprint holds every anchor of its text."""
    return np.inf if len(hashes) < AT_LEAST else max(int(hashes[-1]), SHARE * 2 ** 32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of anchors that two texts have in common, at about the same place (0 to 1).

    Judged on the hashes up to which both fingerprints are complete.
    """
    half_a, half_b = len(a) // 2, len(b) // 2
    if not half_a or not half_b:
        return float(half_a == half_b)
    limit = min(_known_below(a[1:half_a + 1]), _known_below(b[1:half_b + 1]))
    union = np.union1d(a[1:half_a + 1], b[1:half_b + 1])
    union = union[union <= limit]
    _, in_a, in_b = np.intersect1d(a[1:half_a + 1], b[1:half_b + 1], assume_unique=True, return_indices=True)
    shared = a[1 + in_a] <= limit
    moved = np.abs(a[half_a + 1 + in_a].astype(np.int64) - b[half_b + 1 + in_b])
    same = np.count_nonzero(shared & (moved <= DRIFT * max(int(a[0]), int(b[0]))))
    # From the share of the union to the share of an average text.
    return 2 * same / (len(union) + same)


def with_next(docs: DataFrame) -> DataFrame:
    """Partition ``docs`` (doc_id, text) into runs of consecutive ids, each followed by the
    first document of the next run, marked ``_next``. The last run is followed by the first.

    A null doc_id comes before all others. Columns: doc_id, text, _run, _next.
    """
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    row = docs.select(order.alias("_order")).agg(
        F.min("_order").alias("first"),
        F.percentile_approx("_order", [i / runs for i in range(1, runs)] or [0.5], 10_000).alias("cuts")).first()
    heads = sorted({row["first"], *(row["cuts"] or [])} - {None}) or [0]
    listed = F.lit(heads)
    run = F.size(F.filter(listed, lambda h: h <= order)) - 1
    before = F.pmod(F.col("_run") - 1, F.lit(len(heads)))
    placed = docs.select("doc_id", "text", order.alias("_order"), run.alias("_run"))
    copies = F.when(F.col("_order").isin(heads), F.array(
        F.struct(F.col("_run").alias("run"), F.lit(False).alias("next")),
        F.struct(before.alias("run"), F.lit(True).alias("next")))).otherwise(
        F.array(F.struct(F.col("_run").alias("run"), F.lit(False).alias("next"))))
    spread = placed.select("doc_id", "text", "_order", F.explode(copies).alias("_to"))
    return (spread.select("doc_id", "text", "_order", F.col("_to.run").alias("_run"), F.col("_to.next").alias("_next"))
            .repartition(runs, "_run").sortWithinPartitions("_run", "_next", "_order", "text")
            .select("doc_id", "text", "_run", "_next"))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited text, and their likeness to it.

    The edited text has its last half replaced by the beginning of the next document. Repeated
    ids follow each other in order of their texts; a null text is empty.
    """
    def fields(doc_id, text: str, mark: np.ndarray, follower: str, next_mark: np.ndarray) -> tuple:
        half = len(text) // 2
        edited = text[:len(text) - half] + follower[:half]
        edited_mark = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), mark.astype(">u4").tobytes().hex(),
                edited_mark.astype(">u4").tobytes().hex(), likeness(mark, edited_mark), likeness(mark, next_mark))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, run_done = None, None
        for batch in batches:
            rows = []
            for doc_id, text, run, is_next in zip(batch["doc_id"].astype(object), batch["text"], batch["_run"], batch["_next"]):
                if is_next and run == run_done:
                    continue
                text = text or ""
                mark = fingerprint(text)
                if waiting:
                    rows.append(fields(*waiting, text, mark))
                waiting = None if is_next else (None if pd.isna(doc_id) else doc_id, text, mark)
                run_done = run if is_next else run_done
            yield pd.DataFrame(rows, columns=names, dtype=object)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [c.split()[0] for c in schema.split(", ")]
    return with_next(docs).mapInPandas(compare, schema)


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text."""
    return compare_neighbours(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
