"""Drop lines that many documents share, by one ordered pass over line hashes."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from eventlens.llm.common import read_corpus, stored

# A line is compared without the blanks around it and with A-Z in lower case.
BLANKS = " \t\n\x0b\f\r"
# Shorter lines never count as repeated.
LEAST_LENGTH = 20
# Documents that must hold a line before it is dropped.
LEAST_DOCUMENTS = 3


def line_hashes(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(high, low, doc_id, version, line): a 128-bit hash of every line that is long enough.

    ``version`` is a hash of the whole text; it tells rows apart that repeat a doc_id.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, rows, places = [], [], []
            for row, text in enumerate(batch["text"]):
                for place, line in enumerate(text.split("\n")):
                    key = line.strip(BLANKS)
                    if len(key) >= least_length:
                        digests.append(hashlib.blake2b(key.encode().lower(), digest_size=16).digest())
                        rows.append(row)
                        places.append(place)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"high": halves[:, 0], "low": halves[:, 1], "doc_id": batch["doc_id"].to_numpy()[rows],
                                "version": batch["version"].to_numpy()[rows], "line": places})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null and octet_length(text) > 0")
    return texts.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInPandas(
        hashed, f"high long, low long, doc_id {kind}, version long, line int")


def repeats_in_order(batches: Iterator[pa.RecordBatch], least_documents: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop from rows in the order (hash, falling doc_id, line).

    The first document of a hash keeps its lines, so later ones are repeats as soon as enough
    documents have been seen. Only the lines of those first documents are carried on. Other
    ranges may hold more documents of the first and the last hash of this one; their lines are
    handed on as ``open``: all lines of the first hash, and enough of the last to judge it.
    """
    carried, first = None, None

    def chosen(rows: pd.DataFrame, is_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(
            rows[["doc_id", "version", "line", "high", "low"]].assign(open=is_open), preserve_index=False)

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch.to_pandas()
        if first is None:
            first = (rows["high"].iat[0], rows["low"].iat[0])
        of_first = (rows["high"] == first[0]) & (rows["low"] == first[1])
        if of_first.any():
            yield chosen(rows[of_first], True)
            rows = rows[~of_first]
            if not len(rows):
                continue
        rows = rows if carried is None else pd.concat([carried, rows], ignore_index=True)
        high, low, doc = (rows[c].to_numpy() for c in ("high", "low", "doc_id"))
        new_hash = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        new_doc = new_hash | np.append(True, doc[1:] != doc[:-1])
        starts, run = np.flatnonzero(new_hash), np.cumsum(new_hash) - 1
        seen = np.cumsum(new_doc)
        rank = seen - seen[starts][run]
        documents = np.maximum.reduceat(rank, starts) + 1
        dropped = (rank > 0) & (documents[run] >= least_documents)
        if dropped.any():
            yield chosen(rows[dropped], False)
        carried = rows[(run == run[-1]) & (rank < least_documents)]
    if carried is not None:
        yield chosen(carried, True)


@F.pandas_udf(BinaryType())
def keep_bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed bits, one a line: 1 where the line stays, as all lines after the last bit do."""
    def pack(lines: np.ndarray) -> bytes:
        keep = np.ones(8 * (lines.max() // 8 + 1), bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(pack)


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of each text that its bitmap keeps; a text without a bitmap stays whole."""
    def apply(text: str, keep: bytes | None) -> str:
        if keep is None:
            return text
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].tolist()
        return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits):])

    return pd.Series([apply(t, k) for t, k in zip(text, keep)], dtype=object)


def line_bitmaps(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                 least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, version, n_dropped, keep) of the documents (doc_id, text) that lose lines.

    A line held by at least ``least_documents`` documents stays only in the one with the largest
    doc_id. Hashes are dealt out by ranges of (hash, doc_id), so a line that a third of all
    documents share is spread over many tasks. The bitmaps replace the text as the result:
    ``version`` is xxhash64 of the text that a bitmap belongs to.

    Rows that repeat a doc_id count as one document. Null and empty texts, texts without a long
    line and rows without a doc_id lose nothing and have no row here.
    """
    order = ["high", "low", F.col("doc_id").desc()]
    ranged = line_hashes(docs, least_length).repartitionByRange(*order).sortWithinPartitions(*order, "line")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(ranged.mapInArrow(
        lambda batches: repeats_in_order(batches, least_documents),
        f"doc_id {kind}, version long, line int, high long, low long, open boolean"), "lines")
    # At most two hashes of each range are open, so their totals are few.
    totals = found.where("open").groupBy("high", "low").agg(
        F.max("doc_id").alias("_keeper"), F.count_distinct("doc_id").alias("_documents")).where(
        F.col("_documents") >= least_documents)
    settled = found.where("open").join(F.broadcast(totals), ["high", "low"]).where("doc_id < _keeper")
    dropped = settled.select("doc_id", "version", "line").unionByName(
        found.where("not open").select("doc_id", "version", "line"))
    return (dropped.groupBy("doc_id", "version").agg(F.collect_set("line").alias("_lines"))
            .select("doc_id", "version", F.size("_lines").cast("long").alias("n_dropped"),
                    keep_bitmap("_lines").alias("keep")))


def drop_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                        least_length: int = LEAST_LENGTH) -> DataFrame:
    """``docs`` without the lines that :func:`line_bitmaps` drops, and their number as ``n_dropped``.

    All rows and columns stay; an existing ``n_dropped`` is replaced. A null text stays null.
    """
    bitmaps = line_bitmaps(docs.select("doc_id", "text"), least_documents, least_length)
    lost = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"),
                          F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))
    same = (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_version"))
    kept = [F.col(f"`{c}`") if c != "text" else
            F.when(F.col("_keep").isNull(), F.col("text")).otherwise(kept_text("text", "_keep")).alias("text")
            for c in docs.columns if c != "n_dropped"]
    return docs.join(lost, same, "left").select(*kept, F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts of every document and the digest of what is left of its text."""
    docs = read_corpus(spark, base_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"))
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
