"""Remove passages that an earlier document has, by suffix arrays over shards of text.

Documents are packed into shards. Anchors chosen by content say which places may be shared, so
that only the text around those is exchanged; equal passages meet in one bucket. There, suffix
arrays of bounded blocks find equal strings, and blocks are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read_corpus, stored
from eventlens.llm.words import mix, powers

# Bytes that a repeated passage has at least.
LENGTH = 50
# Bytes of an anchor. Each LENGTH bytes choose one of the anchors within.
ANCHOR = 24
# Text in a shard, and in a block with a suffix array of its own.
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 1 << 20
# Between texts; no UTF-8 byte has this value.
END = 0xFF
# Low bits of an anchor's key that hold its place.
PLACE_BITS = 28
# Total size of shard masks that travel to the shards; larger ones are shuffled.
MASK_BYTES = 32 << 20

SHARD = "shard long, ids binary, ends binary, text binary"
PIECES = "bucket long, shard long, owners binary, starts binary, sizes binary, text binary"


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in order, by Larsson-Sadakane refinement.

    Suffixes are sorted by their first 8 bytes. Then each group that is still tied is sorted by
    the rank of the suffix behind the part that is known, which doubles that part; groups of
    one are left alone. ``text`` must hold no zero bytes.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    order = np.argsort(key)
    places, key, known = np.arange(n), key[order], 8
    rank = np.empty(n, np.int64)
    while len(places):
        first = np.append(True, key[1:] != key[:-1])
        rank[order[places]] = places[np.flatnonzero(first)][np.cumsum(first) - 1]
        tied = ~(first & np.append(first[1:], True))
        places = places[tied]
        behind = order[places] + known
        second = np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        key = rank[order[places]] * (n + 1) + second
        turn = np.argsort(key)
        order[places], key = order[places][turn], key[turn]
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, by Kasai's rule.

    Going through the text, the shared length falls by exactly one wherever the bytes before
    the two suffixes agree. Only the other places are compared, all at once, byte by byte.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    falls = np.zeros(n, bool)
    falls[1:] = (before[1:] > 0) & (before[:-1] >= 0) & (text[:-1] == text[before[1:] - 1])
    heads = np.flatnonzero(~falls)
    length = np.zeros(len(heads), np.int64)
    open_ = np.flatnonzero(before[heads] >= 0)
    while len(open_):
        a, b = heads[open_] + length[open_], before[heads[open_]] + length[open_]
        same = (a < n) & (b < n)
        same[same] = text[a[same]] == text[b[same]]
        open_ = open_[same]
        length[open_] += 1
    runs = np.diff(np.append(heads, n))
    shared = np.repeat(length + heads, runs) - np.arange(n)
    return np.maximum(shared, 0)[order]


def earliest_owners(text: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct strings of LENGTH bytes in order, their smallest owner, and the string that
    starts at each place (-1 where one would reach over the end of a piece)."""
    order = suffix_array(text)
    new = common_prefixes(text, order) < LENGTH
    gaps = np.append(np.flatnonzero(text == END), len(text))
    whole = gaps[np.searchsorted(gaps, order)] - order >= LENGTH
    new, order = new[whole], order[whole]
    which = np.full(len(text), -1, np.int64)
    if not len(order):
        return np.zeros(0, f"S{LENGTH}"), np.zeros(0, np.int64), which
    new[0] = True
    firsts = np.flatnonzero(new)
    which[order] = np.cumsum(new) - 1
    strings = np.ascontiguousarray(text[order[firsts][:, None] + np.arange(LENGTH)])
    return strings.view(f"S{LENGTH}").ravel(), np.minimum.reduceat(owner[order], firsts), which


def repeated(blocks: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For blocks of (text, owner per byte): where a string starts that a smaller owner has.

    Each block has its own suffix array; a block's strings are looked up in the sorted strings
    of the others by binary search.
    """
    found = [earliest_owners(*block) for block in blocks]
    out = []
    for i, ((_, owner), (strings, least, which)) in enumerate(zip(blocks, found)):
        least = least.copy()
        for j, (others, their_least, _) in enumerate(found):
            if i != j and len(others) and len(strings):
                at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
                same = others[at] == strings
                least[same] = np.minimum(least[same], their_least[at[same]])
        out.append((which >= 0) & (owner > (least[which] if len(least) else owner)))
    return out


def pack(docs: DataFrame) -> DataFrame:
    """Shards of (doc_id, text): ids, where each text ends, and the texts with END between."""
    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(np.iinfo(np.int64).max if pd.isna(doc_id) else int(doc_id))
                texts.append((text or "").encode())
                size += len(texts[-1]) + 1
                if size > SHARD_BYTES:
                    yield shard(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield shard(ids, texts)

    def shard(ids: list[int], texts: list[bytes]) -> pd.DataFrame:
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        return pd.DataFrame({"ids": [np.array(ids, np.int64).tobytes()], "ends": [ends.astype(np.int64).tobytes()],
                             "text": [b"\xff".join(texts) + b"\xff"]}, dtype=object)

    packed = docs.select("doc_id", "text").mapInPandas(shards, SHARD.split(", ", 1)[1])
    return packed.select(F.monotonically_increasing_id().alias("shard"), "ids", "ends", "text")


def choose_anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first, last) of each anchor: the strings from ``first`` to ``last`` chose it.

    A string of LENGTH bytes chooses its anchor of the smallest hash, the leftmost of equals, so
    equal strings choose equal anchors. Strings that reach over the end of a text choose none.
    """
    count = len(text) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Hash of every ANCHOR bytes: 8 bytes first, then three of those.
    eight = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | text[i:i + len(eight)]
    hashes = np.zeros(len(text) - ANCHOR + 1, np.uint64)
    for i, power in enumerate(powers(ANCHOR // 8 + 1)[1:]):
        hashes += mix(eight[8 * i:8 * i + len(hashes)]) * power
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (mix(hashes) & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    gaps = np.flatnonzero(text == END)
    inside = np.ones(count, bool)
    crossing = np.zeros(count + 1, np.int32)
    np.add.at(crossing, np.maximum(gaps - LENGTH + 1, 0).clip(max=count), 1)
    np.add.at(crossing, (gaps + 1).clip(max=count), -1)
    inside = np.cumsum(crossing[:-1]) == 0
    strings = np.flatnonzero(inside)
    if not len(strings):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    chosen = least[strings]
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (np.diff(strings) > 1))
    firsts = np.flatnonzero(new)
    return hashes[(chosen[firsts] & low).astype(np.int64)], strings[firsts], strings[np.append(firsts[1:], len(strings)) - 1]


def _arrays(row, *names: str) -> list[np.ndarray]:
    return [np.frombuffer(getattr(row, name), np.uint8 if name == "text" else np.int64) for name in names]


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _shared_anchors(shards: DataFrame, buckets: int) -> DataFrame:
    """(shard, bucket, mask): which of a shard's distinct anchors another document has, too."""
    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text, ends = _arrays(row, "text", "ends")
                keys, first, _ = choose_anchors(text)
                doc = np.searchsorted(ends, first)
                keys, at, which = np.unique(keys, return_index=True, return_inverse=True)
                several = np.zeros(len(keys), bool)
                several[which[doc != doc[at][which]]] = True
                into = _buckets(keys, buckets)
                order = np.argsort(into, kind="stable")
                cuts = np.flatnonzero(np.diff(into[order], prepend=-1))
                if not len(cuts):
                    continue
                yield pd.DataFrame({
                    "bucket": into[order][cuts], "shard": row.shard,
                    "keys": [keys[part].astype(np.uint32).tobytes() for part in np.split(order, cuts[1:])],
                    "several": [np.packbits(several[part]).tobytes() for part in np.split(order, cuts[1:])]})

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, np.uint32) for k in batch["keys"]]
        several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)) for s, k in zip(batch["several"], keys)]
        _, which, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = (times[which] > 1) | (np.concatenate(several) > 0)
        masks = np.split(shared, np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"shard": batch["shard"], "bucket": batch["bucket"],
                             "mask": [np.packbits(m).tobytes() for m in masks]})

    offered = shards.select("shard", "ends", "text").mapInPandas(
        offer, "bucket int, shard long, keys binary, several binary")
    return offered.groupBy("bucket").applyInPandas(compare, "shard long, bucket int, mask binary")


def _pieces(shards: DataFrame, masks: DataFrame, buckets: int) -> DataFrame:
    """The text around shared anchors, by bucket of the anchor.

    Of equal pieces in a shard, only those of the smallest owner are exchanged. The others are
    repeats as a whole; they come without text, in a bucket of their shard below zero.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text, ends, ids = _arrays(row, "text", "ends", "ids")
                keys, first, last = choose_anchors(text)
                distinct, which = np.unique(keys, return_inverse=True)
                into = _buckets(distinct, buckets)
                order, shared = np.argsort(into, kind="stable"), np.zeros(len(distinct), bool)
                cuts = dict(zip(into[order][(starts := np.flatnonzero(np.diff(into[order], prepend=-1)))],
                                np.split(order, starts[1:])))
                for mask in row.masks:
                    part = cuts[mask["bucket"]]
                    shared[part] = np.unpackbits(np.frombuffer(mask["mask"], np.uint8), count=len(part)) > 0
                chosen = np.flatnonzero(shared[which])
                chosen = chosen[np.argsort(into[which[chosen]], kind="stable")]
                rows = []
                if len(chosen):
                    sizes = last[chosen] + LENGTH - first[chosen]
                    owners = ids[np.searchsorted(ends, first[chosen])]
                    later = _equal_pieces(text[_runs(sizes, first[chosen])], sizes, owners)[2]
                    if later.any():
                        rows.append((-1 - row.shard, row.shard, b"", first[chosen[later]].tobytes(), sizes[later].tobytes(), b""))
                    chosen = chosen[~later]
                starts = np.flatnonzero(np.diff(into[which[chosen]], prepend=-1))
                for part in np.split(chosen, starts[1:]) if len(chosen) else []:
                    sizes = last[part] + LENGTH - first[part]
                    rows.append((into[which[part[0]]], row.shard, ids[np.searchsorted(ends, first[part])].tobytes(),
                                 first[part].tobytes(), sizes.tobytes(), text[_runs(sizes, first[part])].tobytes()))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    listed = masks.groupBy(F.col("shard").alias("_shard")).agg(F.collect_list(F.struct("bucket", "mask")).alias("masks"))
    few = (masks.agg(F.sum(F.octet_length("mask") + 32)).first()[0] or 0) <= MASK_BYTES
    joined = shards.join(F.broadcast(listed) if few else listed, F.col("shard") == F.col("_shard"))
    return joined.select("shard", "ids", "ends", "text", "masks").mapInPandas(cut, PIECES)


def _runs(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indexes of runs of the given sizes, each counted up from its start, end to end."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _equal_pieces(text: np.ndarray, size: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces laid end to end: the smallest owner's copy of each distinct one, which of
    those each piece equals, and whether a smaller owner has the piece, too."""
    within = _runs(size, np.zeros(len(size), np.int64))
    values = (text + np.uint64(1)) * powers(int(size.max()))[within]
    digest = mix(np.add.reduceat(values, np.cumsum(size) - size) + size.astype(np.uint64))
    order = np.lexsort((owner, digest))
    new = np.append(True, digest[order][1:] != digest[order][:-1])
    unique, which = order[new], np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return unique, which, owner > owner[unique][which]


def _repeats(bucket: pd.DataFrame) -> pd.DataFrame:
    """(shard, starts, ends) of the bytes in a bucket's pieces that a smaller owner has, too."""
    if bucket["bucket"].iloc[0] < 0:
        spans = [_arrays(row, "starts", "sizes") for row in bucket.itertuples()]
        return pd.DataFrame({"shard": bucket["shard"], "starts": bucket["starts"],
                             "ends": [(start + size).tobytes() for start, size in spans]})
    rows = [_arrays(row, "owners", "starts", "sizes", "text") for row in bucket.itertuples()]
    shard = np.repeat(bucket["shard"].to_numpy(), [len(r[0]) for r in rows])
    owner, start, size, text = (np.concatenate(parts) for parts in zip(*rows))
    at = np.cumsum(size) - size

    # Equal pieces are looked up once, for their smallest owner; later owners repeat them whole.
    unique, which, later = _equal_pieces(text, size, owner)
    found = [(shard[later], start[later], start[later] + size[later])]

    blocks = np.split(np.arange(len(unique)), np.flatnonzero(np.diff(np.cumsum(size[unique]) // BLOCK_BYTES)) + 1)
    prepared = []
    for block in blocks:
        pieces = unique[block]
        joined = np.full(int(size[pieces].sum()) + len(pieces), END, np.uint8)
        joined[_runs(size[pieces], np.cumsum(size[pieces] + 1) - size[pieces] - 1)] = text[_runs(size[pieces], at[pieces])]
        joined[joined == 0] = END - 1  # suffix arrays keep zero for themselves
        prepared.append((joined, np.repeat(owner[pieces], size[pieces] + 1)))
    of, first, last = [], [], []
    for block, hit in zip(blocks, repeated(prepared)):
        ends = np.cumsum(size[unique[block]] + 1)
        edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
        piece = np.searchsorted(ends, edges[::2], side="right")
        begins = ends[piece] - size[unique[block]][piece] - 1
        of.append(block[piece]), first.append(edges[::2] - begins), last.append(edges[1::2] - 1 + LENGTH - begins)
    of, first, last = map(np.concatenate, (of, first, last))
    hits = np.bincount(of, minlength=len(unique))
    kept = np.flatnonzero(~later)
    taken = _runs(hits[which[kept]], (np.cumsum(hits) - hits)[which[kept]])
    kept = np.repeat(kept, hits[which[kept]])
    found.append((shard[kept], start[kept] + first[taken], start[kept] + last[taken]))

    shard, first, last = (np.concatenate(parts) for parts in zip(*found))
    order = np.argsort(shard, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []
    return pd.DataFrame({"shard": [shard[p[0]] for p in parts], "starts": [first[p].tobytes() for p in parts],
                         "ends": [last[p].tobytes() for p in parts]})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_bytes, n_spans) of (doc_id, text), without what earlier documents have.

    A byte goes if it lies in LENGTH bytes that also start in a document with a smaller doc_id.
    ``text`` is what remains, as bytes, since a cut may fall inside a character. A null text is
    empty, a null doc_id counts as the largest, and rows with equal ids spare each other.
    """
    shards = stored(pack(docs), "shards")
    buckets = max(8, shards.count())
    masks = stored(_shared_anchors(shards, buckets), "masks")
    spans = stored(_pieces(shards, masks, buckets).groupBy("bucket")
                   .applyInPandas(_repeats, "shard long, starts binary, ends binary"), "repeats")

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text, ends, ids = _arrays(row, "text", "ends", "ids")
                covered = np.zeros(len(text) + 1, np.int32)
                for found in row.found if row.found is not None else []:
                    np.add.at(covered, np.frombuffer(found["starts"], np.int64), 1)
                    np.add.at(covered, np.frombuffer(found["ends"], np.int64), -1)
                gone = np.cumsum(covered[:-1]) > 0
                rows, start = [], 0
                for doc_id, end in zip(ids.tolist(), ends.tolist()):
                    cut = gone[start:end]
                    spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + int(cut[:1].sum())
                    rows.append((None if doc_id == np.iinfo(np.int64).max else doc_id,
                                 text[start:end][~cut].tobytes(), end - start, spans))
                    start = end + 1
                yield pd.DataFrame(rows, columns=["doc_id", "text", "n_bytes", "n_spans"], dtype=object)

    found = spans.groupBy(F.col("shard").alias("_shard")).agg(F.collect_list(F.struct("starts", "ends")).alias("found"))
    return (shards.join(found, F.col("shard") == F.col("_shard"), "left").select("ids", "ends", "text", "found")
            .mapInPandas(rest, "doc_id long, text binary, n_bytes long, n_spans long"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document earlier ones have already, and a digest of the rest."""
    return remove_repeats(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("text")).alias("n_removed"), "n_spans",
        F.sha2("text", 256).alias("kept_sha256"))
