"""Near-duplicate documents by SetSketch registers, banded and then checked on full sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import read_corpus, stored
from eventlens.llm.words import mix, text_words, windows

# Registers in bands: two sets of similarity J share a band with probability 1-(1-J^ROWS)^BANDS,
# which is 1 - 6e-7 at J = 0.8.
ROWS = 5
BANDS = 36
# Register scale: a register is the exponent to BASE of a minimum, truncated to LIMIT.
BASE = 1.001
LIMIT = 65_534
# Log-likelihood by which a candidate may fall short of the threshold before it is left out.
SLACK = 12.0
# Turns in which the members of a bucket meet only one leader, before what is left is compared in blocks.
LEADER_TURNS = 2
# Members of a block in a large bucket, and the size of their full shingle sets.
BLOCK_MEMBERS = 2000
BLOCK_BYTES = 32_000_000
# Node tables up to this many rows travel to the documents; larger ones are shuffled.
FEW_NODES = 200_000

_SEEDS = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_keys(text: str | None, words: int) -> np.ndarray:
    """Sorted keys of the distinct word shingles; a shorter text is one shingle."""
    _, found = text_words(text, lower=True)
    if len(found) == 0:
        return np.zeros(0, np.uint64)
    return np.unique(windows(found, min(words, len(found))))


def registers(keys: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set: truncated exponents of exponentially distributed minima.

    Each register takes the minimum of one hash over the set and turns it into an exponential
    variable x; the register is floor(1 - log_BASE x), kept within 0 and LIMIT. The maximum of
    two sketches' registers is the sketch of the union.
    """
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(keys), 256):
        least = np.minimum(least, (keys[start:start + 256, None] * _SEEDS).min(axis=0))
    x = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64)
    return np.clip(np.floor(1 - np.log(np.maximum(x, 1e-300)) / np.log(BASE)), 0, LIMIT).astype(np.uint16)


def may_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Joint likelihood of register pairs: which sets could share ``percent`` of their union?

    ``a`` and ``b`` hold one sketch per row. Given the set sizes, a register of a is above,
    equal to or below b's with probabilities that the Jaccard similarity fixes. A pair stays
    unless some similarity explains the counts far better than any from the threshold up.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    size_a, size_b = np.asarray(size_a, float)[:, None], np.asarray(size_b, float)[:, None]
    highest = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    shared = np.append(np.linspace(0.02, 1, 50), percent / 100)[None, :]
    more_a = np.maximum(1 - size_b * (1 + shared) / (size_a + size_b), 1e-6)
    more_b = np.maximum(1 - size_a * (1 + shared) / (size_a + size_b), 1e-6)
    logs = above * np.log(more_a) + below * np.log(more_b) + equal * np.log(np.maximum(1 - more_a - more_b, 1e-6))
    enough = shared[0] >= percent / 100
    close = logs.max(axis=1) - logs[:, enough].max(axis=1) <= SLACK
    return close & (highest[:, 0] >= percent / 100 - 1e-9)


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two full shingle sets share at least ``percent`` of their union."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, size, class, registers, bands) of (doc_id, text).

    ``class`` is a digest of the full shingle set: equal sets are linked without a comparison.
    """
    def batch_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                keys = shingle_keys(text, words)
                if not len(keys):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                found = registers(keys)
                lanes = found.reshape(BANDS, ROWS).astype(np.uint64)
                bands = np.arange(BANDS, dtype=np.uint64)
                for lane in lanes.T:
                    bands = mix(bands * np.uint64(65_537) + lane)
                digest = hashlib.blake2b(keys.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(keys), digest, found.tobytes(), bands.astype(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "class", "registers", "bands"], dtype=object)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        batch_sketches, f"doc_id {kind}, size long, class binary, registers binary, bands array<long>")


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node of the links (a, b).

    Each round moves a node's larger neighbours, then its smaller ones and itself, to the
    smallest of them, which halves long chains. It ends when every link points at a root.
    """
    links = links.selectExpr("greatest(a, b) as a", "least(a, b) as b").where("a > b")
    while True:
        both = links.unionByName(links.selectExpr("b as a", "a as b"))
        least = both.groupBy("a").agg(F.expr("least(a, min(b)) as m"))
        large = both.where("b > a").join(least, "a").selectExpr("b as a", "m as b").where("a > b").distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.expr("min(b) as m"))
        small = large.join(least, "a").selectExpr("b as a", "m as b").unionByName(least.selectExpr("a", "m as b"))
        links = stored(small.where("a > b").distinct(), "links")
        ends = links.selectExpr("a as n", "1 as up", "0 as down").unionByName(links.selectExpr("b as n", "0 as up", "1 as down"))
        if ends.groupBy("n").agg(F.expr("sum(up) as up"), F.expr("sum(down) as down")).where(
                "up > 1 or (up > 0 and down > 0)").isEmpty():
            return links.selectExpr("a as node", "b as root")


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose registers allow the similarity."""
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(len(batch), -1)
                          for c in ("registers_a", "registers_b"))
            keep = may_be_similar(one, other, batch["size_a"], batch["size_b"], percent)
            yield batch.loc[keep, ["a", "b"]]

    ends = [nodes.select(F.col("id").alias(c), F.col("registers").alias(f"registers_{c}"), F.col("size").alias(f"size_{c}"))
            for c in "ab"]
    return pairs.join(ends[0], "a").join(ends[1], "b").mapInPandas(judge, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full shingle sets are similar enough."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                    for x, y in zip(batch["keys_a"], batch["keys_b"])]
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    ends = [sets.select(F.col("id").alias(c), F.col("keys").alias(f"keys_{c}")) for c in "ab"]
    return pairs.join(ends[0], "a").join(ends[1], "b").mapInPandas(check, "a long, b long")


def _shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, keys): full shingle sets of the documents in ``ids``."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                keys = [shingle_keys(t, words).tobytes() for t in part["text"]]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "keys": pd.Series(keys, dtype=object)})

    few = ids.limit(FEW_NODES + 1).count() <= FEW_NODES
    chosen = docs.join(F.broadcast(ids) if few else ids, F.col("doc_id") == F.col("id")).select("id", "text")
    return chosen.mapInPandas(collect, "id long, keys binary")


def _leader_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each member and its bucket's leader, where they are still apart.

    Leaders are drawn anew in each turn and agree between buckets, so a large group of copies
    becomes one component after about one comparison per document.
    """
    spread = members.groupBy("band").agg(
        F.min("root").alias("_least"), F.max("root").alias("_most"),
        F.min_by(F.struct("id", "root"), F.xxhash64("id", F.lit(turn))).alias("_leader")).where("_least < _most")
    return (members.join(spread, "band").where("root != _leader.root")
            .selectExpr("least(id, _leader.id) as a", "greatest(id, _leader.id) as b").distinct())


def _remaining_links(members: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components that the leaders left apart in a bucket.

    Buckets are cut into blocks, and every two blocks meet in a task of bounded size. Only links
    that join components leave it; a pair is looked at in the first band that it shares. Most
    buckets hold a few documents, so groups travel as Arrow tables, which cost less to set up.
    """
    def settle(key: tuple, rows: pa.Table) -> pa.Table:
        rows, one_block = rows.sort_by("id"), key[1] == key[2]
        sketches = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(len(rows), -1)
        lanes = sketches.reshape(len(rows), BANDS, ROWS)
        keys = [np.frombuffer(k, np.uint64) for k in rows["keys"].to_pylist()]
        ids, root, size, block, lane = (rows[c].to_numpy().copy() for c in ("id", "root", "size", "block", "lane"))
        links = []
        for i in range(len(rows)):
            others = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
            if not one_block:
                others = others[block[others] != block[i]]
            others = others[may_be_similar(sketches[i][None], sketches[others], size[i:i + 1], size[others], percent)]
            others = others[(lanes[others] == lanes[i]).all(axis=2).argmax(axis=1) == lane[i]]
            for j in others:
                if root[j] != root[i] and similar(keys[i], keys[j], percent):
                    links.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    mixed = (members.groupBy("band").agg(F.min("root").alias("_least"), F.max("root").alias("_most"),
                                         F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS,
                                                           F.sum("size") * 8 / BLOCK_BYTES)).cast("int").alias("_blocks"))
             .where("_least < _most").select("band", "_blocks"))
    blocks = members.join(mixed, "band").selectExpr(
        "*", "cast(pmod(xxhash64(id), _blocks) as int) as block").selectExpr(
        "band", "lane", "id", "root", "block", "explode(sequence(0, _blocks - 1)) as _other").selectExpr(
        "band", "lane", "id", "root", "block", "least(block, _other) as low", "greatest(block, _other) as high")
    return (blocks.join(nodes.select("id", "size", "registers"), "id").join(sets, "id")
            .groupBy("band", "low", "high").applyInArrow(settle, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``words``-word shingles share at least ``percent`` of
    the union; component_id is the smallest doc_id reachable over links. Texts without words,
    null texts and rows without a doc_id are linked with nothing. Rows that repeat a doc_id
    count as one document, with the links of each.
    """
    rows = stored(sketch(docs, words), "sketches")
    linked = rows.where("class is not null and doc_id is not null")
    classes = stored(linked.groupBy("class").agg(F.min("doc_id").alias("id")), "classes")
    nodes = stored(linked.join(classes, "class").where("doc_id = id")
                   .dropDuplicates(["id", "class"]).select("id", "size", "registers", "bands"), "nodes")
    banded = nodes.select("id", "size", F.posexplode("bands").alias("lane", "band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    members = stored(banded.join(shared, "band").select("band", "lane", "id", "size"), "members")
    sets = stored(_shingle_sets(docs.select("doc_id", "text"), members.select("id").distinct(), words)
                  .distinct(), "sets")

    # Classes that share a repeated doc_id are one component from the start.
    links = linked.join(classes, "class").where("doc_id != id").groupBy("doc_id").agg(
        F.min("id").alias("b"), F.max("id").alias("a")).where("a != b").select("a", "b")
    links = stored(links, "links")
    roots = components(links)
    for turn in range(LEADER_TURNS + 1):
        placed = (members.join(roots, F.col("id") == F.col("node"), "left")
                  .select("band", "lane", "id", "size", F.coalesce("root", "id").alias("root")))
        if turn < LEADER_TURNS:
            # Stored in between, so that no task needs two Python workers.
            likely = stored(_likely(_leader_pairs(placed, turn), nodes, percent).distinct(), "likely")
            found = _confirmed(likely, sets, percent)
        else:
            found = _remaining_links(placed, nodes, sets, percent)
        found = stored(found, "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = components(links)
    placed = classes.join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("class").alias("_class"), F.coalesce("root", "id").alias("component_id"))
    return (rows.join(placed, F.col("class") == F.col("_class"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(
                F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each near-duplicate group.

    Of rows that repeat a doc_id, the one with the first text stays. Texts without words and rows
    without a doc_id belong to no group and stay. All columns stay.
    """
    groups = stored(near_duplicates(docs, words, percent), "groups")
    dropped = groups.where("component_id != doc_id").select(F.col("doc_id").alias("_dropped")).distinct()
    kept = docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
    repeated = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("_repeated")).count().where("count > 1")
    if repeated.isEmpty():
        return kept
    repeated, same = stored(repeated.select("_repeated"), "repeated"), F.col("doc_id") == F.col("_repeated")
    first = Window.partitionBy("doc_id").orderBy("text")
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").withColumn("_place", F.row_number().over(first))
        .where("_place = 1").drop("_place"))


def near_duplicates_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    found = near_duplicates(read_corpus(spark, base_dir, "documents"), words=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
