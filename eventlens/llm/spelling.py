"""Group spelling variants: words one edit apart, found through Bloom filters of the vocabulary."""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.llm.words import mix, powers

# Letters of a word, A-Z counted as a-z: the ASCII letters and U+00C0 to U+00FF.
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
WORD = re.compile("[a-zÀ-ÿ]+")

LEAST_LENGTH = 5
LEAST_COUNT = 3
# A word's form must be at least this many times as frequent as the word.
DOMINANCE = 2

# Bytes of text whose words a task counts before it hands the counts on.
COUNTED_BYTES = 16_000_000
# Characters whose edits a task probes at once.
PROBED_CHARACTERS = 200_000

# A block holds four lanes of 64 bits and is meant for 16 words, each setting one bit a lane.
LANES = 4
WORDS_PER_BLOCK = 16
# Blocks of the filters that are broadcast together: 16 million words, 40 MB.
FILTER_BLOCKS = 1_000_000

# Longer words share one filter.
LONGEST = 40

# The base of the polynomial hashes and its inverse modulo 2**64.
_BASE = int(powers(2)[1])
_INVERSE = pow(_BASE, -1, 2 ** 64)


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): words of the texts in ``docs`` with at least the given length and count.

    Words are runs of :data:`LETTERS`. Null and empty texts hold none.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, read = Counter(), 0
        for batch in batches:
            for text in batch["text"].dropna():
                data = text.encode().lower()
                counts.update(WORD.findall(data.decode()))
                read += len(data)
                if read > COUNTED_BYTES:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts, read = Counter(), 0
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    partial = docs.select("text").mapInPandas(count, "word string, n long")
    return (partial.where(F.char_length("word") >= least_length)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class Spelled:
    """The words of a batch as code points in one row, with the polynomial hash of each word."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words])
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.codes)) - starts[self.word]
        self.power = powers(int(self.lengths.max()))[self.place]
        sums = np.append(np.uint64(0), np.cumsum(self.codes * self.power, dtype=np.uint64))
        self.before = sums[:-1] - sums[starts][self.word]
        self.keys = sums[starts + self.lengths] - sums[starts]

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word, hash, length) of edited words: one letter deleted, or replaced by a later one.

        Every two near words meet this way: the longer one, or the one with the earlier letter,
        leads to the other.
        """
        whole = self.keys[self.word]
        # Deleting any letter of a run of equal ones gives the same word.
        new = np.append(True, (self.codes[1:] != self.codes[:-1]) | (self.place[1:] == 0))
        after = whole - self.before - self.codes * self.power
        yield self.word[new], (self.before + after * np.uint64(_INVERSE))[new], self.lengths[self.word][new] - 1
        for letter in np.array(LETTERS, np.uint64):
            earlier = np.flatnonzero(self.codes < letter)
            word = self.word[earlier]
            yield word, whole[earlier] + (letter - self.codes[earlier]) * self.power[earlier], self.lengths[word]


class Filters:
    """Blocked Bloom filters of word hashes, one for each word length."""

    def __init__(self, words_by_shard: list[int]):
        self.sizes = np.array([-(-n // WORDS_PER_BLOCK) + 1 for n in words_by_shard], np.uint64)
        self.firsts = np.cumsum(self.sizes, dtype=np.uint64) - self.sizes
        self.blocks = np.zeros((int(self.sizes.sum()), LANES), np.uint64)

    @staticmethod
    def bit(mixed: np.ndarray, lane: int) -> np.ndarray:
        return np.uint64(1) << ((mixed >> np.uint64(6 * lane)) & np.uint64(63))

    def block(self, mixed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        shard = np.minimum(lengths, LONGEST)
        return self.firsts[shard] + (((mixed >> np.uint64(32)) * self.sizes[shard]) >> np.uint64(32))

    def holds(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Places of the hashes that may be in the filter of their length."""
        mixed = mix(keys)
        block, left = self.block(mixed, lengths), np.arange(len(keys))
        for lane in range(LANES):
            left = left[self.blocks[block[left], lane] & self.bit(mixed[left], lane) != 0]
        return left


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the vocabulary, 0 to ``parts`` - 1, to which a hash belongs."""
    return mix(keys ^ np.uint64(_BASE)) % np.uint64(parts)


def _with_keys(vocabulary: DataFrame) -> DataFrame:
    """(word, n, length, key) of the vocabulary."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                spelled = Spelled(batch["word"].tolist())
                yield batch.assign(length=spelled.lengths, key=spelled.keys.astype(np.int64))

    return vocabulary.mapInPandas(add, "word string, n long, length int, key long")


def _filled(words: DataFrame, filters: Filters, part: int, parts: int) -> Filters:
    """Set the bits of one part of the vocabulary. Tasks and a shuffle merge the bits of each
    block, so what reaches the driver is as large as the filters."""
    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy().astype(np.uint64)
            mine = part_of(keys, parts) == part
            mixed, lengths = mix(keys[mine]), batch["length"].to_numpy()[mine]
            yield pd.DataFrame({"block": filters.block(mixed, lengths).astype(np.int64)} | {
                f"lane{i}": filters.bit(mixed, i).astype(np.int64) for i in range(LANES)})

    lanes = [f"lane{i}" for i in range(LANES)]
    merged = (words.select("key", "length").mapInPandas(bits, "block long, " + ", ".join(f"{c} long" for c in lanes))
              .groupBy("block").agg(*[F.bit_or(c).alias(c) for c in lanes])).toPandas()
    filters.blocks[merged["block"].to_numpy()] = merged[lanes].to_numpy().astype(np.uint64)
    return filters


def near_words(words: DataFrame) -> DataFrame:
    """(key, other): hashes of words that are one edit apart, and rare chance meetings of hashes.

    Filters have a fixed largest size. A vocabulary beyond it is taken in parts: each turn sends
    out the filters of one part and probes the edits of all words, so no link is missed.
    """
    spark = words.sparkSession
    found = {r.shard: r.n for r in words.groupBy(F.least("length", F.lit(LONGEST)).alias("shard"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = -(-sum(found.values()) // (FILTER_BLOCKS * WORDS_PER_BLOCK)) or 1
    sizes = [-(-found.get(shard, 0) // parts) for shard in range(LONGEST + 1)]
    pairs = []
    for part in range(parts):
        shipped = spark.sparkContext.broadcast(_filled(words, Filters(sizes), part, parts))

        def probe(batches: Iterator[pd.DataFrame], shipped=shipped, part=part) -> Iterator[pd.DataFrame]:
            for batch in batches:
                lengths = batch["length"].cumsum() // PROBED_CHARACTERS
                for _, some in batch.groupby(lengths):
                    spelled = Spelled(some["word"].tolist())
                    for word, keys, length in spelled.edits():
                        hits = shipped.value.holds(keys, length)
                        hits = hits[part_of(keys[hits], parts) == part]
                        yield pd.DataFrame({"key": spelled.keys[word[hits]].astype(np.int64),
                                            "other": keys[hits].astype(np.int64)})

        positives = words.select("word", "length").mapInPandas(probe, "key long, other long")
        pairs.append(stored(positives.join(words.select(F.col("key").alias("other")), "other", "left_semi"), "near-words"))
    return functools.reduce(DataFrame.unionByName, pairs)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last of the forms that follow from each word of (word, form).

    Each turn doubles the steps that are taken; forms grow in frequency, so chains are short.
    """
    tops = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        higher = tops.select(F.col("word").alias("root"), F.col("root").alias("_higher"))
        tops = stored(tops.join(higher, "root", "left").select(
            "word", F.coalesce("_higher", "root").alias("root"), F.col("_higher").isNotNull().alias("_moved")), "roots")
        if tops.where("_moved").isEmpty():
            return tops.select("word", "root")


def spelling_forms(vocabulary: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in ``vocabulary`` (word, n).

    Two words are near if one inserted, deleted or replaced letter tells them apart. A word's form is
    its most frequent near word, the first in code-point order among equals, if that is at least
    ``dominance`` times as frequent. ``root`` follows forms to the last one.

    Words must be distinct and made of :data:`LETTERS`. An empty vocabulary gives an empty result.
    """
    words = stored(_with_keys(vocabulary.select("word", "n")), "vocabulary")
    ends = [words.select(F.col("key").alias(key), F.col("word").alias(f"_{key}"), F.col("n").alias(f"_n_{key}"))
            for key in ("key", "other")]
    # Hashes may agree by chance, so the letters decide.
    pairs = near_words(words).join(ends[0], "key").join(ends[1], "other").where(
        F.levenshtein("_key", "_other", 1) == 1)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("_key").alias("word"), F.col("_other").alias("near"), F.col("_n_other").alias("n")),
        F.struct(F.col("_other").alias("word"), F.col("_key").alias("near"), F.col("_n_key").alias("n")))).alias("_pair"))
    best = both.select("_pair.*").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("_best"))
    judged = stored(words.select("word", "n").join(best, "word", "left").withColumn(
        "_is_form", -F.col("_best.n") >= dominance * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("_is_form"), F.col("_best.near")).alias("form"),
        F.when(F.col("_is_form"), -F.col("_best.n")).alias("form_n")), "forms")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
