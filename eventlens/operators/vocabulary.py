"""Labelled examples, per-topic vocabulary and presence features.

The vocabulary counts term occurrences (not documents) over a topic's training rows only,
and a term enters it at ``MIN_TERM_COUNT`` occurrences. ``CountVectorizer(minDF=...)``
counts documents and so builds a different vocabulary; that is why it is not used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.config import MIN_TERM_COUNT
from eventlens.functions import text as tx
from eventlens.functions.split import is_train
from eventlens.operators.indexing import dense_index
from eventlens.operators.lookup import join_lookup
from eventlens.sources.labeled import scan_labeled


def labeled_examples(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Valid lines with split flag and terms: line_id, topic, label, text, is_train, terms."""
    valid = scan_labeled(lines, on_malformed=on_malformed)
    return valid.select("line_id", "topic", "label", "text",
                        is_train(F.col("text")).alias("is_train"),
                        tx.terms(F.col("text")).alias("terms"))


def term_counts(examples: DataFrame) -> DataFrame:
    """Occurrences of each term per topic over training rows: topic, term, n."""
    return (examples.where("is_train")
            .transform(lambda d: tx.explode_terms(d, ["topic"], "terms"))
            .groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n")))


def build_vocabulary(examples: DataFrame, min_count: int = MIN_TERM_COUNT) -> DataFrame:
    """Per topic, terms with at least ``min_count`` training occurrences, numbered from 0 in
    code-point order: topic, term, n, idx."""
    return number_terms(term_counts(examples), min_count)


def number_terms(counts: DataFrame, min_count: int = MIN_TERM_COUNT) -> DataFrame:
    """The vocabulary of counted terms (topic, term, n)."""
    kept = counts.where(F.col("n") >= min_count)
    return dense_index(kept, ["topic"], "term", "idx").select("topic", "term", "n", "idx")


def vocabulary_sizes(vocab: DataFrame, topics: DataFrame | None = None) -> DataFrame:
    """topic, vocab_size; topics without any term get 0 when ``topics`` is given."""
    sizes = vocab.groupBy("topic").agg(F.count(F.lit(1)).cast("int").alias("vocab_size"))
    if topics is not None:
        sizes = (topics.select("topic").distinct().join(sizes, "topic", "left")
                 .select("topic", F.coalesce("vocab_size", F.lit(0)).alias("vocab_size")))
    return sizes


def presence_pairs(examples: DataFrame, vocab: DataFrame, vocab_rows: int | None,
                   keep=("line_id", "topic", "label", "is_train")) -> DataFrame:
    """One row per example and vocabulary term present in it (each term once)."""
    pairs = tx.explode_terms(examples, list(keep), F.array_distinct("terms"))
    return join_lookup(pairs, vocab.select("topic", "term", "idx"), ["topic", "term"],
                       small_rows=vocab_rows)


def presence_lists(examples: DataFrame, vocab: DataFrame, vocab_rows: int | None,
                   keep=("line_id", "topic", "label", "is_train")) -> DataFrame:
    """Every example with the sorted distinct vocabulary indices present in it and the
    topic's vocabulary size; examples without a known term get an empty list."""
    pairs = examples.select(*keep, F.explode_outer(F.array_distinct("terms")).alias("term"))
    looked = join_lookup(pairs, vocab.select("topic", "term", "idx"), ["topic", "term"],
                         how="left", small_rows=vocab_rows)
    lists = looked.groupBy(*keep).agg(F.array_sort(F.collect_list("idx")).alias("indices"))
    sizes = vocabulary_sizes(vocab)
    return (lists.join(F.broadcast(sizes), "topic", "left")
            .withColumn("size", F.coalesce("vocab_size", F.lit(0)).cast("int"))
            .drop("vocab_size"))
