"""Prepare a corpus for training: from raw documents to a mixed, encoded set.

Each stage takes what the one before it kept. Run the whole with
``run(spark, "/data/corpus")``; the folder holds documents.parquet and labels.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.config import fresh_dir
from eventlens.llm import mixing, near_duplicates, personal_data, pieces, toxicity
from eventlens.llm.common import read_corpus


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones calls toxic."""
    model = toxicity.train(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels"))
    return toxicity.reject_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source as often as its weight asks, whole documents at a time."""
    return mixing.take_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Turn every text into the ids of its pieces."""
    return pieces.encode_texts(docs, pieces.model_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored as Parquet."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"pipeline-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
