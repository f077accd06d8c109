"""Saved text-model bundles, keyed by the input they were trained on.

Each training publishes a version of its own. Reporting and scoring jobs of any session load the
newest one for their input instead of refitting, so an interrupted training leaves the last
bundle usable. The input's fingerprint covers its files (path, size, modification time) and the
training parameters, so a changed table or parameter trains a new bundle. Monitors take the
newest bundle of all.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from eventlens.config import MIN_TERM_COUNT, SVM_TEXT_STEPS, TEXT_REG
from eventlens.operators.text_models import MODELS, TextModels, train_text_models
from eventlens.operators.vocabulary import labeled_examples
from eventlens.sources.tables import read_table, table_path
from eventlens.sources.versions import newest, output_folder, publish


def _fingerprint(spark: SparkSession, path: str, params: tuple) -> str:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [path, repr(params)]
    for st in sorted(fs.listStatus(jvm_path), key=lambda s: s.getPath().toString()):
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]


def _bundles(spark: SparkSession, base_dir: str) -> str:
    return output_folder(spark, "models", table_path(base_dir, "labeled_lines"))


def bundle_path(spark: SparkSession, base_dir: str, reg=TEXT_REG, svm_steps=SVM_TEXT_STEPS,
                min_count=MIN_TERM_COUNT) -> str:
    params = (tuple(MODELS), reg, svm_steps, min_count)
    return f"{_bundles(spark, base_dir)}/{_fingerprint(spark, table_path(base_dir, 'labeled_lines'), params)}"


def train_and_save(spark: SparkSession, base_dir: str) -> tuple[TextModels, str]:
    """Train every text model on ``labeled_lines`` and save the bundle; returns it and its path."""
    models, examples = train_text_models(read_table(spark, base_dir, "labeled_lines"))
    path = publish(spark, bundle_path(spark, base_dir), models.save)
    examples.unpersist()
    return TextModels.load(spark, path), path


def saved_models(spark: SparkSession, base_dir: str) -> str:
    """Path of the saved bundle for this input, trained and saved first when there is none."""
    return newest(spark, bundle_path(spark, base_dir)) or train_and_save(spark, base_dir)[1]


def latest_models(spark: SparkSession, base_dir: str) -> str:
    """Path of the bundle saved last, whatever has been added to the labelled lines since.

    Monitors start with it at once; only where nothing was ever saved are models trained.
    """
    return newest(spark, f"{_bundles(spark, base_dir)}/*") or train_and_save(spark, base_dir)[1]


def text_models(spark: SparkSession, base_dir: str) -> TextModels:
    """The saved bundle for this input."""
    return TextModels.load(spark, saved_models(spark, base_dir))


def examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid labelled examples with split flag and terms (malformed lines dropped)."""
    return labeled_examples(read_table(spark, base_dir, "labeled_lines"), on_malformed="drop")
