"""Training, saving and loading the per-topic text classifiers.

A trained bundle is a set of tables, so nothing but model-sized vectors ever sits on the
driver and scoring is a join:

* ``vocabulary``: topic, term, n, idx (feature index per topic, code-point order of term)
* ``weights``: topic, model, term, weight for models ``lr``, ``nb`` and ``svm``
* ``meta``: topic, model, bias, vocab_size, train_rows, test_rows, malformed
* ``naive_bayes``: topic, label, term, idx, prior, prob (the fitted probabilities)

Saved as Parquet folders under one path; loading reads them back, so a monitor never
retrains at start.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.config import MIN_TERM_COUNT, SVM_TEXT_STEPS, TEXT_REG
from eventlens.operators.linear import fit_text_hinge_gd, fit_text_logistic
from eventlens.operators.naive_bayes import class_priors, fit_text_naive_bayes, naive_bayes_linear
from eventlens.operators.vocabulary import build_vocabulary, labeled_examples, presence_lists
from eventlens.sources.labeled import parse_lines
from eventlens.operators.materialize import materialize

MODELS = ("lr", "nb", "svm")
_GW = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("weight", T.DoubleType())])


@dataclass
class TextModels:
    vocabulary: DataFrame
    weights: DataFrame
    meta: DataFrame
    naive_bayes: DataFrame | None
    weight_rows: int

    def save(self, path: str) -> None:
        """Write every table under ``path``, replacing an earlier bundle there.

        The tables are independent, so they are written by concurrent jobs.
        """
        writes = [lambda: self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary"),
                  lambda: self.weights.write.mode("overwrite").partitionBy("model").parquet(f"{path}/weights"),
                  lambda: self.meta.write.mode("overwrite").parquet(f"{path}/meta")]
        if self.naive_bayes is not None:
            writes.append(lambda: self.naive_bayes.write.mode("overwrite").parquet(f"{path}/naive_bayes"))
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            for f in [pool.submit(w) for w in writes]:
                f.result()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModels":
        meta = spark.read.parquet(f"{path}/meta")
        # The table has a folder per model and none if no term is frequent enough.
        weights = (spark.read.schema("topic string, term string, weight double, model string")
                   .parquet(f"{path}/weights").select("topic", "model", "term", "weight"))
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        summary = meta.agg(F.sum("vocab_size").alias("rows"),
                           F.max(F.col("model") == "nb").alias("has_nb")).first()
        nb = spark.read.parquet(f"{path}/naive_bayes") if summary["has_nb"] else None
        return cls(vocabulary, weights, meta, nb, int(summary["rows"] or 0))

    def select(self, models) -> "TextModels":
        keep = list(models)
        return TextModels(self.vocabulary, self.weights.where(F.col("model").isin(keep)),
                          self.meta.where(F.col("model").isin(keep)), self.naive_bayes, self.weight_rows)

    def variant(self, name: str) -> "TextModels":
        """The models of one variant (see ``as_variant``) under the topics' own names."""
        def own(table: DataFrame) -> DataFrame:
            return table.where(F.startswith("topic", F.lit(f"{name}:"))).withColumn("topic", variant_topic())
        return TextModels(own(self.vocabulary), own(self.weights), own(self.meta),
                          None if self.naive_bayes is None else own(self.naive_bayes), self.weight_rows)


def as_variant(name: Column, topic: str | Column = "topic") -> Column:
    """The name under which a variant of a topic's models is fitted; ``name`` holds no colon."""
    return F.concat(name.cast("string"), F.lit(":"), topic)


def variant_name() -> Column:
    return F.substring_index("topic", ":", 1)


def variant_topic() -> Column:
    return F.expr("substr(topic, instr(topic, ':') + 1)")


def _weights_from_vector(spark: SparkSession, vocab_g: DataFrame, w, model: str) -> DataFrame:
    pdf = pd.DataFrame({"g": range(len(w)), "weight": w})
    pdf["g"] = pdf["g"].astype("int32")
    gw = spark.createDataFrame(pdf, schema=_GW)
    return (vocab_g.join(gw, "g").select("topic", F.lit(model).alias("model"), "term", "weight"))


def train_text_models(lines: DataFrame, models=MODELS, reg: float = TEXT_REG,
                      svm_steps: int = SVM_TEXT_STEPS, min_count: int = MIN_TERM_COUNT,
                      lr_max_iter: int = 1000, lr_tol: float = 1e-10):
    """Fit the requested models on the training split of every topic.

    Returns ``(models, examples)``: the bundle and the persisted labelled examples (line_id,
    topic, label, text, is_train, terms) for scoring held-out rows. The vocabulary and the
    naive Bayes table are checkpointed; the weight and meta tables are small and derived
    from them and from driver-side vectors, and ``save`` writes them out. The caller may
    ``unpersist`` the examples when done.
    """
    malformed = (parse_lines(lines).groupBy("topic")
                 .agg(F.count_if(F.col("reason").isNotNull()).alias("malformed")))
    examples = labeled_examples(lines, on_malformed="drop").persist()
    vocab = build_vocabulary(examples, min_count)
    return fit_text_models(examples, vocab, models, reg, svm_steps, lr_max_iter, lr_tol, malformed), examples


def fit_text_models(examples: DataFrame, vocab: DataFrame, models=MODELS, reg: float = TEXT_REG,
                    svm_steps: int = SVM_TEXT_STEPS, lr_max_iter: int = 1000, lr_tol: float = 1e-10,
                    malformed: DataFrame | None = None) -> TextModels:
    """Fit the requested models on the training rows of persisted ``examples`` for every topic.

    ``examples`` holds line_id, topic, label, is_train and terms; ``vocab`` each topic's numbered
    terms. All topics are fitted together, so variants of one topic can be fitted side by side
    under names of their own. ``malformed`` (topic, malformed) only goes into the summary.
    """
    spark = examples.sparkSession
    vocab = materialize(vocab)
    if malformed is None:
        malformed = examples.select("topic", F.lit(0).alias("malformed")).distinct()

    stats = (examples.groupBy("topic")
             .agg(F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows"))
             .join(vocab.groupBy("topic").agg(F.count(F.lit(1)).alias("vocab_size")), "topic", "left")
             .join(malformed, "topic", "left")
             .orderBy("topic").collect())
    offsets_rows, offset = [], 0
    for r in stats:
        size = int(r["vocab_size"] or 0)
        offsets_rows.append((r["topic"], offset, size, int(r["train_rows"])))
        offset += size
    total = offset
    offsets = spark.createDataFrame(offsets_rows, "topic string, offset int, size int, n long")
    vocab_g = vocab.join(F.broadcast(offsets.select("topic", "offset")), "topic") \
        .select("topic", "term", (F.col("idx") + F.col("offset")).alias("g"))

    lists = presence_lists(examples, vocab, total).persist()
    train_lists = lists.where("is_train")
    n_active = sum(1 for r in offsets_rows if r[3] > 0)
    active_offsets = offsets.where(F.col("n") > 0)

    # The three fits read the same persisted rows and are independent, so they run as
    # concurrent Spark jobs from driver threads: the many small jobs of the iterative solvers
    # overlap instead of queueing one after another.
    def fit_nb():
        train_pairs = train_lists.select("topic", "label", F.explode("indices").alias("idx"))
        table = materialize(fit_text_naive_bayes(examples, vocab, train_pairs))
        nb_w, nb_b = naive_bayes_linear(table, class_priors(examples))
        return (table, nb_w.select("topic", F.lit("nb").alias("model"), "term", "weight"),
                nb_b.select("topic", F.lit("nb").alias("model"), "bias"))

    def fit_lr():
        return fit_text_logistic(train_lists, active_offsets, total, n_active, reg, lr_max_iter, lr_tol)

    def fit_svm():
        return fit_text_hinge_gd(train_lists, active_offsets, total, svm_steps, reg)

    jobs = {"nb": fit_nb, "lr": fit_lr, "svm": fit_svm}
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        futures = {m: pool.submit(jobs[m]) for m in models}
        results = {m: f.result() for m, f in futures.items()}

    parts, biases, nb_table = [], [], None
    if "nb" in results:
        nb_table, nb_weights, nb_bias = results["nb"]
        parts.append(nb_weights)
        biases.append(nb_bias)
    for m in ("lr", "svm"):
        if m in results:
            parts.append(_weights_from_vector(spark, vocab_g, results[m], m))

    weights = parts[0]
    for p in parts[1:]:
        weights = weights.unionByName(p)
    lists.unpersist()

    stat_df = spark.createDataFrame(
        [(r["topic"], int(r["vocab_size"] or 0), int(r["train_rows"]), int(r["test_rows"]), int(r["malformed"] or 0))
         for r in stats],
        "topic string, vocab_size int, train_rows long, test_rows long, malformed long")
    bias_df = biases[0] if biases else None
    meta = stat_df.select("*", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    if bias_df is not None:
        meta = meta.join(bias_df, ["topic", "model"], "left")
    else:
        meta = meta.withColumn("bias", F.lit(None).cast("double"))
    meta = meta.select("topic", "model", F.coalesce("bias", F.lit(0.0)).alias("bias"),
                       "vocab_size", "train_rows", "test_rows", "malformed")
    return TextModels(vocab, weights, meta, nb_table, total * len(models))
