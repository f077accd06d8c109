"""Multinomial naive Bayes with add-one smoothing, in closed form with grouped counts.

For class c: prior = (n_c + 1) / (n + 2) and, for term t, prob = (count_ct + 1) / (total_c + V),
where count_ct counts class-c training rows holding t and V is the vocabulary size. This is
``pyspark.ml.classification.NaiveBayes(smoothing=1.0, modelType="multinomial")`` on 0/1
features, computed as grouped counts so the vocabulary never has to sit on the driver.

Scoring needs only a linear form: log-odds = bias + sum over present terms of weight_t with
bias = log(prior_1 / prior_0) and weight_t = log(prob_1t / prob_0t).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _classes():
    """Both class labels as an array literal, built when a plan is built."""
    return F.array(F.lit(0.0), F.lit(1.0))


def class_priors(examples: DataFrame) -> DataFrame:
    """topic, label (0.0/1.0), prior = (n_c + 1) / (n + 2) over training rows."""
    train = examples.where("is_train")
    topic_rows = train.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    class_rows = train.groupBy("topic", "label").agg(F.count(F.lit(1)).alias("n_c"))
    return (topic_rows.select("topic", "n", F.explode(_classes()).alias("label"))
            .join(class_rows, ["topic", "label"], "left")
            .select("topic", "label", ((F.coalesce("n_c", F.lit(0)) + 1) / (F.col("n") + 2)).alias("prior")))


def fit_text_naive_bayes(examples: DataFrame, vocab: DataFrame, train_pairs: DataFrame) -> DataFrame:
    """topic, label (INT), term, idx, prior, prob for every topic, class and vocabulary term.

    ``train_pairs`` holds training (topic, label, idx) presence rows; ``examples`` supplies
    the class row counts, so rows without any known term still count towards the priors.
    """
    priors = class_priors(examples)
    sizes = vocab.groupBy("topic").agg(F.count(F.lit(1)).alias("V"))
    counts = train_pairs.groupBy("topic", "label", "idx").agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("topic", "label").agg(F.sum("cnt").alias("total_c"))
    classes = (priors.join(sizes, "topic")
               .join(totals, ["topic", "label"], "left")
               .select("topic", "label", "V", "prior", F.coalesce("total_c", F.lit(0)).alias("total_c")))
    grid = vocab.select("topic", "term", "idx", F.explode(_classes()).alias("label"))
    return (grid.join(counts, ["topic", "label", "idx"], "left")
            .join(F.broadcast(classes), ["topic", "label"])
            .select("topic", F.col("label").cast("int").alias("label"), "term", "idx", "prior",
                    ((F.coalesce("cnt", F.lit(0)) + 1) / (F.col("total_c") + F.col("V"))).alias("prob")))


def naive_bayes_linear(nb: DataFrame, priors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(weights: topic, term, weight) and (biases: topic, bias) of the log-odds form."""
    weights = (nb.groupBy("topic", "term")
               .agg(F.max(F.when(F.col("label") == 1, F.log("prob"))).alias("l1"),
                    F.max(F.when(F.col("label") == 0, F.log("prob"))).alias("l0"))
               .select("topic", "term", (F.col("l1") - F.col("l0")).alias("weight")))
    biases = (priors.groupBy("topic")
              .agg(F.max(F.when(F.col("label") == 1.0, F.log("prior"))).alias("p1"),
                   F.max(F.when(F.col("label") == 0.0, F.log("prior"))).alias("p0"))
              .select("topic", (F.col("p1") - F.col("p0")).alias("bias")))
    return weights, biases
