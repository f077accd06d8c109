import pytest
from pyspark.sql import functions as F

from eventlens.functions import text as tx

# Made-up post texts covering hashtags, mentions, links, accents, emoji, digits and CR.
TOKEN_CASES = [
    ("Big SALE!! 50% off #Deal @shop_nyc https://t.co/Ab12Cd----",
     ["big", "sale", "off", "deal", "shop_nyc", "https", "ab12cd"]),
    ("Don't wait, it's 2-3:30pm", ["don", "wait", "30pm"]),
    ("Café déjà vu 🔔DEAL🔔", ["café", "déjà", "deal"]),
    ("100 2015 ___ a1b", ["a1b"]),
    ("sale sale\rSALE", ["sale", "sale", "sale"]),
    ("", []),
    (None, []),
]


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_filtered_tokens(spark, text, expected):
    got = _one(spark, tx.keep_terms(tx.wordpunct_tokens(tx.normalize(F.col("t")))), text)
    assert got == expected


def test_wordpunct_keeps_punctuation_runs(spark):
    got = _one(spark, tx.wordpunct_tokens(tx.normalize(F.col("t"))), "don't wait, 50% off #deal")
    assert got == ["don", "'", "t", "wait", ",", "50", "%", "off", "#", "deal"]


def test_normalize_only_touches_cr_and_case(spark):
    assert _one(spark, tx.normalize(F.col("t")), "A\rB\nC\tD  Ü") == "a b\nc\td  ü"
    assert _one(spark, tx.normalize(F.col("t")), None) is None
    assert _one(spark, tx.normalize(F.col("t")), "") == ""


def test_stop_words_remove_every_copy_but_keep_order_and_repeats(spark):
    got = _one(spark, tx.terms(F.col("t")), "The sale and THE deal, sale again from you")
    assert got == ["sale", "deal", "sale", "again"]


def test_space_tokens_split_on_single_spaces_only(spark):
    got = _one(spark, tx.space_tokens(F.col("t")), "Deal!!  a go\tnow X1 12 ok\nthen")
    assert got == ["deal!!", "go\tnow", "x1", "ok\nthen"]


def test_trimmed_space_tokens(spark):
    got = _one(spark, tx.trimmed_space_tokens(F.col("t")), "#Sale, @shop. ..ok.. a# 12")
    assert got == ["sale", "shop", "ok"]


def test_trim_edges_only_dashes_and_spaces(spark):
    assert _one(spark, tx.trim_chars(F.col("t"), "- "), "-- big sale\t --") == "big sale\t"


def test_format_post(spark):
    df = spark.createDataFrame([("ann", "hi\nthere"), (None, "x"), ("bo", None)], "n string, t string")
    got = [r["l"] for r in df.select(tx.format_post("n", "t").alias("l")).collect()]
    assert got == ["@ann:hi\nthere", None, None]
