"""Outputs that replace the last run's, and inputs from which nothing comes."""

import pytest

from eventlens.plans import corpus, pages, posts, text
from eventlens.schemas import TABLES
from eventlens.sources.corpus import read_corpus
from eventlens.sources.versions import newest, publish


def test_a_broken_run_leaves_the_last_version(spark, tmp_path):
    folder = str(tmp_path / "out")
    assert newest(spark, folder) is None

    def broken(path):
        spark.range(3).write.parquet(path)
        raise OSError("no space left")

    publish(spark, folder, lambda path: spark.range(1).write.parquet(path))
    publish(spark, folder, lambda path: spark.range(2).write.parquet(path))
    with pytest.raises(OSError):
        publish(spark, folder, broken)
    assert spark.read.parquet(newest(spark, folder)).count() == 2


def test_the_second_report_and_corpus_replace_the_first(spark, small_dir, tmp_path):
    report, corpora = str(tmp_path / "report"), str(tmp_path / "corpora")
    for _ in range(2):
        rows = text.metrics_report(spark, small_dir, report)
        collected = posts.collect_topic_corpora(spark, small_dir, corpora)
    assert len(list((tmp_path / "report").iterdir())) == 2
    assert spark.read.parquet(f"{newest(spark, report)}/table").count() == rows.count()
    assert read_corpus(spark, newest(spark, corpora)).count() == collected.count()


@pytest.fixture
def empty_dir(spark, small_dir, tmp_path):
    """Tables without rows, but with the presets."""
    for name in ("posts", "corpus_files"):
        spark.createDataFrame([], TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{small_dir}/topic_presets.parquet").write.parquet(str(tmp_path / "topic_presets.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [posts.collect_topic_corpora, corpus.raw_corpus_roundtrip, posts.service_query_match])
def test_no_posts_and_no_files(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_no_term_is_frequent_enough(spark, tmp_path):
    # Invented labelled lines whose words are all different.
    lines = [(i, "party", f"{i % 2}|||word{chr(97 + i)}{chr(97 + i)}x----") for i in range(20)]
    spark.createDataFrame(lines, "line_id long, topic string, line string").write.parquet(str(tmp_path / "labeled_lines.parquet"))
    row, = text.confusion_counts(spark, str(tmp_path)).collect()
    assert row.topic == "party" and row.n == row.tp + row.fp + row.fn + row.tn > 0
    assert text.vocabulary(spark, str(tmp_path)).count() == 0


def test_page_features_follow_one_number_rule(spark, tmp_path):
    # An invented record; 1d, 0x1 and NaN are no plain numbers.
    fields = ["u", "7", "text", "news", "1d", "-2", "?", "NaN", "0x1", "1e2", *["0.5"] * 16, "1"]
    line = "\t".join(f'"{f}"' for f in fields)
    spark.createDataFrame([(1, line)], "line_no long, line string").write.parquet(str(tmp_path / "site_lines.parquet"))
    clipped, = pages.clip_negative(spark, str(tmp_path)).collect()
    imputed, = pages.impute_missing(spark, str(tmp_path)).collect()
    assert imputed.features[:6] == [None, -2.0, 0.0, None, None, 100.0]
    assert clipped.features == [None if x is None else max(x, 0.0) for x in imputed.features]


def test_models_agree_as_their_predictions_do(spark, small_dir):
    says = {}
    for r in text.predict(spark, small_dir).collect():
        says.setdefault((r.topic, r.line_id), {})[r.model] = r.prediction
    for row in text.model_agreement(spark, small_dir).collect():
        votes = [v for (topic, _), v in says.items() if topic == row.topic]
        pairs = [(v[row.model_a], v[row.model_b]) for v in votes]
        assert (row.test_rows, row.both_1, row.a_only, row.b_only, row.both_0) == (
            len(pairs), *(pairs.count(p) for p in [(1, 1), (1, 0), (0, 1), (0, 0)]))
        assert row.all_agree == sum(len(set(v.values())) == 1 for v in votes)
        assert row.agreement == (row.both_1 + row.both_0) / row.test_rows
