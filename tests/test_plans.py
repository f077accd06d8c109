"""Physical-plan properties that matter at scale."""

from eventlens.plans import posts
from eventlens.streaming.jobs import batch_event_scoring


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(posts.filter_language(spark, small_dir))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    # A one-code list is rewritten by the optimizer into an equality; either form is pushed.
    assert "In(lang" in pushed or "EqualTo(lang,en)" in pushed


def test_scoring_runs_without_python_workers(spark, small_dir):
    plan = _plan(batch_event_scoring(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scoring_reads_the_feed_once(spark, small_dir):
    scores = batch_event_scoring(spark, small_dir)
    scores.collect()
    final = _plan(scores).split("== Initial Plan ==")[0]
    assert final.count("ReadSchema: struct<post_id") == 1


def test_word_counts_aggregate_before_the_shuffle(spark, small_dir):
    plan = _plan(posts.word_counts(spark, small_dir))
    assert "partial_count" in plan


def test_keyword_filter_tokenizes_each_row_once(spark, small_dir):
    plan = _plan(posts.filter_keywords(spark, small_dir))
    assert plan.count("regexp_extract_all") == 1


def test_word_counts_tokenize_each_post_once(spark, small_dir):
    plan = _plan(posts.word_counts(spark, small_dir))
    assert plan.count("regexp_extract_all") == 1


def test_single_split_scan_is_spread_over_all_slots(spark, small_dir):
    from eventlens.sources.tables import read_table

    df = read_table(spark, small_dir, "posts")
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
