"""Every query that has reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest scale and on the copy with nulls, repeated rows and repeated keys.
"""

import pytest

from eventlens.plans import corpus, labeling, pages, posts, text
from eventlens.plans.sql import reference_sql, reference_sql_names
from eventlens.streaming import jobs as streaming
from reference import compare, duck

JOBS = {
    "scan_posts": posts.scan_posts_job,
    "stream_posts": streaming.stream_posts_job,
    "filter_keywords": posts.filter_keywords,
    "filter_language": posts.filter_language,
    "filter_retweets": posts.filter_retweets,
    "filter_radius": posts.filter_radius,
    "filter_distance_gate": posts.filter_distance_gate,
    "filter_bbox": posts.filter_bbox,
    "filter_since": posts.filter_since,
    "cap_recent_posts": posts.cap_recent_posts,
    "normalize_text": posts.normalize_text,
    "tokenize_wordpunct": posts.tokenize_wordpunct,
    "filter_tokens": posts.filter_tokens,
    "tokenize_spaces": posts.tokenize_spaces,
    "remove_stopwords": posts.remove_stopwords,
    "format_posts": posts.format_posts,
    "great_circle_miles": posts.great_circle_miles_job,
    "word_counts": posts.word_counts,
    "top_words": posts.top_words,
    "topic_preset_counts": posts.topic_preset_counts,
    "collect_topic_corpora": posts.collect_topic_corpora,
    "service_query_match": posts.service_query_match,
    "scan_labeled_text": text.scan_labeled_text,
    "train_test_split": text.train_test_split,
    "trim_edges": text.trim_edges,
    "vocabulary": text.vocabulary,
    "vocabulary_drift": labeling.vocabulary_drift,
    "binary_bag_of_words": text.binary_bag_of_words,
    "labeled_points": text.labeled_points,
    "train_naive_bayes": text.train_naive_bayes,
    "confusion_counts": text.confusion_counts,
    "accuracy": text.accuracy_job,
    "precision": text.precision_job,
    "recall": text.recall_job,
    "area_under_roc": text.area_under_roc,
    "area_under_pr": text.area_under_pr,
    "preview_predictions": text.preview_predictions,
    "filter_positive": text.filter_positive,
    "labeled_corpus_profile": text.labeled_corpus_profile,
    "topic_top_words": text.topic_top_words,
    "strip_quotes": pages.strip_quotes,
    "project_label_features": pages.project_label_features,
    "scan_tsv": pages.scan_tsv,
    "impute_missing": pages.impute_missing,
    "clip_negative": pages.clip_negative,
    "column_summary": pages.column_summary,
    "category_index": pages.category_index,
    "category_label_profile": pages.category_label_profile,
    "standardize": pages.standardize,
    "one_hot": pages.one_hot,
    "assemble_features": pages.assemble_features,
    "train_naive_bayes_pages": pages.train_naive_bayes_pages,
    "raw_corpus_roundtrip": corpus.raw_corpus_roundtrip,
    "dedupe_corpus_text": corpus.dedupe_corpus_text,
    "corpus_keyword_coverage": corpus.corpus_keyword_coverage,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    problems = compare(JOBS[name](spark, base), duck(base), reference_sql(name))
    assert not problems, problems
