"""Spark jobs against DuckDB reference SQL on the stored tables."""

import os

import pytest

from moodwave.plans import common, insights, labels, posts, summary
from tests.oracle import assert_same

CASES = {
    "lexicon_scan": (posts.lexicon_scan, common.LEXICON_SCAN_SQL),
    "keyword_filter": (posts.keyword_filter, summary.KEYWORD_FILTER_SQL),
    "language_route": (posts.language_route, summary.LANGUAGE_ROUTE_SQL),
    "language_mix": (insights.language_mix, summary.LANGUAGE_MIX_SQL),
    "scored_posts": (summary.scored_posts, summary.SCORED_POSTS_SQL),
    "sliding_counts": (summary.sliding_counts, summary.SLIDING_COUNTS_SQL),
    "sentiment_summary": (summary.sentiment_summary, summary.SENTIMENT_SUMMARY_SQL),
    "sentiment_summary_arrival": (summary.sentiment_summary_arrival, summary.SENTIMENT_SUMMARY_ARRIVAL_SQL),
    "tumbling_batches": (summary.tumbling_batches, summary.TUMBLING_BATCHES_SQL),
    "hashtag_sentiment": (insights.hashtag_sentiment, summary.HASHTAG_SENTIMENT_SQL),
    "score_distribution": (insights.score_distribution, summary.SCORE_DISTRIBUTION_SQL),
    "label_consensus": (labels.label_consensus, labels.LABEL_CONSENSUS_SQL),
    "tokenize": (posts.tokenize, posts.TOKENIZE_SQL),
    "project_text": (posts.project_text, posts.PROJECT_TEXT_SQL),
    "lowercase_tokens": (posts.lowercase_tokens, posts.LOWERCASE_TOKENS_SQL),
    "alphabetic_tokens": (posts.alphabetic_tokens, posts.ALPHABETIC_TOKENS_SQL),
    "extract_words": (posts.extract_words, posts.EXTRACT_WORDS_SQL),
    "extract_hashtags": (posts.extract_hashtags, posts.EXTRACT_HASHTAGS_SQL),
    "strip_newlines": (posts.strip_newlines, posts.STRIP_NEWLINES_SQL),
    "text_preview": (posts.text_preview, posts.TEXT_PREVIEW_SQL),
    "format_report_time": (posts.format_report_time, posts.FORMAT_REPORT_TIME_SQL),
    "meaningful_words": (posts.meaningful_words, posts.MEANINGFUL_WORDS_SQL),
    "remove_stop_words": (posts.remove_stop_words, posts.MEANINGFUL_WORDS_SQL),
    "remove_stop_words_table": (posts.remove_stop_words_table, posts.MEANINGFUL_WORDS_SQL),
    "nonempty_filter": (posts.nonempty_filter, posts.NONEMPTY_FILTER_SQL),
    "score_posts": (posts.score_posts, posts.SCORE_POSTS_SQL),
    "score_posts_table": (posts.score_posts_table, posts.SCORE_POSTS_SQL),
    "nonneutral_filter": (posts.nonneutral_filter, posts.NONNEUTRAL_FILTER_SQL),
    "scored_preview": (posts.scored_preview, posts.SCORED_PREVIEW_SQL),
    "word_polarity": (posts.word_polarity, posts.WORD_POLARITY_SQL),
    "hashtag_frequency": (posts.hashtag_frequency, posts.HASHTAG_FREQUENCY_SQL),
    "dominant_hashtag": (posts.dominant_hashtag, posts.DOMINANT_HASHTAG_SQL),
    "has_hashtag_filter": (posts.has_hashtag_filter, posts.HAS_HASHTAG_FILTER_SQL),
    "score_hashtag_projection": (posts.score_hashtag_projection, posts.SCORE_HASHTAG_PROJECTION_SQL),
    "window_group_count": (summary.window_group_count, summary.WINDOW_GROUP_COUNT_SQL),
    "window_score_sum": (summary.window_score_sum, summary.WINDOW_SCORE_SUM_SQL),
    "summary_per_keyword": (summary.summary_per_keyword, summary.SUMMARY_PER_KEYWORD_SQL),
    "rank_by_count": (summary.rank_by_count, summary.RANK_BY_COUNT_SQL),
    "top_k": (summary.top_k, summary.TOP_K_SQL),
    "window_top_k_report": (summary.window_top_k_report, summary.WINDOW_TOP_K_REPORT_SQL),
    "doubled_projection": (summary.doubled_projection, summary.DOUBLED_PROJECTION_SQL),
    "summary_report_lines": (summary.summary_report_lines, summary.SUMMARY_REPORT_LINES_SQL),
    "skip_empty_windows": (summary.skip_empty_windows, summary.SKIP_EMPTY_WINDOWS_SQL),
    "trending_hashtags": (insights.trending_hashtags, insights.TRENDING_HASHTAGS_SQL),
    "unknown_word_frequency": (insights.unknown_word_frequency, insights.UNKNOWN_WORD_FREQUENCY_SQL),
    "lexicon_word_hits": (insights.lexicon_word_hits, insights.LEXICON_WORD_HITS_SQL),
    "lexicon_audit": (insights.lexicon_audit, insights.LEXICON_AUDIT_SQL),
    "annotator_agreement": (labels.annotator_agreement, labels.ANNOTATOR_AGREEMENT_SQL),
    "author_sentiment": (insights.author_sentiment, insights.AUTHOR_SENTIMENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql) >= 0
