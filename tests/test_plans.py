"""Physical-plan shapes the jobs rely on at scale."""

import pytest

from moodwave.plans import insights, posts, summary


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(sf001):
    return sf001


def test_summary_uses_hash_aggregates_with_partial_steps(spark, data_dir):
    plan = _plan(summary.sentiment_summary(spark, data_dir))
    assert "SortAggregate" not in plan and "EvalPython" not in plan
    assert plan.count("partial_") >= 3


def test_table_scorer_shuffles_posts_once(spark, data_dir):
    plan = _plan(posts.score_posts_table(spark, data_dir))
    assert plan.count("Exchange hashpartitioning(post_id") == 1
    assert "BroadcastHashJoin" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, data_dir):
    for df in (summary.top_k(spark, data_dir), insights.unknown_word_frequency(spark, data_dir),
               insights.trending_hashtags(spark, data_dir)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_author_sentiment_is_one_hash_aggregate(spark, data_dir):
    plan = _plan(insights.author_sentiment(spark, data_dir))
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning(author_id") == 1
