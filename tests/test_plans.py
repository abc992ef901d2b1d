"""Physical-plan properties of the at-scale jobs: pruning, no needless shuffles, no all-pairs joins."""

import pytest
from postsift.plans import recipe_svd
from postsift.plans.common import DataFolder


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, sf001):
    return recipe_svd.relevance_model(spark, sf001)


def test_scoring_needs_no_shuffle(spark, sf001, model):
    live = DataFolder(spark, sf001).live_aligned()
    plan = physical(recipe_svd.score_posts(model, live))
    assert "hashpartitioning" not in plan
    for join in ("SortMergeJoin", "ShuffledHashJoin", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert join not in plan
    # One Arrow stage (the word-vector lookup); the cleaning and the trees stay in the JVM.
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_dashboard_aggregates_before_its_one_shuffle(spark, sf001, model):
    plan = physical(recipe_svd.relevant_mentions_by_topic(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
