"""Error report, drift and context terms of the relevance model."""

import math

from pyspark.sql import functions as F

from postsift.plans.common import DataFolder
from postsift.plans.monitoring import LABELLED, score_drift_by_day, topic_context_terms, topic_error_report


def test_error_counts_add_up(spark, sf001):
    report = topic_error_report(spark, sf001).collect()
    test = DataFolder(spark, sf001).test().where(LABELLED)
    relevant = {(r.category, r.topic): r.n for r in test.groupBy("category", "topic").agg(F.count_if(F.col("is_relevant") == "relevant").alias("n")).collect()}
    assert sum(r.posts for r in report) == test.count()
    for r in report:
        assert r.true_positive + r.false_positive + r.false_negative + r.true_negative == r.posts
        assert r.true_positive + r.false_negative == relevant[r.category, r.topic]


def test_drift_is_measured_against_one_share_per_topic(spark, sf001):
    days = score_drift_by_day(spark, sf001).collect()
    assert sum(r.posts for r in days) == DataFolder(spark, sf001).live().where("message is not null").count()
    shares = {(r.category, r.topic, r.train_share) for r in days}
    assert len(shares) == len({x[:2] for x in shares})
    for r in days:
        if r.train_share is not None:
            error = math.sqrt(r.train_share * (1 - r.train_share) / r.posts)
            assert r.drifted == (abs(r.relevant_share - r.train_share) > 3 * error)


def test_context_terms_count_posts_once(spark, sf001):
    terms = topic_context_terms(spark, sf001)
    assert terms.groupBy("category", "topic", "term").count().where("count > 1").count() == 0
    totals = {(r.category, r.topic): r for r in DataFolder(spark, sf001).train().where(LABELLED).groupBy("category", "topic").agg(
        F.count_if(F.col("is_relevant") == "relevant").alias("a"), F.count_if(F.col("is_relevant") == "irrelevant").alias("b")).collect()}
    for r in terms.limit(500).collect():
        t = totals[r.category, r.topic]
        a, b = r.relevant_posts, r.irrelevant_posts
        parts = (a + 0.5, t.a - a + 0.5, b + 0.5, t.b - b + 0.5)
        assert math.isclose(r.score, math.log(parts[0] * parts[3] / (parts[1] * parts[2])) / math.sqrt(sum(1 / x for x in parts)), abs_tol=1e-9)
