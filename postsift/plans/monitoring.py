"""How the relevance model does: its errors per topic, its drift on live posts, and the words that tell topics apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.classify import PREDICTION, PROBABILITY
from ..operators.embedding import tokens
from ..session import materialize
from .common import DataFolder
from .recipe_svd import post_day, relevance_model

TOPIC = ["category", "topic"]
LABELLED = "message is not null and is_relevant in ('relevant', 'irrelevant')"


def topic_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right and wrong predictions on the labelled hold-out posts per market and topic, with precision and recall.

    The misclassified posts are written with text, label and probability, for a person to read.
    """
    test = DataFolder(spark, data_dir).test().where(LABELLED).select("_unit_id", *TOPIC, "message", "is_relevant")
    scored = relevance_model(spark, data_dir).transform(test)
    scored = materialize(scored.select(*test.columns, PREDICTION, PROBABILITY), "scored_test_posts")
    said, true = F.col(PREDICTION) == 1.0, F.col("is_relevant") == "relevant"
    materialize(scored.where(said != true), "misclassified_posts")
    counts = scored.groupBy(*TOPIC).agg(
        F.count("*").alias("posts"), F.count_if(true & said).alias("true_positive"), F.count_if(~true & said).alias("false_positive"),
        F.count_if(true & ~said).alias("false_negative"), F.count_if(~true & ~said).alias("true_negative"))
    return counts.select("*", F.try_divide("true_positive", F.col("true_positive") + F.col("false_positive")).alias("precision"),
                         F.try_divide("true_positive", F.col("true_positive") + F.col("false_negative")).alias("recall"))


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of live posts judged relevant per topic, against the model's share on the training posts.

    ``drifted`` marks days on which the difference exceeds three standard errors.
    """
    folder, model = DataFolder(spark, data_dir), relevance_model(spark, data_dir)

    def judged(posts: DataFrame, *more: str) -> DataFrame:
        return model.transform(posts.where("message is not null").select(*TOPIC, "message", *more))

    relevant = F.avg((F.col(PREDICTION) == 1.0).cast("double"))
    train = judged(folder.train()).groupBy(*TOPIC).agg(relevant.alias("train_share"))
    daily = (judged(folder.live_aligned(), "date").groupBy(*TOPIC, post_day(F.col("date")).alias("day"))
             .agg(F.count("*").alias("posts"), relevant.alias("relevant_share")))
    drift = F.col("relevant_share") - F.col("train_share")
    error = F.sqrt(F.col("train_share") * (1 - F.col("train_share")) / F.col("posts"))
    return daily.join(train, TOPIC, "left").select(*TOPIC, "day", "posts", "relevant_share", "train_share", drift.alias("drift"),
                                                   (F.abs(drift) > 3 * error).alias("drifted"))


def topic_context_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed log-odds of each word in relevant against irrelevant posts of a topic, in standard errors."""
    folder = DataFolder(spark, data_dir)
    posts = folder.normalize(folder.train().where(LABELLED).select(*TOPIC, "message", "is_relevant"))
    posts = materialize(posts.select(*TOPIC, (F.col("is_relevant") == "relevant").alias("relevant"), "message_norm"), "topic_posts")
    totals = posts.groupBy(*TOPIC).agg(F.count_if("relevant").alias("all_a"), F.count_if(~F.col("relevant")).alias("all_b"))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    terms = F.array_distinct(F.transform(tokens(F.col("message_norm")), lambda t: F.translate(t, letters, letters.lower())))
    counts = posts.select(*TOPIC, "relevant", F.explode(terms).alias("term")).groupBy(*TOPIC, "term").agg(
        F.count_if("relevant").alias("relevant_posts"), F.count_if(~F.col("relevant")).alias("irrelevant_posts"))
    a, b = F.col("relevant_posts") + 0.5, F.col("irrelevant_posts") + 0.5
    no_a, no_b = F.col("all_a") + 1.0 - a, F.col("all_b") + 1.0 - b
    score = F.ln(a * no_b / (no_a * b)) / F.sqrt(1 / a + 1 / no_a + 1 / b + 1 / no_b)
    return counts.join(totals, TOPIC).select(*TOPIC, "term", "relevant_posts", "irrelevant_posts", score.alias("score"))
