"""Relevance classifiers and their evaluation.

The classifiers are Spark's tree ensembles wrapped so that a row whose
features are NULL (no text) keeps its place and gets NULL outputs: the
features are filled with a placeholder going in and masked coming out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import FillMissingVector, MaskColumns, NullSafeAssembler, ProbabilityOfClass

SEED = 20240611
LABEL = "is_relevant_label"
PREDICTION = "is_relevant_pred"
PROBABILITY = "probability_relevant"


def forest(seed: int = SEED, num_trees: int = 100, subsampling_rate: float = 0.75, **params) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=num_trees, subsamplingRate=subsampling_rate, seed=seed, **params)


def boosted_trees(seed: int = SEED, max_iter: int = 100, subsampling_rate: float = 0.75, max_depth: int = 5,
                  **params) -> GBTClassifier:
    return GBTClassifier(maxIter=max_iter, subsamplingRate=subsampling_rate, maxDepth=max_depth, seed=seed, **params)


def masked_classifier(feature_cols: list[str], learner, label_col: str = LABEL, max_categories: int = 0) -> Pipeline:
    """Assemble ``feature_cols``, fit ``learner`` on complete rows, NULL outputs for rows with missing features.

    Features with at most ``max_categories`` different values enter the learner as categories; new values are one of their own.
    """
    indexer = [VectorIndexer(inputCol="features_filled", outputCol="features_indexed", maxCategories=max_categories,
                             handleInvalid="keep")] if max_categories > 1 else []
    learner = (learner.setFeaturesCol("features_indexed" if indexer else "features_filled").setLabelCol(label_col)
               .setPredictionCol(PREDICTION).setProbabilityCol("probability").setRawPredictionCol("rawPrediction"))
    return Pipeline(stages=[
        NullSafeAssembler(inputCols=list(feature_cols), outputCol="features"),
        FillMissingVector(inputCol="features", outputCol="features_filled", size=len(feature_cols),
                          maskCol="features_missing"),
        *indexer,
        learner,
        ProbabilityOfClass(inputCol="probability", outputCol=PROBABILITY, index=1),
        MaskColumns(columns=[PREDICTION, PROBABILITY, "probability", "rawPrediction"],
                    maskCol="features_missing", dropCols=["features_filled", "features_indexed"]),
    ])


ROWS_PER_TRAINING_PARTITION = 250_000
#: A forest grows many trees per job, so that small tables are spread too: up to so many partitions of 1,000 rows.
FOREST_PARTITIONS = 32


def stable_order(df: DataFrame, key: str = "_unit_id", rows_per_partition: int = ROWS_PER_TRAINING_PARTITION,
                 spread_to: int = 1) -> DataFrame:
    """Hash-partition by ``key`` and sort within partitions.

    The number of partitions follows from the number of rows alone, so a
    seeded learner sees the same rows in the same order on any machine and
    fits the same model: one partition per ``rows_per_partition`` rows, and on
    smaller tables one per 1,000 rows up to ``spread_to``.  Boosting runs
    several small jobs per round and is fastest with few partitions.
    """
    rows = df.count()
    n = max(1, -(-rows // rows_per_partition), min(spread_to, rows // 1_000))
    return df.repartition(n, key).sortWithinPartitions(key)


def auc_evaluator(label_col: str, score_col: str) -> BinaryClassificationEvaluator:
    """Exact (unbinned) area under the ROC curve; equal scores count one half."""
    return BinaryClassificationEvaluator(labelCol=label_col, rawPredictionCol=score_col,
                                         metricName="areaUnderROC", numBins=0)


def exact_auc(df: DataFrame, label_col: str, score_col: str) -> tuple[int, int, float | None]:
    """``(n_pos, n_neg, auc)`` of a numeric score against a 0/1 label; ``auc`` is None if a class is empty.

    The counts are one aggregation; the area is Spark's evaluator without
    binning (a distributed sort of the scores).
    """
    rows = df.select(F.col(label_col).cast("double").alias("label"), F.col(score_col).cast("double").alias("score"))
    rows = rows.where(F.col("label").isNotNull() & F.col("score").isNotNull())
    counts = rows.agg(F.count(F.when(F.col("label") == 1.0, 1)).alias("p"),
                      F.count(F.when(F.col("label") == 0.0, 1)).alias("n")).first()
    n_pos, n_neg = int(counts["p"]), int(counts["n"])
    if n_pos == 0 or n_neg == 0:
        return n_pos, n_neg, None
    return n_pos, n_neg, float(auc_evaluator("label", "score").evaluate(rows))
