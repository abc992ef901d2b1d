"""Recipe B: mean word vectors, a truncated SVD to five components, a random forest.

Every learned piece (the SVD basis, the forest) is fitted once on the
training posts and kept in one ``PipelineModel`` that saves and loads whole.
Scoring is ``model.transform`` over the whole table: per-row native
expressions plus one Arrow stage for the vector lookup, no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.classify import (FOREST_PARTITIONS, LABEL, PREDICTION, PROBABILITY, boosted_trees, exact_auc, forest,
                                  masked_classifier, stable_order)
from ..operators.columns import LabelEncoder, VectorToColumns
from ..operators.embedding import WordVectorEmbedder
from ..operators.persist import load_version, save_version
from ..operators.svd import TruncatedSVD, gram_entries
from ..session import materialize, work_dir
from .common import DataFolder, labelled_splits, training_version

SVD_COLUMNS = [f"svd{i:02d}" for i in range(1, 6)]
_FITTED: dict = {}


def _memo(spark: SparkSession, data_dir: str, kind: str, build):
    key = (spark.sparkContext.applicationId, data_dir, kind, training_version(spark, data_dir))
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


def embedder(folder: DataFolder) -> WordVectorEmbedder:
    return WordVectorEmbedder(inputCol="message_norm", outputCol="embedding").setVocabulary(folder.word_vectors())


def embed_posts(folder: DataFolder, posts: DataFrame) -> DataFrame:
    """Posts with ``message_norm`` and ``embedding`` appended."""
    return embedder(folder).transform(folder.normalize(posts))


def featurizer(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Text -> cleaned text -> mean word vector -> five SVD components (``svd01..svd05``).

    The basis is fitted on every training post with a message, once per data folder.
    """
    def build():
        folder = DataFolder(spark, data_dir)
        stages = [folder.normalizer(), embedder(folder),
                  TruncatedSVD(inputCol="embedding", outputCol="svd_features", k=5),
                  VectorToColumns(inputCol="svd_features", k=5, prefix="svd")]
        train = folder.train().where(F.col("message").isNotNull()).select("message")
        return Pipeline(stages=stages).fit(train)
    return _memo(spark, data_dir, "featurizer", build)


def word_vector_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean token vector per training post (``embedding``, 48 doubles)."""
    folder = DataFolder(spark, data_dir)
    return embed_posts(folder, folder.train().select("_unit_id", "message")).select("_unit_id", "embedding")


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts joined to their feature rows by the real post id (left join: no post is lost)."""
    posts = DataFolder(spark, data_dir).train().select("_unit_id", "message")
    # Spark takes an array for a few bytes and would broadcast all vectors.
    return posts.join(word_vector_embed(spark, data_dir).hint("merge"), "_unit_id", "left")


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """XᵀX of all training post vectors as ``(i, j, value)``."""
    return gram_entries(word_vector_embed(spark, data_dir), "embedding")


def svd_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted basis: one row per (component, dimension) with the component's singular value."""
    model = featurizer(spark, data_dir).stages[2]
    comps, values = model.components(), model.getOrDefault(model.singularValues)
    rows = [(c + 1, d, float(comps[c, d]), float(values[c])) for c in range(comps.shape[0]) for d in range(comps.shape[1])]
    schema = "component int, dim int, weight double, singular_value double"
    return spark.createDataFrame(rows, schema)


def svd_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out posts projected on the training basis (never refitted on them)."""
    test = DataFolder(spark, data_dir).test().select("_unit_id", "message")
    return featurizer(spark, data_dir).transform(test).select("_unit_id", *SVD_COLUMNS)


def svd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned labelled posts with their five SVD components, input columns kept."""
    from .cleaning import normalize_train_posts
    posts = normalize_train_posts(spark, data_dir)
    feats = featurizer(spark, data_dir)
    # The cleaned text is already there: run only the vector, SVD and spreading stages.
    return PipelineModel(feats.stages[1:]).transform(posts).drop("embedding")


def training_table_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows with five components and the encoded label; NULL labels and texts kept."""
    return _coded_features(spark, data_dir, labelled_splits(DataFolder(spark, data_dir)))


def _coded_features(spark: SparkSession, data_dir: str, posts: DataFrame) -> DataFrame:
    coded = LabelEncoder(inputCol="is_relevant", outputCol=LABEL).transform(posts.select("split", "_unit_id", "is_relevant", "message"))
    return featurizer(spark, data_dir).transform(coded).select("split", "_unit_id", *SVD_COLUMNS, LABEL)


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows that have a text and a known label, written once.

    They are small (five doubles and a label); so no pass of a learner cleans texts and looks up vectors again.
    """
    posts = labelled_splits(DataFolder(spark, data_dir)).where("split = 'train' and message is not null")
    rows = _coded_features(spark, data_dir, posts)
    return materialize(rows.where(F.col(LABEL).isin(0, 1) & F.col("svd01").isNotNull()), "training_rows_svd")


def _fit_classifier(spark: SparkSession, data_dir: str, kind: str, learner_factory):
    def build():
        train = stable_order(_training_rows(spark, data_dir), spread_to=FOREST_PARTITIONS if kind == "forest" else 1).persist()
        try:
            return masked_classifier(SVD_COLUMNS, learner_factory()).fit(train)
        finally:
            train.unpersist()
    return _memo(spark, data_dir, kind, build)


def relevance_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The whole fitted recipe-B model: text in, ``is_relevant_pred`` and ``probability_relevant`` out."""
    def build():
        classifier = _fit_classifier(spark, data_dir, "forest", forest)
        return PipelineModel([featurizer(spark, data_dir), classifier])
    return _memo(spark, data_dir, "relevance_model", build)


def _predict_test(spark: SparkSession, data_dir: str, classifier) -> DataFrame:
    test = DataFolder(spark, data_dir).test().select("_unit_id", "message")
    feats = featurizer(spark, data_dir).transform(test)
    return classifier.transform(feats).select("_unit_id", PREDICTION, PROBABILITY)


def forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, subsampling 0.75, seeded) fitted on train, predicting every hold-out post."""
    return _predict_test(spark, data_dir, _fit_classifier(spark, data_dir, "forest", forest))


def gbt_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, subsampling 0.75, depth 5, seeded) fitted on train, predicting hold-out posts."""
    return _predict_test(spark, data_dir, _fit_classifier(spark, data_dir, "gbt", boosted_trees))


def train_relevance_svd(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit recipe B on the training split, save the whole model, and report AUC per split."""
    model = relevance_model(spark, data_dir)
    save_version(model, model_dir or work_dir(spark, "relevance_model_svd"), spark)
    folder = DataFolder(spark, data_dir)
    posts = labelled_splits(folder).select("split", "_unit_id", "is_relevant", "message")
    coded = LabelEncoder(inputCol="is_relevant", outputCol=LABEL).transform(posts)
    usable = coded.where(F.col(LABEL).isin(0, 1) & F.col("message").isNotNull())
    scored = model.transform(usable).select("split", LABEL, PREDICTION, PROBABILITY).persist()
    try:
        rows = []
        for split in ("train", "test"):
            part = scored.where(F.col("split") == split)
            n_pos, n_neg, auc_p = exact_auc(part, LABEL, PROBABILITY)
            _, _, auc_y = exact_auc(part, LABEL, PREDICTION)
            rows.append((split, n_pos + n_neg, auc_p, auc_y))
    finally:
        scored.unpersist()
    schema = "split string, n_rows long, auc_probability double, auc_prediction double"
    return spark.createDataFrame(rows, schema)


def score_posts(model: PipelineModel, posts: DataFrame, keep=("_unit_id", "message")) -> DataFrame:
    """Score posts with a fitted recipe-B model; rows without text keep NULL scores."""
    return model.transform(posts).select(*keep, "message_norm", *SVD_COLUMNS, PREDICTION, PROBABILITY)


def score_live_svd(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every live post with the fitted recipe-B model and write the scores as Parquet."""
    live = DataFolder(spark, data_dir).live_aligned()
    scored = score_posts(relevance_model(spark, data_dir), live, keep=("_unit_id", "message"))
    path = output_dir or work_dir(spark, "scored_live_svd")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def save_load_relevance_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the fitted recipe-B model as the current one of a folder, load it in a new session and score hold-out posts with the copy."""
    path = model_dir or work_dir(spark, "relevance_model_copy")
    save_version(relevance_model(spark, data_dir), path, spark)
    other = spark.newSession()
    loaded = load_version(PipelineModel, path, other)
    test = DataFolder(other, data_dir).test().select("_unit_id", "message")
    return loaded.transform(test).select("_unit_id", PREDICTION, PROBABILITY)


def filter_relevant_posts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaned topic database: live posts the model judges relevant, written as a table."""
    live = DataFolder(spark, data_dir).live_aligned().select("_unit_id", "category", "topic", "message")
    scored = relevance_model(spark, data_dir).transform(live).select(*live.columns, PREDICTION, PROBABILITY)
    # A filter on predictions that aren't written yet would make Spark clean and score every post twice.
    kept = materialize(scored, "scored_posts").where(F.col(PREDICTION) == 1.0).drop(PREDICTION)
    path = output_dir or work_dir(spark, "relevant_posts")
    kept.write.parquet(path)
    return spark.read.parquet(path)


def post_day(date_text) -> F.Column:
    """The calendar day of a post: the first ten characters when they are a valid YYYY-MM-DD date."""
    head = F.substring(date_text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def relevant_mentions_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions per market and topic, all and predicted relevant (the trend-dashboard figures).

    A hot topic is handled by partial aggregation: each task pre-counts its
    rows per key, so the shuffle carries one row per key and task.
    """
    live = DataFolder(spark, data_dir).live_aligned().select("category", "topic", "date", "message")
    scored = relevance_model(spark, data_dir).transform(live)
    return (scored.groupBy("category", "topic", post_day(F.col("date")).alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col(PREDICTION) == 1.0, 1)).alias("relevant_posts")))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of a baseline score, the cleaned-text length, against the hold-out labels."""
    folder = DataFolder(spark, data_dir)
    test = folder.test().where(F.col("message").isNotNull()).select("is_relevant", "message")
    coded = LabelEncoder(inputCol="is_relevant", outputCol=LABEL).transform(folder.normalize(test))
    rows = coded.where(F.col(LABEL).isin(0, 1)).select(LABEL, F.char_length("message_norm").alias("score"))
    n_pos, n_neg, auc = exact_auc(rows, LABEL, "score")
    return spark.createDataFrame([(n_pos, n_neg, auc)], "n_pos long, n_neg long, auc double")


def fold_of(key, folds: int = 3):
    """A row's cross-validation fold, fixed by its id alone."""
    return F.pmod(F.xxhash64(key), F.lit(folds)).cast("int")


def grid_cross_validate(spark: SparkSession, data_dir: str, depths=(6, 10), folds: int = 3,
                        model_dir: str | None = None) -> DataFrame:
    """Pick the boosted trees' depth by three-fold cross-validated AUC; refit the winner on all rows and save it.

    Folds are fixed by a hash of the post id.  All (depth, fold) fits are
    independent Spark jobs and are submitted together from a thread pool, so
    the cluster works on all of them at once instead of one round at a time.
    """
    from concurrent.futures import ThreadPoolExecutor

    from ..operators.columns import NullSafeAssembler

    train = _training_rows(spark, data_dir).withColumn("fold", fold_of(F.col("_unit_id"), folds))
    train = NullSafeAssembler(inputCols=SVD_COLUMNS, outputCol="features").transform(
        stable_order(train)).persist()
    try:
        def fold_auc(depth: int, fold: int) -> float:
            model = boosted_trees(max_depth=depth).setFeaturesCol("features").setLabelCol(LABEL).fit(
                train.where(F.col("fold") != fold))
            held = model.transform(train.where(F.col("fold") == fold))
            held = held.withColumn("p1", F.get(vector_to_array(F.col("probability")), 1))
            return exact_auc(held, LABEL, "p1")[2]

        jobs = [(d, f) for d in depths for f in range(folds)]
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            aucs = list(pool.map(lambda job: fold_auc(*job), jobs))
        # A fold whose rows are all of one class has no AUC and doesn't count.
        known = [[a for (d, _), a in zip(jobs, aucs) if d == depth and a is not None] for depth in depths]
        metrics = [sum(a) / len(a) if a else float("nan") for a in known]
        best = max(range(len(depths)), key=lambda i: (metrics[i] if known[i] else -1.0, -depths[i]))
        final = boosted_trees(max_depth=depths[best]).setFeaturesCol("features").setLabelCol(LABEL).fit(train)
    finally:
        train.unpersist()
    path = model_dir or work_dir(spark, "cv_best_gbt")
    final.write().save(path)
    rows = [(int(d), float(m), i == best) for i, (d, m) in enumerate(zip(depths, metrics))]
    schema = T.StructType([T.StructField("max_depth", T.IntegerType()), T.StructField("mean_auc", T.DoubleType()),
                           T.StructField("chosen", T.BooleanType())])
    return spark.createDataFrame(rows, schema)
