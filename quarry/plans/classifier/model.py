"""Fit, persist and apply the multi-label message classifier.

Flow: the ETL job stores the messages table; training reads it back, holds
out the test ids, searches the settings grid by 2-fold cross-validated
exact-match accuracy on the training rows, refits the best setting on all
training rows, persists the model and stores per-label test metrics.

The search trains one forest per label, fold and setting.  Features are
fitted once per feature setting and fold and cached; forests of the four
forest settings share them, and run several at a time.
"""

from __future__ import annotations

import hashlib
import itertools

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ml import (
    MultiLabelForestModel,
    exact_match,
    fit_features,
    fit_forests,
    label_constants,
    label_metrics,
)
from quarry.plans.messages.etl import (
    load_messages_table,
    read_messages,
    store_messages,
)
from quarry.plans.messages.features import id_pairs, split_of
from quarry.session import work_path
from quarry.sources.tables import table_sink

# The settings grid: word n-grams up to 1 or 2, forest depth, number of
# trees, vocabulary cap (None keeps all terms) and IDF weighting.
GRID = {
    "ngram_max": [1, 2],
    "max_depth": [15, 30],
    "n_trees": [100, 250],
    "max_features": [None, 5000, 10000],
    "use_idf": [True, False],
}
FEATURE_KEYS = ["ngram_max", "max_features", "use_idf"]
FOREST_KEYS = ["max_depth", "n_trees"]
FOLDS = 2
# Salt of the cross-validation fold assignment.
FOLD_SEED = "message-folds-15"


def settings(grid: dict | None = None) -> list[dict]:
    g = grid or GRID
    keys = ["ngram_max", "max_depth", "n_trees", "max_features", "use_idf"]
    return [dict(zip(keys, vals)) for vals in itertools.product(*[g[k] for k in keys])]


def labelled_rows(table: DataFrame, labels: list[str]) -> DataFrame:
    """Rows with a message and every label; label values above 1 count as 1."""
    rows = table.filter(F.col("message").isNotNull()).dropna(subset=labels)
    return rows.select("id", "message",
                       *[F.least(F.col(f"`{lb}`"), F.lit(1)).cast("int").alias(lb)
                         for lb in labels])


def fold_of(id_col: str = "id") -> F.Column:
    digest = F.md5(F.concat(F.lit(FOLD_SEED + ":"), F.col(id_col).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(FOLDS))


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) by the reproducible id split."""
    tagged = rows.withColumn("__split", split_of("id"))
    return (tagged.filter(F.col("__split") == "train").drop("__split"),
            tagged.filter(F.col("__split") == "test").drop("__split"))


def grid_search(train: DataFrame, labels: list[str], grid: dict | None = None) -> DataFrame:
    """(setting columns, score, best) for every setting of the grid."""
    spark = train.sparkSession
    folded = train.withColumn("__fold", fold_of("id")).persist(StorageLevel.MEMORY_AND_DISK)
    all_settings = settings(grid)
    scores: dict[tuple, list[float]] = {}
    feature_settings = sorted({tuple(s[k] for k in FEATURE_KEYS) for s in all_settings},
                              key=str)
    for fs in feature_settings:
        fset = dict(zip(FEATURE_KEYS, fs))
        for k in range(FOLDS):
            fit_rows = folded.filter(F.col("__fold") != k)
            held = folded.filter(F.col("__fold") == k)
            model = fit_features(fit_rows, fset)
            x_fit = model.transform(fit_rows).select("features", *labels) \
                .persist(StorageLevel.MEMORY_AND_DISK)
            x_held = model.transform(held).select("features", *labels) \
                .persist(StorageLevel.MEMORY_AND_DISK)
            const = label_constants(x_fit, labels)
            for s in all_settings:
                if tuple(s[k2] for k2 in FEATURE_KEYS) != fs:
                    continue
                forests = fit_forests(x_fit, labels, s["n_trees"], s["max_depth"],
                                      constants=const)
                score = exact_match(forests.transform(x_held), labels)
                scores.setdefault(tuple(s.values()), []).append(score)
            x_fit.unpersist()
            x_held.unpersist()
    folded.unpersist()
    rows = []
    best_key = max(scores, key=lambda key: (sum(scores[key]) / len(scores[key]),
                                            -list(scores).index(key)))
    for s in all_settings:
        key = tuple(s.values())
        rows.append((s["ngram_max"], s["max_depth"], s["n_trees"], s["max_features"],
                     s["use_idf"], sum(scores[key]) / len(scores[key]), key == best_key))
    return spark.createDataFrame(rows, "ngram_max int, max_depth int, n_trees int, "
                                       "max_features int, use_idf boolean, score double, "
                                       "best boolean")


class MessageClassifier:
    """Fitted feature pipeline plus one forest per label."""

    def __init__(self, features: PipelineModel, forests: MultiLabelForestModel):
        self.features = features
        self.forests = forests

    @property
    def labels(self) -> list[str]:
        return self.forests.labels

    def transform(self, df: DataFrame) -> DataFrame:
        return self.forests.transform(self.features.transform(df))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, replacing an earlier one."""
        self.features.write().overwrite().save(f"{path}/features")
        self.forests.save(spark, f"{path}/forests")

    @staticmethod
    def load(spark: SparkSession, path: str) -> MessageClassifier:
        return MessageClassifier(PipelineModel.load(f"{path}/features"),
                                 MultiLabelForestModel.load(spark, f"{path}/forests"))


def fit_classifier(train: DataFrame, labels: list[str], setting: dict) -> MessageClassifier:
    features = fit_features(train, setting)
    x = features.transform(train).select("features", *labels) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    forests = fit_forests(x, labels, setting["n_trees"], setting["max_depth"])
    x.unpersist()
    return MessageClassifier(features, forests)


def model_home(spark: SparkSession, folder: str) -> str:
    """Where the classifier trained on ``folder`` is persisted."""
    key = hashlib.md5(folder.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, f"message-classifier-{key}")


def train(spark: SparkSession, folder: str, grid: dict | None = None) -> dict[str, str]:
    """Run ETL, search, refit, persist and evaluate; returns the stored paths."""
    home = model_home(spark, folder)
    table_path = store_messages(spark, folder, f"{home}/messages")
    table, labels = load_messages_table(spark, table_path)
    rows = labelled_rows(table, labels)
    train_rows, test_rows = split_rows(rows)
    train_rows = train_rows.persist(StorageLevel.MEMORY_AND_DISK)
    grid_scores = grid_search(train_rows, labels, grid)
    table_sink(grid_scores, f"{home}/grid")
    best = grid_scores.filter("best").first().asDict()
    setting = {k: best[k] for k in ["ngram_max", "max_depth", "n_trees", "max_features",
                                    "use_idf"]}
    model = fit_classifier(train_rows, labels, setting)
    model.save(spark, f"{home}/model")
    metrics = label_metrics(MessageClassifier.load(spark, f"{home}/model").transform(test_rows),
                            labels)
    table_sink(metrics, f"{home}/metrics")
    train_rows.unpersist()
    return {"home": home, "model": f"{home}/model", "grid": f"{home}/grid",
            "metrics": f"{home}/metrics", "messages": table_path}


def _trained(spark: SparkSession, folder: str, grid: dict | None = None) -> str:
    home = model_home(spark, folder)
    try:
        spark.read.parquet(f"{home}/metrics")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return train(spark, folder, grid)["home"]
    return home


def train_message_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label test accuracy, precision, recall and F1 of the tuned classifier."""
    home = train(spark, folder)["home"]
    return spark.read.parquet(f"{home}/metrics")


def classifier_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated exact-match score of every setting of the grid."""
    return spark.read.parquet(f"{_trained(spark, folder)}/grid")


def majority_baseline_frame(rows: DataFrame, labels: list[str]) -> DataFrame:
    """(label, majority, train_rows, test_rows, accuracy) of the majority-class predictor.

    The majority is the more frequent value among the training rows (0 on a
    tie); accuracy is the share of test rows holding it.  One grouped
    aggregation over (label, value) cells.
    """
    tagged = rows.withColumn("__split", split_of("id"))
    cells = F.array(*[F.struct(F.lit(lb).alias("label"), F.col(f"`{lb}`").alias("v"))
                      for lb in labels])
    long = tagged.select("__split", F.inline(cells))
    train, test = F.col("__split") == "train", F.col("__split") == "test"
    per = long.groupBy("label").agg(
        F.count_if(train).alias("train_rows"),
        F.count_if(train & (F.col("v") == 1)).alias("train_ones"),
        F.count_if(test).alias("test_rows"),
        F.count_if(test & (F.col("v") == 1)).alias("test_ones"))
    majority = F.when(2 * F.col("train_ones") > F.col("train_rows"), 1).otherwise(0)
    hits = F.when(majority == 1, F.col("test_ones")).otherwise(
        F.col("test_rows") - F.col("test_ones"))
    return per.select("label", majority.alias("majority"), "train_rows", "test_rows",
                      F.try_divide(hits.cast("double"), F.col("test_rows")).alias("accuracy"))


def label_majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, the test accuracy of always predicting the training majority class."""
    # Stored first: Spark would otherwise unpack the labels anew for each label it tests for null.
    table, labels = load_messages_table(spark, store_messages(spark, folder))
    return majority_baseline_frame(labelled_rows(table, labels), labels)


def predict_frame(model: MessageClassifier, messages: DataFrame) -> DataFrame:
    """(id, message, label, prediction) for every distinct (id, message) pair."""
    pred = model.transform(id_pairs(messages))
    cells = F.array(*[F.struct(F.lit(lb).alias("label"),
                               F.col(f"`pred_{lb}`").alias("prediction"))
                      for lb in model.labels])
    return pred.select("id", "message", F.inline(cells))


def predict_message_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every message with the persisted classifier."""
    model = MessageClassifier.load(spark, f"{_trained(spark, folder)}/model")
    return predict_frame(model, read_messages(spark, folder))


def classifier_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted classifier, load it in a new session, compare test predictions."""
    home = _trained(spark, folder)
    model = MessageClassifier.load(spark, f"{home}/model")
    copy_path = f"{home}/roundtrip"
    model.save(spark, copy_path)
    other = spark.newSession()
    reloaded = MessageClassifier.load(other, copy_path)
    table, labels = load_messages_table(spark, f"{home}/messages")
    _, test_rows = split_rows(labelled_rows(table, labels))
    test_rows = test_rows.withColumn("__row", F.monotonically_increasing_id()).cache()
    a = predict_long(model, test_rows)
    b = predict_long(reloaded, test_rows).withColumnRenamed("prediction", "again")
    both = a.join(b, ["__row", "label"])
    return both.agg(F.count(F.lit(1)).alias("rows_compared"),
                    F.count_if(F.col("prediction") != F.col("again")).alias("differing"))


def predict_long(model: MessageClassifier, rows: DataFrame) -> DataFrame:
    pred = model.transform(rows.select("__row", "message"))
    cells = F.array(*[F.struct(F.lit(lb).alias("label"),
                               F.col(f"`pred_{lb}`").alias("prediction"))
                      for lb in model.labels])
    return pred.select("__row", F.inline(cells))

