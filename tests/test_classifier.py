"""The message classifier on the smallest tables with a reduced grid."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans.classifier import model as classifier
from quarry.plans.messages.features import message_split

SMALL_GRID = {"ngram_max": [1, 2], "max_depth": [4], "n_trees": [3], "max_features": [50],
              "use_idf": [True]}


def test_train_persist_predict(spark, sf0001):
    paths = classifier.train(spark, sf0001, SMALL_GRID)
    grid = spark.read.parquet(paths["grid"]).collect()
    assert len(grid) == 2 and sum(r["best"] for r in grid) == 1
    assert all(0.0 <= r["score"] <= 1.0 for r in grid)
    metrics = spark.read.parquet(paths["metrics"]).collect()
    assert len(metrics) == 36
    for m in metrics:
        for k in ("accuracy", "precision", "recall", "f1"):
            assert 0.0 <= m[k] <= 1.0
    pred = classifier.predict_message_labels(spark, sf0001)
    assert pred.filter(~F.col("prediction").isin(0, 1)).count() == 0
    per_text = pred.groupBy("message", "label").agg(F.countDistinct("prediction").alias("k"))
    assert per_text.filter("k > 1").count() == 0
    rt = classifier.classifier_model_roundtrip(spark, sf0001).first()
    assert rt["rows_compared"] > 0 and rt["differing"] == 0


def test_split_share_and_stability(spark, sf001):
    first = message_split(spark, sf001)
    share = first.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert 0.18 <= share <= 0.32
    again = message_split(spark, sf001)
    assert first.exceptAll(again).count() == 0
