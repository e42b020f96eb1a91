"""Multi-label text classification on MLlib.

Features: words (optionally with word pairs) counted over a vocabulary
ranked by total count, weighted by smoothed IDF, normalised to unit
length, plus the unscaled token count.  Model: one random forest per
label.  Every fitted stage is a JVM transformer, so the feature pipeline
persists with MLlib's own writer; the forests persist one folder each.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    ElementwiseProduct,
    NGram,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import LENGTH_TOKEN_PATTERN, TERM_PATTERN

# Seed of every random forest.
FOREST_SEED = 15
# Parallel forest fits: each is a sequence of small Spark jobs, so several
# run side by side to keep the executors busy.  Each fit holds a binned copy
# of its training rows, which bounds how many run at once.
FIT_PARALLELISM = 8


class RankedVocabulary(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Count vectorizer whose vocabulary is ranked by total count, then term.

    ``maxTerms`` keeps the most frequent terms (0 keeps all).  Ranking is a
    distributed aggregation with a top-k; the fitted stage is MLlib's
    ``CountVectorizerModel``.
    """

    maxTerms = Param(Params._dummy(), "maxTerms", "vocabulary size, 0 for all terms",
                     typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None,
                 maxTerms: int = 0):
        super().__init__()
        self._setDefault(maxTerms=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        col = self.getInputCol()
        terms = dataset.select(F.explode(col).alias("term")).groupBy("term").agg(
            F.count(F.lit(1)).alias("n"))
        ordered = terms.orderBy(F.desc("n"), F.asc("term"))
        k = self.getOrDefault(self.maxTerms)
        rows = (ordered.limit(k) if k > 0 else ordered).select("term").collect()
        vocab = [r[0] for r in rows] or [""]
        return CountVectorizerModel.from_vocabulary(vocab, inputCol=col,
                                                    outputCol=self.getOutputCol())


class SmoothIdf(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable,
                DefaultParamsWritable):
    """Weights counts by ln((1 + n) / (1 + df)) + 1.

    MLlib's IDF gives the logarithm; the fitted stage multiplies by it plus
    one, as an ``ElementwiseProduct``.
    """

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ElementwiseProduct:
        idf = IDF(inputCol=self.getInputCol(), outputCol="__idf").fit(dataset).idf
        scale = Vectors.dense([v + 1.0 for v in idf.toArray()])
        return ElementwiseProduct(scalingVec=scale, inputCol=self.getInputCol(),
                                  outputCol=self.getOutputCol())


def feature_pipeline(text: str = "message", ngram_max: int = 1, max_features: int | None = None,
                     use_idf: bool = True, features: str = "features") -> Pipeline:
    """The unfitted feature pipeline of one setting."""
    stages = [RegexTokenizer(inputCol=text, outputCol="__words", pattern=TERM_PATTERN,
                             gaps=False, toLowercase=True, minTokenLength=1)]
    terms = "__words"
    if ngram_max >= 2:
        stages.append(NGram(n=2, inputCol="__words", outputCol="__pairs"))
        stages.append(SQLTransformer(
            statement="SELECT *, concat(__words, __pairs) AS __terms FROM __THIS__"))
        terms = "__terms"
    stages.append(RankedVocabulary(inputCol=terms, outputCol="__tf",
                                   maxTerms=max_features or 0))
    weighted = "__tf"
    if use_idf:
        stages.append(SmoothIdf(inputCol="__tf", outputCol="__tfidf"))
        weighted = "__tfidf"
    stages.append(Normalizer(inputCol=weighted, outputCol="__unit", p=2.0))
    pattern = LENGTH_TOKEN_PATTERN.replace("\\", "\\\\")
    stages.append(SQLTransformer(statement=(
        f"SELECT *, CAST(regexp_count({text}, '{pattern}') AS DOUBLE) AS __n_tokens "
        "FROM __THIS__")))
    stages.append(VectorAssembler(inputCols=["__unit", "__n_tokens"], outputCol=features))
    return Pipeline(stages=stages)


class MultiLabelForestModel:
    """One fitted random forest per label (or the constant of a constant label)."""

    def __init__(self, labels: Sequence[str], forests: dict[str, RandomForestClassificationModel],
                 constants: dict[str, int], features: str = "features"):
        self.labels = list(labels)
        self.forests = forests
        self.constants = constants
        self.features = features

    def transform(self, df: DataFrame, prefix: str = "pred_") -> DataFrame:
        """Add ``<prefix><label>`` (0 or 1) for every label."""
        out = df
        for i, lb in enumerate(self.labels):
            name = prefix + lb
            if lb in self.constants:
                out = out.withColumn(name, F.lit(int(self.constants[lb])))
                continue
            m = self.forests[lb].copy()
            m.setFeaturesCol(self.features).setPredictionCol(f"__p{i}") \
                .setRawPredictionCol(f"__r{i}").setProbabilityCol(f"__q{i}")
            out = m.transform(out).withColumn(name, F.col(f"__p{i}").cast("int")) \
                .drop(f"__p{i}", f"__r{i}", f"__q{i}")
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"labels": self.labels, "constants": self.constants, "features": self.features}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").json(f"{path}/meta")
        for i, lb in enumerate(self.labels):
            if lb in self.forests:
                self.forests[lb].write().overwrite().save(f"{path}/forest_{i}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> MultiLabelForestModel:
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        constants = {k: int(v) for k, v in meta["constants"].items()}
        forests = {lb: RandomForestClassificationModel.load(f"{path}/forest_{i}")
                   for i, lb in enumerate(meta["labels"]) if lb not in constants}
        return MultiLabelForestModel(meta["labels"], forests, constants, meta["features"])


def label_constants(df: DataFrame, labels: Sequence[str]) -> dict[str, int]:
    """Labels holding one single value in ``df``, with that value (one aggregation)."""
    row = df.agg(*[F.min(F.col(f"`{lb}`")).alias(f"lo{i}") for i, lb in enumerate(labels)],
                 *[F.max(F.col(f"`{lb}`")).alias(f"hi{i}") for i, lb in enumerate(labels)]
                 ).first()
    return {lb: int(row[f"lo{i}"]) for i, lb in enumerate(labels)
            if row[f"lo{i}"] is not None and row[f"lo{i}"] == row[f"hi{i}"]}


def fit_forests(train: DataFrame, labels: Sequence[str], n_trees: int, max_depth: int,
                features: str = "features", parallelism: int = FIT_PARALLELISM,
                constants: dict[str, int] | None = None) -> MultiLabelForestModel:
    """Fit one random forest per label, several at a time.

    A label with a single value in ``train`` needs no forest: it predicts
    that value.
    """
    const = label_constants(train, labels) if constants is None else constants
    todo = [lb for lb in labels if lb not in const]

    def fit(lb: str) -> RandomForestClassificationModel:
        return RandomForestClassifier(
            featuresCol=features, labelCol=lb, numTrees=n_trees, maxDepth=max_depth,
            seed=FOREST_SEED, maxMemoryInMB=1024).fit(train)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(todo) or 1))) as pool:
        fitted = dict(zip(todo, pool.map(fit, todo)))
    return MultiLabelForestModel(labels, fitted, const, features)


def label_metrics(pred: DataFrame, labels: Sequence[str], prefix: str = "pred_") -> DataFrame:
    """(label, accuracy, precision, recall, f1) with positive class 1; 0 on a zero denominator."""
    cells = F.array(*[F.struct(F.lit(lb).alias("label"), F.col(f"`{lb}`").alias("t"),
                               F.col(f"`{prefix}{lb}`").alias("p")) for lb in labels])
    long = pred.select(F.inline(cells))
    c = long.groupBy("label").agg(
        F.count_if((F.col("t") == 1) & (F.col("p") == 1)).alias("tp"),
        F.count_if((F.col("t") != 1) & (F.col("p") == 1)).alias("fp"),
        F.count_if((F.col("t") == 1) & (F.col("p") != 1)).alias("fn"),
        F.count(F.lit(1)).alias("n"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, n = F.col("tp"), F.col("fp"), F.col("fn"), F.col("n")
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    out = c.select("label", ratio(n - fp - fn, n).alias("accuracy"),
                   precision.alias("precision"), recall.alias("recall"),
                   ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))
    order = F.create_map(*[x for i, lb in enumerate(labels) for x in (F.lit(lb), F.lit(i))])
    return out.orderBy(order[F.col("label")])


def exact_match(pred: DataFrame, labels: Iterable[str], prefix: str = "pred_") -> float:
    """Share of rows whose predicted labels are all right."""
    cond = None
    for lb in labels:
        ok = F.col(f"`{lb}`") == F.col(f"`{prefix}{lb}`")
        cond = ok if cond is None else cond & ok
    row = pred.agg(F.avg(F.coalesce(cond, F.lit(False)).cast("double")).alias("s")).first()
    return float(row["s"] or 0.0)


def fit_features(train: DataFrame, setting: dict) -> PipelineModel:
    return feature_pipeline(ngram_max=setting["ngram_max"], max_features=setting["max_features"],
                            use_idf=setting["use_idf"]).fit(train)
