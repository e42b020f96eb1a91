"""A price for each listing, learned from other listings.

The logarithm of price is fitted to a listing's attributes by ridge
regression.  Listings are dealt into folds by id, and each fold is priced by a
model fitted on the other folds, so no listing has a say in its own price.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import parse_money
from quarry.plans.listings.days import read_listings
from quarry.sources.tables import stored

KINDS = ["neighbourhood_cleansed", "property_type", "room_type", "bed_type",
         "cancellation_policy", "host_is_superhost"]
AMOUNTS = ["accommodates", "bathrooms", "bedrooms", "beds", "guests_included", "minimum_nights",
           "number_of_reviews", "review_scores_rating"]
FOLDS = 2
RIDGE = 1e-3


def _features(listings: DataFrame) -> tuple[DataFrame, list]:
    """Prepared columns and the stages that turn them into one vector.

    A missing kind is a kind of its own; a missing amount counts as none and
    sets a flag beside it.
    """
    known = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    prepared = listings.select(
        "id", "price", *[F.coalesce(c, F.lit("?")).alias(c) for c in KINDS],
        *[F.log1p(F.greatest(F.coalesce(known(c), F.lit(0.0)), F.lit(0.0))).alias(c)
          for c in AMOUNTS],
        *[known(c).isNull().cast("double").alias(f"no_{c}") for c in AMOUNTS])
    numbers, flags = [f"{c}_n" for c in KINDS], [f"{c}_v" for c in KINDS]
    return prepared, [
        StringIndexer(inputCols=KINDS, outputCols=numbers, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=[*flags, *AMOUNTS, *[f"no_{c}" for c in AMOUNTS]],
                        outputCol="features")]


def suggest_prices(listings: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(id, price, suggested_price, gap_pct) for listings with a numeric price above 0.

    ``gap_pct`` is how far the price lies above the suggestion.  Where a fold
    holds all listings there is nothing to learn from, and both are null.
    """
    prepared, stages = _features(listings.where("price > 0"))
    prepared = prepared.withColumns({
        "fold": F.pmod(F.xxhash64("id"), F.lit(folds)), "label": F.ln("price")})
    sizes = {r["fold"]: r["count"] for r in prepared.groupBy("fold").count().collect()}
    if not sizes:
        return prepared.select("id", "price", F.lit(None).cast("double").alias("suggested_price"),
                               F.lit(None).cast("double").alias("gap_pct"))
    vectors = stored(Pipeline(stages=stages).fit(prepared).transform(prepared)
                     .select("id", "price", "fold", "label", "features"), "listing-features")
    parts = []
    for fold in sorted(sizes):
        own = vectors.where(F.col("fold") == fold)
        if len(sizes) == 1:
            parts.append(own.select("id", "price", F.lit(None).cast("double").alias("fitted")))
            continue
        model = LinearRegression(regParam=RIDGE, solver="auto").fit(
            vectors.where(F.col("fold") != fold))
        parts.append(model.transform(own).select("id", "price", F.col("prediction").alias("fitted")))
    suggested = F.exp("fitted")
    return reduce(DataFrame.union, parts).select(
        "id", "price", suggested.alias("suggested_price"),
        (100 * (F.col("price") / suggested - 1)).alias("gap_pct"))


def listing_price_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: its nightly price, what like listings ask, and the gap in percent."""
    return suggest_prices(read_listings(spark, folder).withColumn("price", parse_money("price")))
