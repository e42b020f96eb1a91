"""What drives the asking price: aggregates, correlations and regressions.

Every analysis reads the priced days (one row per calendar day with a
price for a known listing; repeated calendar rows count each time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregate import group_agg, share_of_total, sort_by
from quarry.operators.projection import indicator, level_counts
from quarry.operators.stats import (
    correlation_pairs,
    ols_coefficients,
    ols_diagnostics,
    ols_summary,
)
from quarry.plans.listings.days import (
    mean_monthly_price,
    priced_from_tables,
    priced_months_from_tables,
)

# Numeric variables screened for correlation, in matrix order.
CORRELATION_VARIABLES = [
    "listing_id", "id", "price", "host_response_rate", "accommodates", "bedrooms",
    "weekly_price", "cleaning_fee", "extra_people", "minimum_nights",
    "review_scores_rating", "year", "month",
]

# Categorical day columns that one-hot encoding turns into indicators.
DUMMY_COLUMNS = [
    "available", "host_response_time", "host_is_superhost", "host_has_profile_pic",
    "host_identity_verified", "property_type", "room_type", "bed_type", "instant_bookable",
    "cancellation_policy", "require_guest_profile_picture", "require_guest_phone_verification",
]

# Predictors of the two price models.
REGRESSION_PREDICTORS = ["accommodates", "bedrooms"]
# Indicator predictors of the model through the origin: (name, column, level).
DUMMY_PREDICTORS = [
    ("cancellation_policy_strict", "cancellation_policy", "strict"),
    ("property_type_Apartment", "property_type", "Apartment"),
    ("property_type_Condominium", "property_type", "Condominium"),
    ("property_type_House", "property_type", "House"),
    ("property_type_Townhouse", "property_type", "Townhouse"),
]


def daily_price_by(priced: DataFrame, keys: list[str]) -> DataFrame:
    return group_agg(priced, keys, {"mean_price": F.avg("price")})


def monthly_price_by(months: DataFrame, keys: list[str]) -> DataFrame:
    return group_agg(months, keys, {"mean_price": mean_monthly_price()})


def distinct_listings_by(priced: DataFrame, keys: list[str]) -> DataFrame:
    return group_agg(priced, keys, {"listings": F.count_distinct("listing_id")})


def price_by_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean asking price per calendar month and property type."""
    return monthly_price_by(priced_months_from_tables(spark, folder),
                            ["year", "month", "property_type"])


def price_by_property_type_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Mean asking price per day and property type."""
    return daily_price_by(priced_from_tables(spark, folder), ["date", "property_type"])


def daily_listings_by_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listings offering a priced day, per day and property type."""
    return distinct_listings_by(priced_from_tables(spark, folder), ["date", "property_type"])


def property_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct priced listings per property type and their percentage, largest first."""
    per = distinct_listings_by(priced_months_from_tables(spark, folder), ["property_type"])
    return sort_by(share_of_total(per, "listings", "listing_pct"),
                   ["listings", "property_type"], [False, True])


def price_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean asking price per calendar month and room type."""
    return monthly_price_by(priced_months_from_tables(spark, folder),
                            ["year", "month", "room_type"])


def price_by_room_type_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Mean asking price per day and room type."""
    return daily_price_by(priced_from_tables(spark, folder), ["date", "room_type"])


def listings_by_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct priced listings per review score."""
    return distinct_listings_by(priced_months_from_tables(spark, folder),
                                ["review_scores_rating"])


def capacity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct priced listings and mean asking price per guest count."""
    return group_agg(priced_months_from_tables(spark, folder), ["accommodates"], {
        "listings": F.count_distinct("listing_id"),
        "mean_price": mean_monthly_price(),
    })


def listings_by_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct priced listings per cancellation policy."""
    return distinct_listings_by(priced_months_from_tables(spark, folder), ["cancellation_policy"])


def monthly_price_by_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean asking price per calendar month and cancellation policy."""
    return monthly_price_by(priced_months_from_tables(spark, folder),
                            ["year", "month", "cancellation_policy"])


def monthly_listings_by_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct priced listings per calendar month and cancellation policy."""
    return distinct_listings_by(priced_months_from_tables(spark, folder),
                                ["year", "month", "cancellation_policy"])


def price_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every pair of numeric day variables (below the diagonal)."""
    months = priced_months_from_tables(spark, folder).select(
        "days", "price_spread", *CORRELATION_VARIABLES).persist()
    try:
        return correlation_pairs(months, CORRELATION_VARIABLES, weight="days",
                                 spreads={"price": "price_spread"})
    finally:
        months.unpersist()


def price_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose signed correlation is above 0.6."""
    return price_correlation_matrix(spark, folder).filter(F.col("r") > 0.6)


def regression_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of the price model: complete rows of price and predictors."""
    cols = ["price", *REGRESSION_PREDICTORS]
    return priced_from_tables(spark, folder).select(cols).dropna(how="any", subset=cols)


def price_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of price on guests and bedrooms, with an intercept."""
    return ols_coefficients(regression_rows(spark, folder), "price", REGRESSION_PREDICTORS)


def price_regression_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Standard errors, t and p values, intervals and fit statistics of the price model."""
    return ols_summary(regression_rows(spark, folder), "price", REGRESSION_PREDICTORS)


def price_regression_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera and condition number of the price model."""
    return ols_diagnostics(regression_rows(spark, folder), "price", REGRESSION_PREDICTORS)


def price_regression_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """Price on guests and five policy and property indicators, through the origin."""
    rows = priced_from_tables(spark, folder).dropna(how="any", subset=["price", "accommodates"])
    design = rows.select("price", "accommodates", *[
        indicator(col, level).alias(name) for name, col, level in DUMMY_PREDICTORS])
    predictors = ["accommodates", *[name for name, _, _ in DUMMY_PREDICTORS]]
    return ols_coefficients(design, "price", predictors, intercept=False)


def dummy_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator columns that one-hot encoding would create, with the rows each marks."""
    return level_counts(priced_from_tables(spark, folder), DUMMY_COLUMNS)
