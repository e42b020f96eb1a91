"""Occupancy and price movement over the raw calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import parse_money, percent_of
from quarry.operators.aggregate import group_agg
from quarry.operators.sequences import (
    booked_dates,
    coverage,
    date_runs,
    single_valued_days,
    value_changes,
)
from quarry.plans.listings.days import days_from_tables, priced_from_tables, read_calendar

# Quantiles estimated per neighbourhood, and the sketch accuracy: the rank
# error of percentile_approx is at most 1 / accuracy of the group's rows.
PRICE_QUANTILES = [0.25, 0.5, 0.75, 0.9]
QUANTILE_ACCURACY = 10000
# Two to this power are the buckets of a distinct-count sketch: a standard error of 0.6%.
SKETCH_BITS = 14


def daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: booked and free rows, percent booked and listings with a row."""
    cal = read_calendar(spark, folder)
    out = cal.groupBy("date").agg(
        F.count_if(F.col("available") == "f").alias("booked_rows"),
        F.count_if(F.col("available") == "t").alias("free_rows"),
        F.count_distinct("listing_id").alias("listings"))
    return out.select("date", "booked_rows", "free_rows",
                      percent_of(F.col("booked_rows"), F.col("booked_rows") + F.col("free_rows"))
                      .alias("pct_booked"), "listings")


def approx_distinct_listings_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listings per day, within 5% of the exact count.

    One pass with a sketch per day, merged after the map side: no listing id
    is shuffled.  The sketch keeps small sets as they are, so sparse days are
    counted closely too.
    """
    sketch = F.hll_sketch_agg("listing_id", F.lit(SKETCH_BITS))
    return read_calendar(spark, folder).groupBy("date").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_listings"))


def approx_price_quantiles_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles and 90th percentile per neighbourhood.

    ``percentile_approx`` keeps a mergeable sketch per group, so the map
    side combines each neighbourhood before the shuffle; every estimate is
    one of the group's prices, within 1 / 10,000 of its rows in rank.
    """
    rows = priced_from_tables(spark, folder).filter(F.col("neighbourhood_cleansed").isNotNull())
    out = rows.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price", PRICE_QUANTILES, QUANTILE_ACCURACY).alias("q"))
    return out.select("neighbourhood_cleansed", "rows",
                      *[F.col("q")[i].alias(f"p{int(q * 100)}")
                        for i, q in enumerate(PRICE_QUANTILES)])


def booking_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of consecutive booked days per listing."""
    return date_runs(booked_dates(read_calendar(spark, folder)))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a listing's unambiguous asking price differs from its previous one."""
    cal = read_calendar(spark, folder).filter(F.col("price").isNotNull())
    priced = cal.select("listing_id", "date", parse_money("price").alias("price"))
    series = single_valued_days(priced, "price")
    return value_changes(series, "price")


def calendar_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: days of the one-year span without any calendar row."""
    return coverage(read_calendar(spark, folder), 365)


def neighbourhood_monthly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Booked percent and mean asking price per neighbourhood and month."""
    days = days_from_tables(spark, folder)
    out = group_agg(days, ["neighbourhood_cleansed", "year", "month"], {
        "booked_rows": F.count_if(F.col("available") == "booked"),
        "free_rows": F.count_if(F.col("available") == "free"),
        "mean_price": F.avg("price"),
    })
    return out.select("neighbourhood_cleansed", "year", "month", "booked_rows", "free_rows",
                      percent_of(F.col("booked_rows"), F.col("booked_rows") + F.col("free_rows"))
                      .alias("pct_booked"), "mean_price")
