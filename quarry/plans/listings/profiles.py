"""Profiles of the raw listing and calendar tables, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profile import (
    constant_flags,
    missing_profile,
    missing_report,
    per_column_agg,
    schema_profile,
    sparse_columns,
)
from quarry.plans.listings.days import listing_text_as_null, read_calendar, read_listings
from quarry.session import checkpoint_root


def listings_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Percent missing (null or ``N/A``) of every listings column."""
    return missing_profile(read_listings(spark, folder), nan=False)


def calendar_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Percent missing of every calendar column."""
    return missing_profile(read_calendar(spark, folder), nan=False)


def listings_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listings columns with missing values, worst first."""
    return missing_report(listings_missing_profile(spark, folder))


def sparse_listing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Listings columns more than half missing."""
    return sparse_columns(listings_missing_profile(spark, folder), 50.0).select(
        "column_name", "missing_pct")


def listings_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-null count of every listings column."""
    return schema_profile(read_listings(spark, folder))


def constant_day_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the calendar-to-listings join that hold one single value.

    A left join only repeats rows and adds nulls, so the join itself is
    never built: a calendar column has the values it has in the calendar
    (every calendar row occurs in the join), and a listing column has the
    values of the listings that some calendar row matches, plus null when
    some calendar row matches no listing.  The listing side is therefore a
    listings-sized aggregation over the matched listings; the calendar side
    is one aggregation over its own columns.
    """
    calendar = read_calendar(spark, folder)
    listings = listing_text_as_null(read_listings(spark, folder))
    if calendar.limit(1).count() == 0:
        return spark.createDataFrame([], "source_table string, column_name string")
    ids = calendar.select(F.col("listing_id").alias("id")).distinct()
    checkpoint_root(spark)
    # Listing-sized; stored once in the checkpoint folder so that every
    # column chunk below reads it instead of recomputing the calendar ids.
    matched = listings.join(ids, "id", "left_semi").checkpoint()
    unmatched = calendar.join(listings.select(F.col("id").alias("listing_id")), "listing_id",
                              "left_anti").limit(1).count() > 0
    calendar_flags = constant_flags(calendar).select(
        F.lit("calendar").alias("source_table"), "column_name")
    stats = per_column_agg(matched, listings.columns, {
        "rows": lambda q, t: "count(1)",
        "present": lambda q, t: f"count({q})",
        "same": lambda q, t: f"min({q}) = max({q})",
    })
    present, rows = F.col("present"), F.col("rows")
    if unmatched:
        constant = present == 0
    else:
        constant = (rows > 0) & ((present == 0) | ((present == rows)
                                                   & F.coalesce(F.col("same"), F.lit(False))))
    names = spark.createDataFrame([(i + 1, c) for i, c in enumerate(listings.columns)],
                                  "position int, column_name string")
    listing_flags = (names.join(stats.filter(constant), "position")
                     .select(F.lit("listings").alias("source_table"), "column_name"))
    return calendar_flags.unionByName(listing_flags)
