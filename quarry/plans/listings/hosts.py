"""Regular hosts against superhosts: prices, occupancy and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import percent_of
from quarry.operators.aggregate import describe, group_agg, share_of_total
from quarry.operators.stats import gaussian_kde, ttest_ind
from quarry.plans.listings.days import (
    days_from_tables,
    mean_monthly_price,
    priced_from_tables,
    priced_months_from_tables,
)

# The two host types compared, as the days table spells them.
HOST_TYPES = ["superhost", "regular"]
# Property types compared across host types.
COMMON_PROPERTY_TYPES = ["House", "Apartment"]


def host_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct priced listings per host type and their rounded percentage."""
    per = group_agg(priced_months_from_tables(spark, folder), ["host_is_superhost"],
                    {"listings": F.count_distinct("id")})
    return share_of_total(per, "listings", "listing_pct", places=2)


def monthly_price_by_host_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean asking price per calendar month and host type."""
    return group_agg(priced_months_from_tables(spark, folder),
                     ["year", "month", "host_is_superhost"], {"mean_price": mean_monthly_price()})


def price_range_by_host_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, lowest and highest asking price per host type."""
    return group_agg(priced_months_from_tables(spark, folder), ["host_is_superhost"], {
        "mean_price": mean_monthly_price(),
        "min_price": F.min("min_price"),
        "max_price": F.max("max_price"),
    })


def price_by_property_and_host(spark: SparkSession, folder: str) -> DataFrame:
    """Mean asking price of houses and apartments per month, year, type and host type."""
    rows = priced_months_from_tables(spark, folder).filter(
        F.col("property_type").isin(COMMON_PROPERTY_TYPES))
    return group_agg(rows, ["month", "year", "property_type", "host_is_superhost"],
                     {"mean_price": mean_monthly_price()})


def monthly_occupancy_frame(days: DataFrame) -> DataFrame:
    """Booked and free listing-days per month for each host type, and percent booked."""
    counted = days.filter(F.col("host_is_superhost").isin(HOST_TYPES)
                          & F.col("available").isin("booked", "free"))

    def n(host: str, status: str):
        return F.count_if((F.col("host_is_superhost") == host) & (F.col("available") == status))

    out = group_agg(counted, ["year", "month"], {
        "regular_booked": n("regular", "booked"),
        "regular_free": n("regular", "free"),
        "superhost_booked": n("superhost", "booked"),
        "superhost_free": n("superhost", "free"),
    })
    return out.withColumns({
        "regular_pct_booked": percent_of(F.col("regular_booked"),
                                         F.col("regular_booked") + F.col("regular_free")),
        "superhost_pct_booked": percent_of(F.col("superhost_booked"),
                                           F.col("superhost_booked") + F.col("superhost_free")),
    })


def monthly_occupancy_by_host_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: booked and free days of each host type and the percentage booked."""
    return monthly_occupancy_frame(days_from_tables(spark, folder))


def host_price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of asking price per host type on a 200-point grid."""
    return gaussian_kde(priced_from_tables(spark, folder), "price", "host_is_superhost",
                        HOST_TYPES, 200)


def host_price_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, range and quartiles of asking price per host type."""
    rows = priced_from_tables(spark, folder).filter(F.col("host_is_superhost").isin(HOST_TYPES))
    return describe(rows, "price", ["host_is_superhost"])


def host_price_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled-variance t-test of asking price, superhosts against regular hosts."""
    return ttest_ind(priced_from_tables(spark, folder), "price", "host_is_superhost",
                     "superhost", "regular")
