"""Which listings are booked most, and what they have in common.

Every analysis reads the popularity table (one row per raw listing with
its booked ratio) and aggregates it by one listing attribute.  Means skip
null ratios, so listings without calendar days take part only in counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import na_to_null, parse_money, percent_of
from quarry.operators.aggregate import (
    distinct_count_with_null,
    group_agg,
    group_mean,
    sort_by,
    top_k,
)
from quarry.operators.levels import level_odds
from quarry.plans.listings.days import popularity_from_tables, read_listings

# Traits weighed against each other by ``booking_drivers``.
DRIVER_TRAITS = ["neighbourhood_cleansed", "property_type", "room_type", "cancellation_policy",
                 "accommodates", "minimum_nights", "host_is_superhost"]


def mean_ratio_by(popularity: DataFrame, key: str) -> DataFrame:
    """Mean non-null booked ratio per non-null ``key``."""
    return group_mean(popularity, [key], "booked_ratio", "mean_booked_ratio")


def popularity_by_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean booked ratio per property type, least popular first."""
    out = mean_ratio_by(popularity_from_tables(spark, folder), "property_type")
    return sort_by(out, ["mean_booked_ratio", "property_type"])


def all_listings_by_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listings per property type over all raw listings, smallest first."""
    out = group_agg(read_listings(spark, folder), ["property_type"],
                    {"listings": F.count_distinct("id")})
    return sort_by(out, ["listings", "property_type"])


def popularity_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean booked ratio per room type, least popular first."""
    out = mean_ratio_by(popularity_from_tables(spark, folder), "room_type")
    return sort_by(out, ["mean_booked_ratio", "room_type"])


def neighbourhood_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct neighbourhoods, null counting as one more."""
    return distinct_count_with_null(read_listings(spark, folder), "neighbourhood_cleansed",
                                    "neighbourhoods")


def neighbourhood_ratios(popularity: DataFrame) -> DataFrame:
    """Per neighbourhood: listings (all rows) and mean non-null booked ratio."""
    return group_agg(popularity, ["neighbourhood_cleansed"], {
        "listings": F.count(F.lit(1)),
        "mean_booked_ratio": F.avg("booked_ratio"),
    })


def top_neighbourhoods_frame(popularity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` neighbourhoods with the highest mean booked ratio.

    The listing share is taken over all neighbourhoods before the limit, as
    a scalar subquery over the (small) per-neighbourhood aggregate.
    """
    per = neighbourhood_ratios(popularity)
    total = per.select(F.sum("listings")).scalar()
    ranked = per.withColumns({
        "average_booked_pct": F.lit(100.0) * F.col("mean_booked_ratio"),
        "pct_of_listings": percent_of(F.col("listings"), total),
    })
    top = top_k(ranked, "mean_booked_ratio", k, ["neighbourhood_cleansed"])
    return top.select("neighbourhood_cleansed", "average_booked_pct", "listings",
                      "pct_of_listings")


def top_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most booked neighbourhoods with booked percent and listing share."""
    return top_neighbourhoods_frame(popularity_from_tables(spark, folder), 10)


def top_neighbourhoods_by_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 neighbourhoods with the highest mean booked ratio."""
    per = neighbourhood_ratios(popularity_from_tables(spark, folder))
    return top_k(per, "mean_booked_ratio", 21, ["neighbourhood_cleansed"]).select(
        "neighbourhood_cleansed", "mean_booked_ratio")


def popularity_by_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean booked ratio per cancellation policy."""
    return mean_ratio_by(popularity_from_tables(spark, folder), "cancellation_policy")


def popularity_by_response_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean booked ratio per parsed host response rate."""
    return mean_ratio_by(popularity_from_tables(spark, folder), "host_response_rate")


def popularity_by_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and mean booked ratio per host response time (``N/A`` counts nowhere)."""
    pop = popularity_from_tables(spark, folder).withColumn(
        "host_response_time", na_to_null("host_response_time"))
    out = group_agg(pop, ["host_response_time"], {
        "listings": F.count(F.lit(1)),
        "mean_booked_ratio": F.avg("booked_ratio"),
    })
    return sort_by(out, ["mean_booked_ratio", "host_response_time"])


def popularity_by_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean booked ratio per guest count, for listings taking fewer than seven."""
    pop = popularity_from_tables(spark, folder).filter(F.col("accommodates") < 7)
    return mean_ratio_by(pop, "accommodates")


def minimum_nights_points(spark: SparkSession, folder: str) -> DataFrame:
    """(id, minimum_nights, booked_ratio) of listings with a minimum stay under 100."""
    pop = popularity_from_tables(spark, folder)
    return pop.filter(F.col("minimum_nights") < 100).select("id", "minimum_nights",
                                                             "booked_ratio")


def minimum_nights_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per minimum stay: mean and distinct count of booked ratio and listed price."""
    out = group_agg(popularity_from_tables(spark, folder), ["minimum_nights"], {
        "mean_booked_ratio": F.avg("booked_ratio"),
        "distinct_booked_ratios": F.count_distinct("booked_ratio"),
        "mean_price": F.avg("price"),
        "distinct_prices": F.count_distinct("price"),
    })
    return sort_by(out, ["mean_booked_ratio", "minimum_nights"])


def host_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: listings, superhost listings, neighbourhoods and mean booked ratio.

    One aggregation over the popularity table; a host owning a large share
    of all listings is combined on the map side like any other.
    """
    pop = popularity_from_tables(spark, folder)
    return group_agg(pop, ["host_id"], {
        "listings": F.count(F.lit(1)),
        "superhost_listings": F.count_if(F.col("host_is_superhost") == "t"),
        "neighbourhoods": F.count_distinct("neighbourhood_cleansed"),
        "mean_booked_ratio": F.avg("booked_ratio"),
    })


def review_score_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per band of ten review points: listings, mean booked ratio and mean price."""
    score = F.nanvl("review_scores_rating", F.lit(None).cast("double"))
    pop = popularity_from_tables(spark, folder).withColumn(
        "score_band", (F.floor(score / 10) * 10).cast("int"))
    return group_agg(pop, ["score_band"], {
        "listings": F.count(F.lit(1)),
        "mean_booked_ratio": F.avg("booked_ratio"),
        "mean_price": F.avg("price"),
    })


def stay_discount_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay (a week, a month) and offer: listings, mean discount and mean booked ratio.

    A stay's price is set against as many nights at the listing's own price,
    in whole cents.
    """
    def stay(name: str, price: str, nights: int):
        return F.struct(F.lit(name).alias("stay"), parse_money(price).alias("asked"),
                        (nights * F.col("price")).alias("full"))

    cents = lambda c: F.round(F.col(c) * 100)
    stays = popularity_from_tables(spark, folder).where("price > 0").select("booked_ratio", F.inline(
        F.array(stay("week", "weekly_price", 7), stay("month", "monthly_price", 30))))
    offer = F.when(F.col("asked").isNull(), "no price") \
        .when(cents("asked") < cents("full"), "discount").otherwise("no discount")
    return stays.groupBy("stay", offer.alias("offer")).agg(
        F.count("*").alias("listings"),
        F.avg(100 * (1 - F.col("asked") / F.col("full"))).alias("mean_discount_pct"),
        F.avg("booked_ratio").alias("mean_booked_ratio"))


def booking_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Per value of seven traits: listings, and the odds of a booked day with the others equal."""
    return level_odds(popularity_from_tables(spark, folder), "booked_ratio", DRIVER_TRAITS) \
        .withColumnRenamed("rows", "listings")
