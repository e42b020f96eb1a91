"""How asking prices move: for the same listings, for each listing, and for like listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import parse_money
from quarry.operators.aggregate import group_agg, non_null_keys
from quarry.plans.listings.days import listing_traits, read_calendar, read_listings
from quarry.sources.tables import stored

# What makes two listings alike.
LIKENESS = ["neighbourhood_cleansed", "property_type", "room_type", "accommodates"]


def known_asking_prices(spark: SparkSession, folder: str) -> DataFrame:
    """(listing_id, date, price) of the calendar rows that show a price of a known listing."""
    known = read_listings(spark, folder).select(F.col("id").alias("listing_id"))
    return read_calendar(spark, folder).where("price is not null and date is not null") \
        .select("listing_id", "date", parse_money("price").alias("price")) \
        .join(known, "listing_id", "left_semi")


def price_index(monthly: DataFrame) -> DataFrame:
    """Chained index from (listing_id, year, month, price), one row per listing and month.

    Each month is compared with the latest earlier month of the table, over
    the listings that have a price in both.  From a month without any such
    listing on, the index is null.
    """
    number = F.col("year") * 12 + F.col("month")
    monthly = monthly.where("price > 0").withColumn("number", number)
    # A few rows, one for each month, whatever the number of listings.
    ordered = Window.orderBy("number")
    months = monthly.select("year", "month", "number").distinct() \
        .withColumn("before", F.lag("number").over(ordered))
    along = Window.partitionBy("listing_id").orderBy("number")
    steps = monthly.select("number", F.lag("number").over(along).alias("before"),
                           (F.ln("price") - F.ln(F.lag("price").over(along))).alias("step")) \
        .groupBy("number", "before").agg(F.count("step").alias("matched"),
                                         F.avg("step").alias("step"))
    joined = months.join(steps, ["number", "before"], "left")
    broken = F.count_if(F.col("before").isNotNull() & F.col("step").isNull()).over(ordered) > 0
    level = F.coalesce(F.sum("step").over(ordered), F.lit(0.0))
    return joined.select(
        "year", "month", F.coalesce("matched", F.lit(0)).alias("matched_listings"),
        F.exp("step").alias("change_factor"),
        F.when(~broken, 100 * F.exp(level)).alias("price_index"))


def matched_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: the change in asking price of listings priced in the month before, too."""
    return price_index(known_asking_prices(spark, folder).groupBy(
        "listing_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.avg("price").alias("price")))


def price_trend(prices: DataFrame) -> DataFrame:
    """(listing_id, slope, seasonal_range) from rows of listing_id, date and price.

    The slope is in money per day; the range lies between the dearest and the
    cheapest calendar month.  Spark sums both around running means, and a
    month of one price has exactly that mean, so a constant price gives 0.
    """
    def month_mean(month: int):
        price = F.when(F.month("date") == month, F.col("price"))
        return F.when(F.min(price) == F.max(price), F.min(price)).otherwise(F.avg(price))

    means = [month_mean(m) for m in range(1, 13)]
    day = F.datediff("date", F.lit("2000-01-01")).cast("double")
    return prices.groupBy("listing_id").agg(
        F.regr_slope("price", day).alias("slope"),
        (F.greatest(*means) - F.least(*means)).alias("seasonal_range"))


def listing_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: the slope of its asking price over time and its seasonal range."""
    return price_trend(known_asking_prices(spark, folder))


def numbered_likeness(listings: DataFrame) -> DataFrame:
    """(id, host_is_superhost, likeness) of the listings that are like one of the other host type.

    ``likeness`` is a number that like listings share.
    """
    traits = non_null_keys(listing_traits(listings), LIKENESS).where(
        "host_is_superhost in ('superhost', 'regular')").select("id", "host_is_superhost", *LIKENESS)
    kinds = traits.groupBy(*LIKENESS).agg(F.count_if(F.col("host_is_superhost") == "superhost")
                                          .alias("superhosts"), F.count("*").alias("all")) \
        .where("superhosts > 0 and superhosts < all")
    # Stored, so that the numbers stay as they are.
    numbers = stored(kinds.select(*LIKENESS, F.monotonically_increasing_id().alias("likeness")),
                     "likeness")
    return traits.join(numbers, LIKENESS).select("id", "host_is_superhost", "likeness")


def host_premium(days: DataFrame, likeness: Sequence[str] = LIKENESS) -> DataFrame:
    """Per month: what superhosts ask and what regular hosts ask for a like listing that day.

    Groups of like listings on one day that hold both host types count, each
    with the weight of its superhost rows.
    """
    of = lambda host: F.when(F.col("host_is_superhost") == host, F.col("price"))
    groups = group_agg(days, [*likeness, "date"], {
        "rows": F.count(of("superhost")), "superhost": F.sum(of("superhost")),
        "regular": F.avg(of("regular"))}).where("superhost is not null and regular is not null")
    months = groups.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("matched_groups"), F.sum("rows").alias("superhost_rows"),
        (F.sum("superhost") / F.sum("rows")).alias("superhost_price"),
        (F.sum(F.col("rows") * F.col("regular")) / F.sum("rows")).alias("regular_price"))
    return months.withColumn("premium_pct", 100 * (
        F.try_divide("superhost_price", "regular_price") - 1))


def superhost_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: how much more superhosts ask than regular hosts for a like listing.

    The days of like listings meet before they are grouped: a task that had days
    of all listings would hold a group for nearly every likeness and date.
    """
    like = numbered_likeness(read_listings(spark, folder)).hint("shuffle_hash")
    days = read_calendar(spark, folder).where("price is not null and date is not null") \
        .select("listing_id", "date", parse_money("price").alias("price")).where("price is not null") \
        .join(like, F.col("listing_id") == F.col("id"))
    return host_premium(days.select("likeness", "date", "host_is_superhost", "price")
                        .repartition("likeness", "date"), ["likeness"])
