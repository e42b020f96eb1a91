"""What bookings earned, and what free days between them could not earn.

The calendar hides the price of booked days, so each is valued at the asking
price that the listing showed last.  The calendar is reduced to one row per
listing and day before any window or join, so a listing with many rows a day
is no larger there than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import parse_money
from quarry.operators.sequences import last_known
from quarry.plans.listings.days import popularity_from_tables, read_calendar, read_listings
from quarry.sources.tables import stored

# Width of a price level, in percent of the usual price.
LEVEL_PCT = 20


def priced_dates(calendar: DataFrame) -> DataFrame:
    """Per listing and date: rows, booked and free rows, and the mean of its known prices."""
    return calendar.select("listing_id", "date", "available", parse_money("price").alias("price")) \
        .groupBy("listing_id", "date").agg(
            F.count_if(F.col("available") == "f").alias("booked_rows"),
            F.count_if(F.col("available") == "t").alias("free_rows"),
            F.avg("price").alias("price"))


def booking_revenue(calendar: DataFrame) -> DataFrame:
    """(listing_id, booked_rows, estimated_revenue) of each listing in the calendar.

    A booked row is worth the listing's price on the latest day up to its own
    that shows one, or else on the first later day.  A listing without
    bookings earns 0; one with bookings but without any price, null.
    """
    valued = priced_dates(calendar).withColumn("price", last_known("price", "listing_id", "date"))
    out = valued.groupBy("listing_id").agg(
        F.sum("booked_rows").alias("booked_rows"),
        F.sum(F.col("booked_rows") * F.col("price")).alias("value"))
    return out.select("listing_id", "booked_rows", F.when(F.col("booked_rows") == 0, 0.0)
                      .otherwise(F.col("value")).alias("estimated_revenue"))


def free_gaps(calendar: DataFrame) -> DataFrame:
    """(listing_id, days, value) of each run of free dates between two booked dates.

    A date is booked if any of its rows is, and free if it has free rows only.
    ``value`` sums the dates' asking prices.
    """
    state = F.when(F.col("booked_rows") > 0, "booked").when(F.col("free_rows") > 0, "free")
    along = Window.partitionBy("listing_id").orderBy("date")

    def neighbour(step: int, value: str):
        """Whether the date directly before (-1) or after (1) has this state."""
        shifted = F.lag if step < 0 else F.lead
        return F.coalesce((shifted("state").over(along) == value)
                          & (shifted("date").over(along) == F.date_add("date", step)), F.lit(False))

    dates = priced_dates(calendar).withColumn("state", state).where("state is not null").select(
        "*", neighbour(-1, "booked").alias("after_booking"), neighbour(1, "booked").alias(
            "before_booking"), (~neighbour(-1, "free")).cast("int").alias("starts"))
    runs = dates.where("state = 'free'").withColumn("run", F.sum("starts").over(along))
    return runs.groupBy("listing_id", "run").agg(
        F.count("*").alias("days"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("value"),
        F.bool_or("after_booking").alias("opened"), F.bool_or("before_booking").alias("closed")) \
        .where("opened and closed").select("listing_id", "days", "value")


def estimated_booking_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: booked rows and what they earned, at the last asking price known."""
    return booking_revenue(read_calendar(spark, folder))


def unsellable_free_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: free days between bookings, and those in gaps too short for its minimum stay."""
    calendar = read_calendar(spark, folder)
    listings = read_listings(spark, folder).select("id", "minimum_nights")
    present = listings.join(calendar.select(F.col("listing_id").alias("id")).distinct(), "id")
    short = F.col("days") < F.col("minimum_nights")
    total = lambda value, otherwise: F.coalesce(F.sum(value), F.lit(otherwise))
    return present.join(free_gaps(calendar).withColumnRenamed("listing_id", "id"), "id", "left") \
        .groupBy("id").agg(total("days", 0).alias("gap_days"),
                           total(F.when(short, F.col("days")), 0).alias("unsellable_days"),
                           total(F.when(short, F.col("value")), 0.0).alias("lost_value"))


def revenue_by_price_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per price level: listings, mean booked ratio and what a day earns.

    The level is a listing's price in percent of the median price of listings
    in its neighbourhood with its room type and capacity, rounded down to a
    multiple of 20.  Prices are compared in cents, so that no rounding moves a
    listing to another level.  Earnings are a share of that median price.  The
    rated listings are stored, so that the calendar is valued once.
    """
    group = ["neighbourhood_cleansed", "room_type", "accommodates"]
    revenue = estimated_booking_revenue(spark, folder).where("estimated_revenue is not null") \
        .select(F.col("listing_id").alias("id"), "estimated_revenue")
    rated = popularity_from_tables(spark, folder).where("price > 0 and booked_ratio is not null") \
        .select("id", *group, "price", "booked_ratio", (F.col("booked") + F.col("free")).alias("days")) \
        .join(revenue, "id").withColumn("cents", F.round(F.col("price") * 100).cast("long"))
    rated = stored(rated, "rated-listings")
    usual = rated.groupBy(*group).agg(F.count("*").alias("like"), F.expr(
        "cast(round(2 * percentile(cents, 0.5)) as long)").alias("twice_usual")).where("like > 1")
    same = [rated[c].eqNullSafe(usual[c]) for c in group]
    level = F.expr(f"int(200 * cents div ({LEVEL_PCT} * twice_usual)) * {LEVEL_PCT}")
    return rated.join(usual, same).groupBy(level.alias("price_level")).agg(
        F.count("*").alias("listings"), F.avg("booked_ratio").alias("mean_booked_ratio"),
        F.avg(F.col("estimated_revenue") / (F.col("days") * F.col("twice_usual") / 200))
        .alias("mean_yield"))
