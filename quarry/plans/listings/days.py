"""The three tables behind every listing analysis.

* ``days``: one typed row per calendar row, joined to its listing.
* ``priced``: the days rows that show an asking price for a known listing.
* ``popularity``: one row per raw listing with its booked and free day
  counts and booked ratio.

The calendar is the large table (hundreds of rows per listing).  It is
joined to the listings once, on the listing key; the per-listing counts of
``popularity`` are aggregated from the calendar alone before they meet the
listings, so that join is between two listing-sized tables.  Analyses that
need no single day read ``priced_months`` instead of ``priced``: the same
prices, summed up per listing and month before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.columns import (
    NA_TOKEN,
    bounded_ratio,
    na_to_null,
    parse_money,
    parse_percent,
)
from quarry.operators.joins import left_join_suffixed
from quarry.operators.profile import drop_constant_columns, drop_sparse_columns
from quarry.operators.projection import (
    drop_columns,
    drop_columns_like,
    recode,
    rename_strict,
)
from quarry.session import fresh_work_path
from quarry.sources.tables import read_table, table_sink

# Columns of the days table, in order.
DAY_COLUMNS = [
    "listing_id", "date", "available", "price", "id", "host_is_superhost",
    "host_response_time", "host_response_rate", "host_has_profile_pic",
    "host_identity_verified", "neighbourhood_cleansed", "property_type", "room_type",
    "accommodates", "bedrooms", "bed_type", "weekly_price", "cleaning_fee", "extra_people",
    "minimum_nights", "review_scores_rating", "instant_bookable", "cancellation_policy",
    "require_guest_profile_picture", "require_guest_phone_verification", "year", "month",
]

# Columns of the days table that come from the listing alone.
TRAIT_COLUMNS = [c for c in DAY_COLUMNS
                 if c not in ("listing_id", "date", "available", "price", "year", "month")]

# Recoded flag values: availability and host type.
AVAILABLE_CODES = {"t": "free", "f": "booked"}
SUPERHOST_CODES = {"t": "superhost", "f": "regular"}

# Money columns read as numbers, and the percent column read as a fraction.
MONEY_COLUMNS = ["price", "weekly_price", "cleaning_fee", "extra_people"]
PERCENT_COLUMNS = ["host_response_rate"]

# Free-text and location columns that carry nothing for the analyses, plus the
# listing's own price (``price_y``), which the calendar's price supersedes.
TEXT_AND_LOCATION_COLUMNS = [
    "name", "summary", "space", "description", "neighborhood_overview", "notes", "transit",
    "host_name", "host_location", "host_about", "street", "zipcode", "smart_location",
    "latitude", "longitude", "price_y", "calendar_updated", "neighbourhood",
    "host_acceptance_rate", "state", "city", "is_location_exact",
]

# How many files a task may write at once, and the months that the days table opens so.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_MONTHS = 36

# Listing columns the popularity table carries.
POPULARITY_COLUMNS = [
    "id", "neighbourhood_cleansed", "property_type", "room_type", "cancellation_policy",
    "accommodates", "minimum_nights", "host_response_rate", "price", "booked", "free",
    "booked_ratio",
]


def read_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "calendar")


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def available_status(c: Column | str = "available") -> Column:
    """Calendar availability as ``free`` / ``booked``; other values unchanged."""
    return recode(c, AVAILABLE_CODES)


def listing_text_as_null(listings: DataFrame, token: str = NA_TOKEN) -> DataFrame:
    """Listings with the NA token turned into null in every text column."""
    return listings.select([
        na_to_null(f.name, token).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name) for f in listings.schema.fields])


def clean_days(calendar: DataFrame, listings: DataFrame,
               columns: Sequence[str] | None = DAY_COLUMNS,
               protect: Sequence[str] = DAY_COLUMNS) -> DataFrame:
    """Join the calendar to listings and clean the result into the days table.

    The steps, in order: listing columns more than half missing are dropped
    before the join; calendar rows are left-joined to the listing whose id
    equals ``listing_id`` (clashing names get ``_x`` / ``_y``); columns whose
    name contains ``url`` go; ``price_x`` becomes ``price``; availability
    and host type are recoded; ``year`` and ``month`` are added;
    single-valued columns go; money and percent text is parsed; free-text
    and location columns go.  Columns in ``protect`` are never dropped by
    the data-driven steps.

    ``columns`` is the output projection (``None`` keeps every surviving
    column).  The two data-driven drops each cost a job, so they examine
    only columns that could reach the output: with the default projection
    neither runs, and the plan is a single join and projection.
    """
    protected = set(protect)
    wanted = None if columns is None else set(columns)

    def could_survive(name: str) -> bool:
        if name in protected or name in TEXT_AND_LOCATION_COLUMNS or "url" in name:
            return False
        return wanted is None or name in wanted

    listings = listing_text_as_null(listings)
    # Listing columns that are always kept can be parsed before the join,
    # once per listing instead of once per calendar row.
    early = [c for c in [*MONEY_COLUMNS, *PERCENT_COLUMNS]
             if c in protected and c in listings.columns and c != "price"]
    listings = listings.withColumns({
        c: parse_money(c) if c in MONEY_COLUMNS else parse_percent(c) for c in early})
    sparse_candidates = [c for c in listings.columns if could_survive(c)]
    if sparse_candidates:
        listings = drop_sparse_columns(
            listings, 50.0, keep=[c for c in listings.columns if c not in sparse_candidates])

    # A task holds its few listings and streams the calendar past them, however long it is.
    joined = left_join_suffixed(calendar, listings.hint("shuffle_hash"), "listing_id", "id")
    joined = drop_columns_like(joined, "url")
    joined = rename_strict(joined, {"price_x": "price"})
    joined = joined.withColumns({
        "host_is_superhost": recode("host_is_superhost", SUPERHOST_CODES),
        "available": available_status("available"),
        "year": F.year("date"),
        "month": F.month("date"),
    })
    constant_candidates = [c for c in joined.columns if could_survive(c)]
    if constant_candidates:
        joined = drop_constant_columns(
            joined, keep=[c for c in joined.columns if c not in constant_candidates])
    joined = joined.withColumns({
        **{c: parse_money(c) for c in MONEY_COLUMNS if c in joined.columns and c not in early},
        **{c: parse_percent(c) for c in PERCENT_COLUMNS
           if c in joined.columns and c not in early},
    })
    joined = drop_columns(joined, TEXT_AND_LOCATION_COLUMNS)
    return joined if columns is None else joined.select(*columns)


def priced(days: DataFrame) -> DataFrame:
    """Days rows with a price, a date and a matched listing.

    A filter, not a self-join on (date, id): a repeated calendar row stays
    repeated exactly as often as it occurs.
    """
    return days.filter(F.col("price").isNotNull() & F.col("date").isNotNull()
                       & F.col("id").isNotNull())


def listing_traits(listings: DataFrame) -> DataFrame:
    """The listings with the columns of the days table that come from them, cleaned alike."""
    return listing_text_as_null(listings).select(TRAIT_COLUMNS).withColumns({
        "host_is_superhost": recode("host_is_superhost", SUPERHOST_CODES),
        **{c: parse_money(c) for c in MONEY_COLUMNS if c in TRAIT_COLUMNS},
        **{c: parse_percent(c) for c in PERCENT_COLUMNS}})


def priced_months(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """The priced days summed up per listing and month, beside the listing's columns.

    ``days`` counts the rows; ``price_sum``, ``min_price`` and ``max_price``
    describe their prices; ``price`` is the mean and ``price_spread`` the sum
    of squared deviations from it, exactly 0 where the price never changes.
    The calendar is reduced before it meets the listings, so the join takes
    at most one row per listing and month.
    """
    months = calendar.where("price is not null and date is not null").select(
        "listing_id", F.year("date").alias("year"), F.month("date").alias("month"),
        parse_money("price").alias("price")).groupBy("listing_id", "year", "month").agg(
            F.count("price").alias("days"), F.sum("price").alias("price_sum"),
            F.min("price").alias("min_price"), F.max("price").alias("max_price"),
            (F.var_pop("price") * F.count("price")).alias("price_spread"))
    mean = F.when(F.col("min_price") == F.col("max_price"), F.col("min_price")) \
        .otherwise(F.col("price_sum") / F.col("days"))
    return months.withColumn("price", mean) \
        .join(listing_traits(listings), F.col("listing_id") == F.col("id"))


def mean_monthly_price() -> Column:
    """The mean price of all days behind the grouped rows of :func:`priced_months`."""
    return F.sum("price_sum") / F.sum("days")


def listing_day_counts(calendar: DataFrame) -> DataFrame:
    """Per ``listing_id``: booked and free calendar rows, repeats counting."""
    status = available_status("available")
    return calendar.groupBy("listing_id").agg(
        F.count_if(status == "booked").alias("booked"),
        F.count_if(status == "free").alias("free"))


def popularity(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Every raw listing with its booked and free days and booked ratio.

    Listing columns are kept as they are, except ``price`` (money text
    parsed) and ``host_response_rate`` (fraction; NA is null).  Calendar rows
    of unknown listings count nowhere; listings without days get 0 and 0,
    and a null ratio.
    """
    counts = listing_day_counts(calendar)
    base = listings.withColumns({
        "price": parse_money("price"),
        "host_response_rate": parse_percent(na_to_null("host_response_rate")),
    })
    joined = base.join(counts, base["id"] == counts["listing_id"], "left").drop("listing_id")
    booked = F.coalesce(F.col("booked"), F.lit(0)).cast("bigint")
    free = F.coalesce(F.col("free"), F.lit(0)).cast("bigint")
    return joined.withColumns({
        "booked": booked,
        "free": free,
        "booked_ratio": bounded_ratio(booked, booked + free),
    })


def days_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return clean_days(read_calendar(spark, folder), read_listings(spark, folder))


def priced_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return priced(days_from_tables(spark, folder))


def priced_months_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return priced_months(read_calendar(spark, folder), read_listings(spark, folder))


def popularity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return popularity(read_calendar(spark, folder), read_listings(spark, folder))


def clean_listing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Store the days table, one cleaned, typed row per calendar row, and return it."""
    return write_days_table(spark, folder, fresh_work_path(spark, "days-table"))


def write_days_table(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Build the days table, store it at the new ``path`` and read it back.

    Stored partitioned by ``year`` and ``month`` so that monthly analyses
    read only the months they need.  A task keeps a file open for each month,
    up to ``OPEN_MONTHS``, so that it needs not sort its rows first.
    """
    days = days_from_tables(spark, folder)
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(OPEN_MONTHS))
    try:
        table_sink(days, path, mode="errorifexists", partition_by=("year", "month"))
    finally:
        spark.conf.set(OPEN_FILES, before)
    return spark.read.schema(days.schema).parquet(path).select(*DAY_COLUMNS)


def priced_days(spark: SparkSession, folder: str) -> DataFrame:
    """The priced days: input of every price analysis."""
    return priced_from_tables(spark, folder)


def listing_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: booked and free days and the booked ratio."""
    return popularity_from_tables(spark, folder).select(*POPULARITY_COLUMNS)
