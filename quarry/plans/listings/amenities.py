"""Price and bookings of listings with an amenity against those without."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.listings.days import popularity_from_tables

# An item in quotes, which may hold commas, or else anything up to a comma.
ITEM = r'\s*"[^"]*"\s*(?=,|$)|[^,]+'


def brace_items(packed: Column | str) -> Column:
    """The distinct items of a brace list such as ``{TV,"Cable TV"}``, without quotes and blanks.

    Empty items don't count; null stays null.
    """
    inside = F.regexp_replace(packed, r"^\s*\{|\}\s*$", "")
    items = F.transform(F.regexp_extract_all(inside, F.lit(ITEM), F.lit(0)), lambda x: F.trim(
        F.regexp_replace(F.trim(x), r'^"([^"]*)"$', "$1")))
    return F.array_distinct(F.filter(items, lambda x: x != ""))


def with_and_without(df: DataFrame, items: str, values: list[str], name: str) -> DataFrame:
    """Per item of the array ``items``: rows that have it, and means of values with and without.

    The means without an item come from the totals of all rows less those
    that have it, so no row is compared with all items.
    """
    sums = {f"{part}_{v}": fn(v) for v in values for part, fn in (("n", F.count), ("sum", F.sum))}
    per = df.select(F.explode(items).alias(name), *values).groupBy(name).agg(
        F.count("*").alias("listings"), *[c.alias(a) for a, c in sums.items()])
    total = df.where(F.col(items).isNotNull()).agg(F.struct(
        *[c.alias(a) for a, c in sums.items()])).scalar()
    means = []
    for v in values:
        n, s = F.col(f"n_{v}"), F.coalesce(F.col(f"sum_{v}"), F.lit(0.0))
        means += [F.try_divide(s, n).alias(f"{v}_with"),
                  F.try_divide(total[f"sum_{v}"] - s, total[f"n_{v}"] - n).alias(f"{v}_without")]
    return per.select(name, "listings", *means)


def amenity_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per amenity: mean price and booked ratio of the listings that offer it and of all others."""
    listings = popularity_from_tables(spark, folder).select(
        brace_items("amenities").alias("items"), "price", "booked_ratio")
    return with_and_without(listings, "items", ["price", "booked_ratio"], "amenity")
