"""The local market of a listing: what the nearest listings of its kind ask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import parse_money
from quarry.operators.spatial import nearest_neighbours
from quarry.plans.listings.days import read_listings

COMPARABLES = 10


def nearest_comparables(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: the ten nearest with its room type and capacity, and both prices."""
    listings = read_listings(spark, folder).select(
        "id", "latitude", "longitude", "room_type", "accommodates",
        parse_money("price").alias("price"))
    near = nearest_neighbours(listings, ["room_type", "accommodates"], COMPARABLES) \
        .withColumnRenamed("neighbour_id", "comparable_id")
    other = listings.select(F.col("id").alias("comparable_id"),
                            F.col("price").alias("comparable_price"))
    return near.join(listings.select("id", "price"), "id").join(other, "comparable_id").select(
        "id", "rank", "comparable_id", "distance_m", "price", "comparable_price")
