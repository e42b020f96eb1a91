"""Keep a stored calendar up to date with newer scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import stored


def merge_scrape(calendar: DataFrame, scrape: DataFrame, listing: str = "listing_id",
                 date: str = "date") -> DataFrame:
    """The calendar with each scraped listing replaced from its first scraped day on.

    Both tables have the same columns.  Earlier rows of a scraped listing stay,
    as do all rows of listings that the scrape lacks, and rows without a
    date.  Repeated rows stay repeated.  Merging the same scrape again changes
    nothing, so a merge that failed half-way can simply run again.
    """
    # One row per listing, stored so that Spark can split the join on a listing with very many days.
    since = stored(scrape.where(F.col(date).isNotNull()).groupBy(F.col(listing).alias("scraped"))
                   .agg(F.min(date).alias("since")), "scraped-listings")
    kept = calendar.join(since, (F.col(listing) == F.col("scraped")) & (F.col(date) >= F.col("since")),
                         "left_anti")
    return kept.unionByName(scrape)
