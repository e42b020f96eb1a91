"""Per-listing day sequences: runs, changes and coverage.

All of these first reduce the calendar to one row per listing and date
with a grouped aggregation, which the map side combines, so a listing with
many rows per day (a multi-unit block, exact repeats) arrives at the window
as one row per date.  Windows are partitioned by listing, and each window
partition then holds at most one row per calendar day of that listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def booked_dates(calendar: DataFrame, key: str = "listing_id", date: str = "date",
                 status: str = "available", booked_value: str = "f") -> DataFrame:
    """(key, date) pairs on which at least one row is booked."""
    return (calendar.filter(F.col(status) == F.lit(booked_value))
            .select(key, date).distinct())


def date_runs(dates: DataFrame, key: str = "listing_id", date: str = "date") -> DataFrame:
    """Maximal runs of consecutive dates per key: (key, start_date, end_date, days).

    Gaps and islands: within a run, date minus its rank is constant.
    """
    w = Window.partitionBy(key).orderBy(date)
    tagged = dates.withColumn("__run", F.date_sub(F.col(date), F.row_number().over(w)))
    runs = tagged.groupBy(key, "__run").agg(F.min(date).alias("start_date"),
                                            F.max(date).alias("end_date"))
    return runs.select(key, "start_date", "end_date",
                       (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"))


def single_valued_days(rows: DataFrame, value: str, key: str = "listing_id",
                       date: str = "date") -> DataFrame:
    """(key, date, value) for dates whose rows all carry one value; others are skipped."""
    per_day = rows.groupBy(key, date).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    return per_day.filter(F.col("__lo") == F.col("__hi")).select(
        key, date, F.col("__lo").alias(value))


def value_changes(series: DataFrame, value: str, key: str = "listing_id",
                  date: str = "date") -> DataFrame:
    """Rows whose value differs from the key's previous date in the series.

    Returns (key, date, previous_date, previous_<value>, value).
    """
    w = Window.partitionBy(key).orderBy(date)
    prev_value = f"previous_{value}"
    with_prev = series.select(key, date, value,
                              F.lag(date).over(w).alias("previous_date"),
                              F.lag(value).over(w).alias(prev_value))
    changed = with_prev.filter(F.col("previous_date").isNotNull()
                               & ~F.col(value).eqNullSafe(F.col(prev_value)))
    return changed.select(key, date, "previous_date", prev_value, value)


def span_start(calendar: DataFrame, days: int = 365, date: str = "date") -> tuple:
    """First and last day of the ``days``-day span ending at the latest date.

    Both are scalar subqueries: computed once, without a join.
    """
    last = calendar.select(F.max(date)).scalar()
    return F.date_sub(last, days - 1), last


def coverage(calendar: DataFrame, days: int = 365, key: str = "listing_id",
             date: str = "date") -> DataFrame:
    """Per key with rows in the span: first and last date, days present and missing."""
    first_day, last_day = span_start(calendar, days, date)
    in_span = calendar.filter((F.col(date) >= first_day) & (F.col(date) <= last_day))
    per = in_span.groupBy(key).agg(F.min(date).alias("first_date"),
                                   F.max(date).alias("last_date"),
                                   F.count_distinct(date).alias("days_present"))
    return per.withColumn("missing_days", (F.lit(days) - F.col("days_present")).cast("bigint"))


def last_known(value: str, key: str = "listing_id", date: str = "date") -> Column:
    """The key's latest non-null value up to the row's date, or else its first later one.

    For tables with one row per key and date.  Where no value came before, the
    first later one is the first of all, which Spark finds once per key.
    """
    along = Window.partitionBy(key).orderBy(date)
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.coalesce(F.last(value, ignorenulls=True).over(along),
                      F.first(value, ignorenulls=True).over(whole))
