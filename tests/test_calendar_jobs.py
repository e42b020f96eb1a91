"""Approximate calendar queries hold their stated error bounds; streaming equals batch."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans.calendar import occupancy, quality
from quarry.plans.listings.days import (
    clean_listing_days,
    listing_day_counts,
    priced_from_tables,
    read_calendar,
    read_listings,
)
from quarry.streaming import listing_days, occupancy as occupancy_stream


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = occupancy.approx_distinct_listings_daily(spark, sf001)
    exact = read_calendar(spark, sf001).groupBy("date").agg(
        F.count_distinct("listing_id").alias("exact"))
    joined = approx.join(exact, "date", "full").collect()
    assert joined
    for r in joined:
        assert r["approx_listings"] is not None and r["exact"] is not None
        assert abs(r["approx_listings"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_quantiles_rank_error(spark, sf001):
    est = {r["neighbourhood_cleansed"]: r
           for r in occupancy.approx_price_quantiles_by_neighbourhood(spark, sf001).collect()}
    prices = (priced_from_tables(spark, sf001).filter(F.col("neighbourhood_cleansed").isNotNull())
              .groupBy("neighbourhood_cleansed").agg(F.collect_list("price").alias("p"))
              .collect())
    assert len(est) == len(prices)
    for row in prices:
        values = sorted(row["p"])
        n = len(values)
        got = est[row["neighbourhood_cleansed"]]
        assert got["rows"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = got[col]
            assert v in set(values)
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def _split_calendar(spark, folder):
    """A new calendar folder for a file stream, and the rows that arrive early and late."""
    rows = read_calendar(spark, folder)
    late = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 1
    return (tempfile.mkdtemp(prefix="calendar-stream-") + "/calendar.parquet",
            rows.where(~late).repartition(2), rows.where(late).repartition(2))


def test_streaming_days_equal_batch_after_restart(spark, sf0001):
    source, early, late = _split_calendar(spark, sf0001)
    listings = read_listings(spark, sf0001)
    out = tempfile.mkdtemp(prefix="days-out-") + "/days"
    ckpt = tempfile.mkdtemp(prefix="days-ckpt-") + "/ckpt"
    early.write.parquet(source)
    first = listing_days.run_days_stream(spark, source, listings, out, ckpt, max_files=1)
    assert first.count() == early.count() > 0
    late.write.mode("append").parquet(source)
    again = listing_days.run_days_stream(spark, source, listings, out, ckpt, max_files=1)
    batch = clean_listing_days(spark, sf0001)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_streaming_occupancy_restart_does_not_double_count(spark, sf0001):
    source, early, late = _split_calendar(spark, sf0001)
    table = tempfile.mkdtemp(prefix="occ-out-") + "/occ"
    ckpt = tempfile.mkdtemp(prefix="occ-ckpt-") + "/ckpt"
    early.write.parquet(source)
    occupancy_stream.run_occupancy_stream(spark, source, table, ckpt, max_files=1)
    late.write.mode("append").parquet(source)
    counts = occupancy_stream.run_occupancy_stream(spark, source, table, ckpt, max_files=1)
    ref = occupancy_stream.with_ratio(listing_day_counts(read_calendar(spark, sf0001)))
    assert counts.exceptAll(ref).count() == 0 and ref.exceptAll(counts).count() == 0


def test_booking_streaks_never_touch(spark, sf001):
    runs = occupancy.booking_streaks(spark, sf001)
    ordered = runs.withColumn("prev_end", F.lag("end_date").over(
        Window.partitionBy("listing_id").orderBy("start_date")))
    bad = ordered.filter(F.datediff("start_date", "prev_end") <= 1).count()
    assert bad == 0


def test_validation_sets_failing_rows_apart(spark, monkeypatch):
    monkeypatch.setattr(quality, "PIECE_ROWS", 2)
    day = "2016-01-04"
    good, free = (1, day, "t", "$85.00"), (1, "2016-01-05", "t", None)
    clash = [(2, day, "t", "$9.00"), (2, day, "f", None)]
    calendar = spark.createDataFrame([good] * 6 + [free, *clash, (9, day, "x", "9")],
                                     "listing_id long, date string, available string, price string"
                                     ).withColumn("date", F.to_date("date"))
    listings = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    path = tempfile.mkdtemp(prefix="validated-") + "/rows"
    quality.write_validated(quality.flag_calendar(calendar, listings), path)
    passed = quality.passed_rows(spark, path).collect()
    assert [(r["listing_id"], str(r["date"]), r["available"], r["price"]) for r in passed] == [good]
    failed = [(r["listing_id"], r["failed_checks"]) for r in quality.quarantine(spark, path).collect()]
    assert sorted(failed) == sorted(
        [(1, ["repeated_row"])] * 5 + [(1, ["free_without_price"])] + [(2, ["conflicting_day"])] * 2
        + [(9, ["unknown_listing", "bad_available", "bad_price"])])
