"""Joins and writes of large tables keep little in a task's memory."""

from __future__ import annotations

import re

from quarry.plans.calendar import quality
from quarry.plans.listings import days, revenue, trends
from quarry.plans.messages import suspects


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calendar_is_not_sorted_for_its_join(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(days.priced_days(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_months_are_written_side_by_side(spark, sf0001, monkeypatch):
    seen, sink = [], days.table_sink
    monkeypatch.setattr(days, "table_sink", lambda *a, **k: seen.append(
        int(spark.conf.get(days.OPEN_FILES))) or sink(*a, **k))
    before = spark.conf.get(days.OPEN_FILES)
    assert days.clean_listing_days(spark, sf0001).count() > 0
    assert seen[0] >= 12 and spark.conf.get(days.OPEN_FILES) == before


def test_texts_are_not_sorted_with_the_shares_of_their_words(spark, sf0001):
    plan = executed_plan(suspects.suspect_message_labels(spark, sf0001))
    assert "SortAggregate" not in plan and "CoGroup" in plan


def test_first_price_is_found_once_per_listing(spark, sf0001):
    plan = executed_plan(revenue.estimated_booking_revenue(spark, sf0001))
    assert "unboundedpreceding$(), unboundedfollowing$()" in plan
    assert "currentrow$(), unboundedfollowing$()" not in plan


def test_calendar_is_shuffled_once_for_its_checks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 10_000)
    plan = executed_plan(quality.flag_calendar(days.read_calendar(spark, sf0001),
                                               days.read_listings(spark, sf0001)))
    usual = plan[:plan.index("LeftAnti")]
    assert "hashpartitioning(listing_id" in usual
    assert not re.search(r"hashpartitioning\(listing_id#\d+L?, date", usual)


def test_huge_listings_are_checked_alike(spark, monkeypatch):
    calendar = spark.sql("""select id % 3 as listing_id, date_add(date'2016-01-04', int(id % 7)) as date,
        if(id % 5 = 0, 'f', 't') as available, if(id % 4 = 0, null, '$9.00') as price
        from range(90) where id % 3 < 2 or id < 20""")
    listings = spark.createDataFrame([(0,), (2,)], "id long")
    rows = lambda: sorted(map(repr, quality.flag_calendar(calendar, listings).collect()))
    usual = rows()
    assert len(usual) == calendar.count()
    monkeypatch.setattr(quality, "LISTING_ROWS", 10)
    monkeypatch.setattr(quality, "PIECE_ROWS", 1)
    assert rows() == usual


def test_like_listings_meet_before_their_days_are_grouped(spark, sf0001):
    plan = executed_plan(trends.superhost_price_premium(spark, sf0001))
    assert re.search(r"hashpartitioning\(likeness#\d+L, date#\d+, \d+\), REPARTITION", plan)
