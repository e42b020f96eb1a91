"""Listing analyses on small made-up calendars with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import parse_money
from quarry.plans.listings import amenities, revenue, suggestion, trends
from quarry.plans.listings.days import read_calendar, read_listings
from tests.conftest import data_root


def day(n, month=5):
    return dt.date(2026, month, n)


def calendar(spark, rows):
    return spark.createDataFrame(rows, "listing_id long, date date, available string, price string")


def test_bookings_earn_the_last_known_price(spark):
    rows = [(1, day(1), "t", "$100.00"), (1, day(2), "f", None), (1, day(3), "f", None),
            (1, day(4), "t", "$120.00"), (1, day(5), "f", None),
            (2, day(1), "f", None), (2, day(2), "t", None), (2, day(3), "t", "$1,000.00"),
            (2, day(3), "t", "$2,000.00"), (2, day(9), "f", None), (2, day(9), "f", None),
            (3, day(1), "f", None), (4, day(1), "t", None), (4, day(2), None, "$5.00")]
    got = revenue.booking_revenue(calendar(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 320.0), (2, 3, 4500.0), (3, 1, None), (4, 0, 0.0)]


def test_only_days_between_bookings_are_gaps(spark):
    rows = [(1, day(1), "f", None), (1, day(2), "t", "$100.00"), (1, day(3), "t", "$100.00"),
            (1, day(4), "f", None), (1, day(5), "t", "$7.00"), (1, day(6), "x", None),
            (1, day(7), "f", None), (1, day(8), "t", None), (1, day(8), "f", None),
            (1, day(9), "t", "$9.00"), (1, day(11), "f", None), (1, day(12), "t", None),
            (1, day(13), "f", None), (1, day(14), "t", "$1.00")]
    got = revenue.free_gaps(calendar(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0.0), (1, 2, 200.0)]


def test_price_trend(spark):
    prices = [(1, day(1, 3), 100.0), (1, day(11, 3), 110.0), (1, day(1, 4), 120.0),
              (3, day(1), 5.0), (3, day(1), 7.0)]
    prices += [(2, day(1, 3) + dt.timedelta(n), 33.1) for n in range(200) for _ in range(n % 3 + 1)]
    table = spark.createDataFrame(prices, "listing_id long, date date, price double")
    got = {r.listing_id: r for r in trends.price_trend(table.repartition(7)).collect()}
    assert got[1].slope == pytest.approx(0.619174, abs=1e-6) and got[1].seasonal_range == 15.0
    assert (got[2].slope, got[2].seasonal_range) == (0.0, 0.0)
    assert (got[3].slope, got[3].seasonal_range) == (None, 0.0)


def test_price_index_ends_at_a_month_without_matches(spark):
    monthly = [(1, 2026, 1, 100.0), (2, 2026, 1, 50.0), (1, 2026, 3, 200.0), (2, 2026, 3, 25.0),
               (3, 2026, 3, 9.0), (3, 2026, 4, 18.0), (4, 2026, 5, 1.0), (4, 2026, 6, 2.0),
               (4, 2026, 2, 0.0)]
    index = lambda scale: sorted(map(tuple, trends.price_index(spark.createDataFrame(
        [(*r[:3], r[3] * scale) for r in monthly],
        "listing_id long, year int, month int, price double")).collect()))
    got = index(1)
    assert [r[:3] for r in got] == [(2026, 1, 0), (2026, 3, 2), (2026, 4, 1), (2026, 5, 0), (2026, 6, 1)]
    assert [r[3] for r in got] == [None, pytest.approx(1.0), pytest.approx(2.0), None, pytest.approx(2.0)]
    assert [r[4] for r in got] == [100.0, pytest.approx(100.0), pytest.approx(200.0), None, None]
    for a, b in zip(got, index(7)):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])


def test_premium_needs_both_host_types(spark):
    flat = ("Fremont", "House", "Private room", 2)
    rows = [(*flat, day(1), "superhost", 120.0), (*flat, day(1), "superhost", 80.0),
            (*flat, day(1), "regular", 50.0), (*flat, day(1), None, 999.0)]
    alone = [(*flat, day(2), "superhost", 1.0), (*flat[:3], 3, day(1), "regular", 1.0),
             (None, *flat[1:], day(1), "superhost", 1.0), (None, *flat[1:], day(1), "regular", 1.0)]
    schema = ("neighbourhood_cleansed string, property_type string, room_type string, "
              "accommodates int, date date, host_is_superhost string, price double")
    got = [tuple(r) for r in trends.host_premium(spark.createDataFrame(rows + alone, schema)).collect()]
    assert got == [(2026, 5, 1, 2, 100.0, 50.0, 100.0)]


def test_brace_items(spark):
    lists = ['{TV,"Cable TV", Internet ,"Pets, dogs",TV,,""}', '{"Cable TV",TV}', "{}", None,
             '{tv,19" screen}']
    table = spark.createDataFrame([(x,) for x in lists], "packed string")
    got = [r[0] for r in table.select(amenities.brace_items("packed")).collect()]
    assert got == [["TV", "Cable TV", "Internet", "Pets, dogs"], ["Cable TV", "TV"], [], None,
                   ["tv", '19" screen']]


def test_an_item_that_all_rows_have_has_no_others(spark):
    table = spark.createDataFrame([(["a"], 1.0), (["a", "b"], 3.0), (None, 9.0)],
                                  "items array<string>, price double")
    got = amenities.with_and_without(table, "items", ["price"], "item").collect()
    assert sorted(map(tuple, got)) == [("a", 2, 2.0, None), ("b", 1, 3.0, 1.0)]


def test_a_listing_has_no_say_in_its_own_suggestion(spark, sf001):
    listings = read_listings(spark, sf001).withColumn("price", parse_money("price"))
    ids = [r.id for r in listings.select("id").limit(3).collect()]
    base = {r.id: r for r in suggestion.suggest_prices(listings).collect()}
    for one in ids[:2]:
        raised = listings.withColumn("price", F.when(F.col("id") == one, 9000.0)
                                     .otherwise(F.col("price")))
        got = {r.id: r for r in suggestion.suggest_prices(raised).collect()}
        assert got[one].suggested_price == pytest.approx(base[one].suggested_price, rel=1e-9)
        assert got[one].price == 9000.0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_suggestions_halve_the_error_of_the_median(spark, folder):
    folder = os.path.join(data_root(), folder)
    rows = suggestion.listing_price_suggestion(spark, folder).toPandas()
    assert len(rows) == read_listings(spark, folder).count()
    assert np.isfinite(rows.suggested_price).all() and (rows.suggested_price > 0).all()
    error = (rows.price - rows.suggested_price).abs().median()
    assert error <= 0.5 * (rows.price - rows.price.median()).abs().median()


def test_suggestions_for_very_few_listings(spark, sf001):
    listings = read_listings(spark, sf001).withColumn("price", parse_money("price")).limit(1)
    assert suggestion.suggest_prices(listings.limit(0)).collect() == []
    assert suggestion.suggest_prices(listings).first().suggested_price is None


def test_known_prices_need_a_listing(spark, sf0001):
    known = trends.known_asking_prices(spark, sf0001).select("listing_id").distinct().count()
    assert 0 < known < read_calendar(spark, sf0001).select("listing_id").distinct().count()
