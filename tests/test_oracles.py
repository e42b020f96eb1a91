"""Every query that has DuckDB SQL returns what that SQL returns, on two table sets."""

from __future__ import annotations

import os

import pytest

from quarry.plans import oracle
from quarry.plans.calendar import occupancy, quality
from quarry.plans.classifier import model as classifier
from quarry.plans.listings import (
    amenities,
    comparables,
    days,
    hosts,
    popularity,
    price,
    profiles,
    revenue,
    trends,
)
from quarry.plans.messages import etl, features, labels
from quarry.plans.messages import quality as message_quality
from quarry.streaming import listing_days as days_stream
from quarry.streaming import occupancy as occupancy_stream
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_root

MODULES = [amenities, comparables, revenue, trends, days, hosts, popularity, price, profiles,
           occupancy, quality,
           etl, features, labels, message_quality,
           days_stream, occupancy_stream, classifier]
NAMES = sorted(oracle.all_sql())
# The column that the rows of a query are ordered by, and whether it falls.
ORDERS = {
    "all_listings_by_property_type": ("listings", False),
    "listings_missing_report": ("missing_pct", True),
    "minimum_nights_summary": ("mean_booked_ratio", False),
    "popularity_by_property_type": ("mean_booked_ratio", False),
    "popularity_by_room_type": ("mean_booked_ratio", False),
    "property_type_share": ("listings", True),
    "top_neighbourhoods": ("average_booked_pct", True),
    "top_neighbourhoods_by_ratio": ("mean_booked_ratio", True),
}


def _query(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def con_sf001():
    return duck(os.path.join(data_root(), "sf0.01"))


@pytest.fixture(scope="module")
def con_odd():
    return duck(os.path.join(data_root(), "odd"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, con_sf001, name):
    got = rows_of_spark(_query(name)(spark, sf001))
    want = rows_of_sql(con_sf001, oracle.query_sql(name))
    assert_same(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, con_odd, name):
    folder = os.path.join(data_root(), "odd")
    got = rows_of_spark(_query(name)(spark, folder))
    want = rows_of_sql(con_odd, oracle.query_sql(name))
    assert_same(got, want)


def test_every_sql_file_has_a_query():
    for name in NAMES:
        assert callable(_query(name))


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_row_order(spark, sf001, name):
    column, falls = ORDERS[name]
    values = [r[column] for r in _query(name)(spark, sf001).collect() if r[column] is not None]
    assert values == sorted(values, reverse=falls)
