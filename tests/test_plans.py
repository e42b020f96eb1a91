"""Plan properties: no Python evaluation in the queries, pruned scans for narrow queries."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans.calendar import occupancy, quality
from quarry.plans.listings import days, hosts, popularity, price, profiles
from quarry.plans.messages import etl, features, labels

QUERIES = [
    days.clean_listing_days, days.priced_days, days.listing_popularity,
    profiles.listings_missing_profile, profiles.constant_day_columns,
    price.price_by_property_type, price.daily_listings_by_property_type,
    price.property_type_share, price.dummy_levels, hosts.host_type_share,
    hosts.monthly_occupancy_by_host_type, hosts.host_price_density, hosts.host_price_describe,
    popularity.top_neighbourhoods, popularity.host_portfolio, popularity.minimum_nights_summary,
    occupancy.booking_streaks, occupancy.price_changes, occupancy.daily_occupancy,
    occupancy.approx_distinct_listings_daily, occupancy.approx_price_quantiles_by_neighbourhood,
    occupancy.calendar_coverage_gaps, quality.calendar_conflicts,
    etl.messages_etl, etl.label_value_audit, features.message_tokens, features.message_tfidf,
    features.message_ngram_counts, features.message_split, labels.label_cooccurrence,
    labels.top_terms_by_label,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_priced_days_prunes_listing_columns(spark, sf0001):
    plan = _plan(price.price_by_room_type(spark, sf0001))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans
    assert all("description" not in s and "amenities" not in s for s in scans)
    assert any("IsNotNull(price)" in line for line in plan.splitlines()
               if line.startswith("PushedFilters"))


def test_calendar_is_summed_up_before_its_join(spark, sf0001):
    plan = price.price_by_room_type(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    join = next(i for i, line in enumerate(plan.splitlines()) if "Join Inner" in line)
    assert any("Aggregate [listing_id" in line for line in plan.splitlines()[join:])
