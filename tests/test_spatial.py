"""Nearest neighbours against all pairs, and the merge of a newer scrape, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from quarry.operators.spatial import nearest_neighbours
from quarry.plans.calendar.updates import merge_scrape


def metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return math.floor(2 * 6371000 * math.asin(math.sqrt(min(h, 1))) + 0.5)


def test_nearest_neighbours(spark):
    """Clusters, one crowded place, both poles and both sides of the date line."""
    rng = random.Random(4)
    places = [(47.6 + rng.gauss(0, 0.01), -122.3 + rng.gauss(0, 0.01)) for _ in range(60)]
    places += [(47.61, -122.31)] * 30 + [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (0.0, 0.0)]
    places += [(rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.9, 180)) for _ in range(30)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    rows = [(i, *p, "a" if i % 5 else "b") for i, p in enumerate(places)]
    rows += [(900, 1.0, 1.0, "few"), (901, 1.0, 1.0, "few"), (902, 2.0, 1.0, "alone")]
    odd = [(903, None, 1.0, "a"), (904, 91.0, 1.0, "a"), (905, float("nan"), 1.0, "a"),
           (906, 1.0, 1.0, None)]
    want = set()
    for i, *place, kind in rows:
        near = sorted((metres(place, r[1:3]), r[0]) for r in rows if r[3] == kind and r[0] != i)
        want |= {(i, n + 1, other, far) for n, (far, other) in enumerate(near[:5])}
    table = spark.createDataFrame(rows + odd, "id long, latitude double, longitude double, kind string")
    got = [tuple(r) for r in nearest_neighbours(table, ["kind"], 5).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert nearest_neighbours(table.limit(0), ["kind"], 5).collect() == []


def test_scrape_replaces_a_listing_from_its_first_day(spark):
    day = lambda n: dt.date(2026, 5, n)
    table = lambda rows: spark.createDataFrame(rows, "listing_id long, date date, source string")
    calendar = table([(1, day(n), "stored") for n in (1, 1, 2, 3, 4, 5)]
                     + [(2, day(9), "stored"), (None, day(9), "stored"), (1, None, "stored")])
    scrape = table([(1, day(6), "scrape"), (1, day(3), "scrape"), (1, day(3), "scrape")])
    once = merge_scrape(calendar, scrape)
    kept = [(1, day(1), "stored"), (1, day(1), "stored"), (1, day(2), "stored"),
            (2, day(9), "stored"), (None, day(9), "stored"), (1, None, "stored")]
    rows = lambda df: sorted(map(str, map(tuple, df.collect())))
    assert rows(once) == sorted(map(str, kept + [tuple(r) for r in scrape.collect()]))
    assert rows(merge_scrape(once, scrape)) == rows(once)
    assert rows(merge_scrape(calendar, scrape.limit(0))) == rows(calendar)
