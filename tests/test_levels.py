"""The odds of levels against a plain gradient descent on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quarry.operators.levels import level_odds


def test_level_odds(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", "=", None]), rng.choice([1, 2, 30]), rng.random() ** 2)
            for _ in range(60)] + [("rare", 1, 1.0), ("a", 2, 0.0), ("a", 2, 0.0)]
    names = sorted({(t, r[t]) for r in rows for t in (0, 1)}, key=str)
    x = np.array([[*(r[t] == v for t, v in names), True] for r in rows], float)
    y, effects = np.array([r[2] for r in rows]), np.zeros(len(names) + 1)
    for _ in range(60_000):
        p = 1 / (1 + np.exp(-x @ effects))
        effects += 0.02 * (x.T @ (y - p) - np.append(effects[:-1], 0))
    table = spark.createDataFrame(rows + [("a", 1, None)], "kind string, size int, share double")
    got = {(r.trait, r.value): (r["rows"], r.odds_ratio)
           for r in level_odds(table, "share", ["kind", "size"]).collect()}
    assert len(got) == len(names)
    for (t, v), effect in zip(names, effects):
        n, odds = got[("kind", "size")[t], None if v is None else str(v)]
        assert n == sum(r[t] == v for r in rows) and odds == pytest.approx(math.exp(effect), rel=1e-6)


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_levels_without_any_difference(spark, share):
    table = spark.createDataFrame([("a", share), (None, share)], "kind string, share double")
    assert {tuple(r) for r in level_odds(table, "share", ["kind"]).collect()} == {
        ("kind", "a", 1, 1.0), ("kind", None, 1, 1.0)}
    assert level_odds(table.limit(0), "share", ["kind"]).collect() == []
