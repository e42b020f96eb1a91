"""Small table and column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.columns import date_parts, drop_last_chars, last_char_int, split_part
from quarry.operators import aggregate, profile, projection


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_projections_and_filters(spark):
    df = spark.createDataFrame([(1, "a", 2.0, None), (2, None, None, "x"), (1, "a", 2.0, None)],
                               "k int, s string, v double, w string")
    assert projection.select_positions(df, [2, 0]).columns == ["v", "k"]
    assert projection.select_numeric(df, exclude=["k"]).columns == ["v"]
    assert rows(projection.filter_isin(df, "s", ["a"])) == [(1, "a", 2.0, None)] * 2
    assert projection.drop_null_rows(df, ["s", "v"]).count() == 2
    assert (2, "?", 0.0, "x") in rows(projection.fill_nulls(df, {"s": "?", "v": 0.0}))
    assert profile.drop_duplicates(df).count() == 2
    split, labels = projection.feature_label_split(df, "s", 2, key="k")
    assert split.columns == ["k", "s", "v", "w"] and labels == ["v", "w"]


def test_grouped_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, 5)], "k string, v int")
    assert rows(aggregate.group_nunique(df, ["k"], "v")) == [("a", 1)]
    assert rows(aggregate.group_size(df, ["k"])) == [("a", 3)]
    assert rows(aggregate.distinct_values(df, "k")) == [("a",), (None,)]

    def span(c):
        return F.max(c) - F.min(c)

    wide = aggregate.group_multi_agg(df, ["k"], ["v"], ["max", span])
    assert wide.columns == ["k", "max_v", "span_v"] and rows(wide) == [("a", 1, 0)]
    assert aggregate.distinct_count_with_null(df, "k").first()[0] == 2
    assert aggregate.distinct_count_with_null(df.limit(0), "k").first()[0] == 0


def test_pieces_of_text_and_dates(spark):
    df = spark.createDataFrame([("a.b-1", dt.date(2026, 3, 9))], "s string, d date")
    got = df.select(split_part("s", ".", 1), split_part("s", ".", 2), drop_last_chars("s", 2),
                    last_char_int("s"), last_char_int(F.lit("x")), *date_parts("d")).first()
    assert tuple(got) == ("b-1", None, "a.b", 1, None, 2026, 3)
