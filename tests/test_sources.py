"""Sources and sinks: CSV with quoted line breaks, table round trip, wide pivots."""

from __future__ import annotations

import os
import tempfile

from quarry.operators.aggregate import pivot_agg
from quarry.operators.projection import recode_values
from quarry.sources.tables import csv_scan, read_table, table_scan, table_sink


def test_csv_quotes_line_breaks_and_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "messages.csv")
    # Made-up rows for the test: a quoted comma, a quoted line break, doubled quotes, N/A.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,message,genre\n')
        fh.write('1,"water, food",direct\n')
        fh.write('2,"first line\nsecond line",news\n')
        fh.write('3,"she said ""help""",N/A\n')
    rows = {r["id"]: r for r in csv_scan(spark, path).collect()}
    assert len(rows) == 3
    assert rows["1"]["message"] == "water, food"
    assert rows["2"]["message"] == "first line\nsecond line"
    assert rows["3"]["message"] == 'she said "help"'
    assert rows["3"]["genre"] is None


def test_table_round_trip(spark, sf0001):
    cats = read_table(spark, sf0001, "categories")
    target = tempfile.mkdtemp(prefix="sink-") + "/categories"
    table_sink(cats, target)
    table_sink(cats, target)
    back = table_scan(spark, target)
    assert back.schema == cats.schema
    assert back.exceptAll(cats).count() == 0 and cats.exceptAll(back).count() == 0


def test_pivot_two_levels_drops_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "t", "t", 10.0), (1, "t", "f", 20.0), (1, "f", "f", 30.0), (2, None, "f", 5.0),
         (None, "t", "t", 7.0)], "month int, host string, avail string, price double")
    df = recode_values(df, {"host": {"t": "superhost", "f": "regular"},
                            "avail": {"t": "free", "f": "booked"}})
    wide = pivot_agg(df, ["month"], ["host", "avail"], "price", "mean").collect()
    assert len(wide) == 1
    row = wide[0].asDict()
    assert row["month"] == 1 and row["superhost_free"] == 10.0
    assert row["superhost_booked"] == 20.0 and row["regular_booked"] == 30.0
    sizes = pivot_agg(df, ["month"], ["avail"], "price", "size", levels=["booked", "free"])
    got = {r["month"]: (r["booked"], r["free"]) for r in sizes.collect()}
    assert got[1] == (2, 1) and got[2] == (1, None)
