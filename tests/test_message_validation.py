"""Checks of messages and label strings on made-up rows."""

from __future__ import annotations

from quarry.plans.messages import quality
from quarry.session import fresh_work_path


def test_failing_rows_are_set_apart(spark):
    """All rows are invented for the test, the broken ones too."""
    messages = [(1, "water", None, "direct"), (1, "water", None, "direct"), (2, "???", None, "news"),
                (3, None, "eau", "direct"), (4, "tent", None, "direct"), (4, "tent", "x", "direct"),
                (5, "水", None, "direct"), (6, "٣", None, "social")]
    good = "relevant-1;power-outage-0"
    labels = [(1, good), (1, good), (2, good), (3, good + "\n"), (4, good), (4, "relevant-0;power-outage-0"),
              (6, "relevant-2;power-outage-0"), (9, "power-outage-0;relevant-1"), (6, None)]
    m = spark.createDataFrame(messages, "id long, message string, original string, genre string")
    c = spark.createDataFrame(labels, "id long, categories string")
    path = fresh_work_path(spark, "validation")
    counts = {r.check: r.rows for r in quality.validate_messages(m, c, path).collect()}
    assert counts == {"unlabelled_message": 1, "empty_message": 2, "conflicting_message": 2,
                      "unknown_message": 1, "conflicting_labels": 4, "bad_labels": 4}
    stored = spark.read.parquet(f"{path}/messages")
    kept = stored.where("passed = 'true'").select(m.columns).collect()
    assert sorted(map(tuple, kept)) == [messages[0], messages[1], messages[7]]
    failed = {r.id: r.failed_checks for r in stored.where("passed = 'false'").collect()}
    assert failed == {2: ["empty_message"], 3: ["empty_message"], 4: ["conflicting_message"],
                      5: ["unlabelled_message"]}
    assert spark.read.parquet(f"{path}/categories").where("passed = 'true'").count() == 3
