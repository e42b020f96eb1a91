"""Near-duplicate search holds no table whole on Spark's driver."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.llm import components, simhash
from quarry.llm.storage import stored


def test_buckets_are_not_broadcast(spark):
    nodes = spark.range(3000).select(F.xxhash64("id").alias("fingerprint"), F.col("id").alias("node"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    try:
        cells = simhash.bucket_cells(nodes)
        cells.collect()
        plan = cells._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    final = plan.split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in final and "Broadcast" not in final


def test_edges_have_a_known_size(spark, monkeypatch):
    """Broadcasts follow the size of a table, which Spark only guesses for rows made by Python."""
    joined = []
    monkeypatch.setattr(components, "stored", lambda df, name: joined.append(name) or stored(df, name))
    edges = spark.range(20).selectExpr("id as a", "id + 1 as b")
    found = components.connected_components(edges).collect()
    assert sorted(found) == [(i, 0) for i in range(21)]
    assert len(joined) > 2
