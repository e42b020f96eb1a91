"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for each node with an edge; a component is named by its smallest node.

    Alternates two star steps until nothing changes.  In the first, a node's
    larger neighbours move to its smallest neighbour; in the second, its
    smaller ones do.  Every step keeps the components, and the edges end as
    stars around the smallest nodes after a number of rounds that grows with
    the logarithm of the graph.  Hot nodes cost one partial minimum per task,
    and the joins can be split.  Edges are stored after each round, so lost
    executors cost no more than a round, and Spark knows their size: it
    broadcasts the edges of small graphs only.
    """
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u > v").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.join(least, "u").where("v > u and v > m").select(F.col("v").alias("u"),
                                                          F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        near = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"),
                                                            F.col("m").alias("v"))
        edges = stored(near.union(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
