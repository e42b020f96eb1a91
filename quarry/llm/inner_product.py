"""Exact search for the largest inner products, with buckets of similar length.

No inner product exceeds the product of both lengths.  Vectors are therefore
dealt into lanes by length over the whole table.  Each query first meets the
longest vectors, and then only the lanes whose longest vector can still beat
the last of its best scores.

Within a lane, candidates are compared from the longest down, in buckets.  The
score a query must still beat, divided by its own length and the longest of a
bucket, is the cosine that a vector of the bucket must reach.  Above 1 the
bucket is passed over.  Where it is high, few vectors have a suitable share in
the query's largest coordinate, and only those are multiplied out; where it is
low, all that are long enough are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.vectors import EXACT_FLOATS, LOWEST, lengths, matrix
from quarry.sources.tables import read_table

BUCKET = 256
QUERY_BLOCK = 1024
MOST_IN_LANE = 1 << 16
#: From this cosine on, a coordinate tells more vectors apart than the length does.
HIGH_COSINE = 0.6
SLACK = 1e-9
#: Scores that a task gathers before it lets go of those that can't be among the best.
MOST_FOUND = 1 << 22


def _leading(q: np.ndarray, v: np.ndarray, score: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best different ``v`` of each ``q``, each with its best score, ties by ``v``."""
    order = np.lexsort([~score, v, q])  # ~score falls as score rises, and can't overflow
    q, v, score = q[order], v[order], score[order]
    fresh = np.ones(len(q), bool)
    fresh[1:] = (q[1:] != q[:-1]) | (v[1:] != v[:-1])
    q, v, score = q[fresh], v[fresh], score[fresh]
    order = np.lexsort([v, ~score, q])
    q, v, score = q[order], v[order], score[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], v[keep], score[keep]


def _best(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
          least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the ``k`` best ids of each query, ties by id.

    Scores below a query's ``least`` may be left out.
    """
    size = lengths(vectors)
    order = np.argsort(-size, kind="stable")
    vectors, ids, size = vectors[order], ids[order], size[order]
    reach = lengths(queries)
    if size.max(initial=0) * reach.max(initial=0) < EXACT_FLOATS:
        vectors, queries = vectors.astype(float), queries.astype(float)
    focus = np.abs(queries).argmax(1) if queries.shape[1] else np.zeros(len(queries), int)
    part = queries[np.arange(len(queries)), focus] / np.maximum(reach, SLACK) \
        if queries.shape[1] else np.zeros(len(queries))
    # Only the first vector of an id raises the score to beat, so that an id counts once there.
    repeated = np.ones(len(ids), bool)
    repeated[np.unique(ids, return_index=True)[1]] = False
    top = np.full((len(queries), k), LOWEST)
    found, gathered = [], 0
    for start in range(0, len(ids), BUCKET):
        block, length = vectors[start:start + BUCKET], size[start:start + BUCKET]
        needed = np.maximum(top[:, 0], least)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(needed > 0, needed / (reach * length[0]), -1)
        live = ~(cosine > 1 + SLACK)
        scores = np.full((len(queries), len(block)), LOWEST)
        wide = np.flatnonzero(live & (cosine < HIGH_COSINE))
        if len(wide):
            shortest = needed[wide].clip(0) / np.maximum(reach[wide], SLACK) * (1 - SLACK)
            long = int(np.searchsorted(-length, -shortest.min(), "right"))
            scores[wide, :long] = queries[wide] @ block[:long].T
        narrow = np.flatnonzero(live & (cosine >= HIGH_COSINE))
        if len(narrow):
            c, p = cosine[narrow].clip(0, 1), part[narrow]
            share = block[:, focus[narrow]].T / np.maximum(length, SLACK)
            room = np.sqrt((1 - p * p).clip(0) * (1 - c * c)) + 1e-6
            # Beyond the needed cosine the range only narrows towards the query's own share.
            fits = np.where(p[:, None] > 0, share >= (p * c - room)[:, None],
                            share <= (p * c + room)[:, None])
            q, v = np.nonzero(fits)
            scores[narrow[q], v] = np.einsum("ij,ij->i", queries[narrow[q]], block[v])
        scores[query_ids[:, None] == ids[start:start + BUCKET]] = LOWEST
        q, v = np.nonzero((scores >= needed[:, None]) & (scores > LOWEST))
        found.append((q, ids[start + v], scores[q, v]))
        gathered += len(q)
        if gathered > MOST_FOUND:
            found = [_leading(*(np.concatenate(side) for side in zip(*found)), k)]
            gathered = 0
        scores[:, repeated[start:start + BUCKET]] = LOWEST
        top = np.partition(np.concatenate([top, scores], 1), -k, axis=1)[:, -k:]
        top.sort(axis=1)
    q, v, score = _leading(*(np.concatenate(side) for side in zip(*found)), k)
    return query_ids[q], v, score


def by_length(vectors: DataFrame, lanes: int) -> tuple[DataFrame, list[float]]:
    """``vectors`` with a ``lane``, the longest in lane 0, and the greatest length in each lane.

    The list has one number for each lane, so for up to 65,536 vectors.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    table = stored(vectors.withColumn("length", length).repartitionByRange(
        lanes, F.desc("length"), "id").withColumn("lane", F.spark_partition_id()), "lanes")
    tops = {r["lane"]: r["top"] for r in table.groupBy("lane").agg(
        F.max("length").alias("top")).collect()}
    return table, [tops.get(lane, 0.0) for lane in range(max(tops, default=-1) + 1)]


def open_lanes(queries: DataFrame, tops: list[float], start: int) -> DataFrame:
    """A row for each query and each lane from ``start`` on that may hold a score of ``least``."""
    # Lengths only fall from lane to lane, so the lanes within reach are the first ones.
    reached = F.size(F.filter(F.lit(tops), lambda top: top * F.col("length") * (1 + SLACK)
                              >= F.col("least")))
    return queries.where(reached > start).select(
        "*", F.explode(F.sequence(F.lit(start), reached - 1)).alias("lane"))


def _met(vectors: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the ``k`` best ids in each lane for the queries sent there.

    A lane's queries come in blocks, and its vectors are copied to each block.
    """
    blocks = asked.groupBy("lane").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    blocks = stored(blocks, "query-blocks")
    left = vectors.join(blocks, "lane").select(
        "id", "vector", "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        .alias("block"))
    right = asked.join(blocks, "lane").select(
        "id", "vector", "least", "lane", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    cell = [F.size("vector").alias("width"), "lane", "block"]

    def run(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if len(candidates) and len(asking):
            columns = _best(matrix(candidates.column("vector")), candidates.column("id").to_numpy(),
                            matrix(asking.column("vector")), asking.column("id").to_numpy(),
                            asking.column("least").to_numpy(), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return left.groupBy(*cell).cogroup(right.groupBy(*cell)) \
        .applyInArrow(run, "query_id long, vec_id long, score long")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10,
                     id: str = "id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest inner products of each query.

    Both tables hold integer vectors, as arrays of longs; scores must fit a
    long.  A query isn't compared with the row of its own id, nor with
    vectors of another number of components.  Rows with a null id, a null
    vector or a null component take no part, a repeated id counts once with
    its best score, ties go to the smaller id, and a query with fewer than
    ``k`` candidates gets them all.

    The lanes' size and number grow alike until a lane is as large as a task
    should hold.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id).cast("long").alias("id"),
                         F.col(vector).cast("array<long>").alias("vector")) \
            .where("id is not null and vector is not null and not exists(vector, x -> x is null)")

    vectors = usable(vectors)
    rows = vectors.count()
    lanes = math.ceil(rows / min(MOST_IN_LANE, 10 * math.isqrt(rows) + 1)) or 1
    # Copies of a row would all meet in one lane.
    vectors, tops = by_length(vectors.dropDuplicates(), lanes)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    queries = usable(queries).withColumn("length", length)

    first = stored(_met(vectors, queries.withColumns(
        {"least": F.lit(LOWEST), "lane": F.lit(0)}), k), "longest")
    last = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("least"))
    waiting = queries.join(last, "id", "left").withColumn(
        "least", F.coalesce("least", F.lit(LOWEST)))
    found = first.union(_met(vectors, stored(open_lanes(waiting, tops, 1), "open-lanes"), k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, by integer inner product."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    vectors = read_table(spark, folder, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return largest_products(vectors, vectors.where("id % 100 = 0"))
