"""Hard negatives for contrastive training, from blocks of vectors along a Hilbert curve.

An anchor's positives are the vectors of its label nearest to it.  Its hard
negatives are vectors of other labels that score nearly as high as a positive,
but not higher.  Each positive so gives a window of scores to search.

Candidates are stored in blocks in the order of a Hilbert curve, so that a
block holds neighbours.  A block's zone map is the least and greatest value of
each dimension.  With interval arithmetic it bounds the scores in the block,
and only blocks that may hold a row of some window are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.vectors import LOWEST, exact_products, leading, matrix

BLOCK_ROWS = 1024
#: Anchors that are searched together, and blocks and zone maps that meet them in one task.
GROUP_ANCHORS = 1024
TASK_BLOCKS = 16
TASK_ZONES = 8192
#: The curve runs through the dimensions that vary most.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
ROUNDING = 1e-9
_BLOCK = ("block long, width int, label long, rows long, low array<long>, high array<long>, "
          "ids array<long>, vectors array<long>")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrorings of each finer level
        low = (1 << level) - 1
        for i in range(len(x)):
            far = x[i] >> level & 1 == 1
            swap = np.where(far, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(far, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):  # neighbouring cells differ in one bit of a Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x ^ turn:
            index = index << 1 | row >> level & 1
    return index


def _along_curve(vectors: DataFrame) -> DataFrame:
    """Add ``curve``, each vector's position on a Hilbert curve scaled to the data."""
    spread = vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i") \
        .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("wide")) \
        .orderBy(F.desc("wide"), "i").limit(CURVE_DIMENSIONS).collect()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths())
            width = np.diff(ends, prepend=0)
            cells = np.zeros((len(batch), max(1, len(spread))), np.int64)
            for column, s in enumerate(spread):
                there = width > s.i  # shorter vectors lie at the edge
                part = (flat[(ends - width)[there] + s.i] - float(s.low)) / max(1, s.high - s.low)
                cells[there, column] = part * ((1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(hilbert_index(cells, CURVE_BITS))],
                [*batch.schema.names, "curve"])

    return vectors.mapInArrow(
        run, "id long, label long, vector array<long>, width int, curve long")


def _blocks(along: DataFrame, rows: int) -> DataFrame:
    """Blocks of vectors of one label, in curve order, with their zone maps."""
    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, values.size], pa.array(values.ravel(), pa.int64()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            kind = np.stack([batch.column(c).to_numpy() for c in ("width", "label")])
            edges = np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(0)) + 1
            for start, end in zip([0, *edges], [*edges, len(batch)]):
                for first in range(start, end, BLOCK_ROWS):
                    part = batch.slice(first, min(BLOCK_ROWS, end - first))
                    x = matrix(part.column("vector"))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number]), pa.array([x.shape[1]], pa.int32()),
                        part.column("label")[:1], pa.array([len(x)]), lists(x.min(0)),
                        lists(x.max(0)), lists(part.column("id").to_numpy()), lists(x)],
                        [field.split()[0] for field in _BLOCK.split(", ")])
                    number += 1

    order = ["width", "label", "curve", "id"]
    return stored(along.repartitionByRange(math.ceil(rows / (8 * BLOCK_ROWS)) or 1, *order)
                  .sortWithinPartitions(*order).mapInArrow(cut, _BLOCK), "vector-blocks")


def _windows(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor's windows; missing windows are empty ones."""
    sizes = asked.column("least").combine_chunks().value_lengths().to_numpy()
    there = np.arange(sizes.max(initial=0)) < sizes[:, None]
    least, most = np.ones(there.shape, np.int64), np.zeros(there.shape, np.int64)
    least[there] = asked.column("least").combine_chunks().flatten()
    most[there] = asked.column("most").combine_chunks().flatten()
    return least, most


def _needed(asked: pa.Table, zones: pa.Table, same: bool, k: int) -> np.ndarray:
    """Whether each block may hold one of the ``k`` best rows of each anchor's windows."""
    x, low, high = (matrix(c).astype(float) for c in
                    (asked.column("vector"), zones.column("low"), zones.column("high")))
    up, down = x.clip(0), x.clip(None, 0)
    error = ROUNDING * (np.abs(x) @ np.maximum(np.abs(low), np.abs(high)).T)
    top, bottom = up @ high.T + down @ low.T + error, up @ low.T + down @ high.T - error
    fits = (asked.column("label").to_numpy()[:, None] == zones.column("label").to_numpy()) == same
    enough = fits & (zones.column("rows").to_numpy() > k)  # one of the rows may be the anchor
    needed = np.zeros_like(fits)
    for least, most in zip(*(side.T[:, :, None].astype(float) for side in _windows(asked))):
        # A block that lies in the window as a whole leaves no room below its least score.
        sure = np.where(enough & (bottom >= least) & (top <= most), bottom, -np.inf)
        needed |= fits & (bottom <= most) & (top >= np.maximum(
            least, sure.max(1, initial=-np.inf, keepdims=True)))
    return needed


def _search(asked: pa.Table, blocks: pa.Table, same: bool, k: int) -> pa.Table:
    """(anchor, window, id, score) of the ``k`` best rows of each window in these blocks."""
    found = [np.zeros(0, np.int64)] * 3
    least, most = _windows(asked)
    anchors, count = asked.column("id").to_numpy(), max(1, least.shape[1])
    if len(asked) and len(blocks):
        x, needed = matrix(asked.column("vector")), _needed(asked, blocks, same, k)
        for i in range(len(blocks)):
            live = np.flatnonzero(needed[:, i])
            ids = blocks.column("ids")[i].values.to_numpy()
            scores = exact_products(x[live], blocks.column("vectors")[i].values.to_numpy()
                                    .reshape(len(ids), -1))
            other = anchors[live, None] != ids
            for w in range(least.shape[1]):
                fits = other & (scores >= least[live, w, None]) & (scores <= most[live, w, None])
                if len(ids) > k:
                    kth = np.partition(np.where(fits, scores, LOWEST), -k, axis=1)[:, -k, None]
                    fits &= scores >= kth
                a, v = np.nonzero(fits)
                new = live[a] * count + w, ids[v], scores[a, v]
                found = [np.concatenate(both) for both in zip(found, new)]
            found = list(leading(*found, k))
            full = np.flatnonzero(np.bincount(found[0], minlength=least.size) == k)
            last = found[2][np.searchsorted(found[0], full, "right") - 1]
            least.flat[full] = np.maximum(least.flat[full], last)
    return pa.table({"anchor_id": anchors[found[0] // count],
                     "window": (found[0] % count).astype(np.int32), "id": found[1],
                     "score": found[2]})


def _each(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _best_in_windows(asked: DataFrame, groups: int, blocks: DataFrame, same: bool,
                     k: int) -> DataFrame:
    """(anchor_id, window, id, score, rank) of the ``k`` best rows in each anchor's windows.

    ``asked`` has the arrays ``least`` and ``most`` with the windows.  Only rows of
    the anchor's label take part, or only those of others.
    """
    total = blocks.count()
    lanes, tasks = math.ceil(total / TASK_ZONES) or 1, math.ceil(total / TASK_BLOCKS) or 1
    place = F.xxhash64("block")
    cell = ["width", "group", "lane"]

    def choose(anchors: pa.Table, zones: pa.Table) -> pa.Table:
        chosen = _needed(anchors, zones, same, k).any(0) if len(anchors) and len(zones) else []
        chosen = np.flatnonzero(chosen)
        return pa.table({"group": pa.array(zones.column("group").to_numpy()[chosen], pa.int32()),
                         "block": pa.array(zones.column("block").to_numpy()[chosen], pa.int64())})

    zones = blocks.drop("ids", "vectors").select(
        "*", F.pmod(place, F.lit(lanes)).cast("int").alias("lane"), _each(groups).alias("group"))
    chosen = asked.select("*", _each(lanes).alias("lane")).groupBy(*cell) \
        .cogroup(zones.groupBy(*cell)).applyInArrow(choose, "group int, block long")
    read = stored(chosen, "chosen-blocks").join(blocks, "block").withColumn(
        "lane", F.pmod(place, F.lit(tasks)).cast("int"))
    found = asked.select("*", _each(tasks).alias("lane")).groupBy(*cell) \
        .cogroup(read.groupBy(*cell)).applyInArrow(
            lambda a, b: _search(a, b, same, k),
            "anchor_id long, window int, id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has an ``id``, a ``label`` and an integer ``vector``; ``anchors``
    is an SQL condition on them.  Scores are inner products and must fit a
    long; higher ones come first, ties by smaller id.  An anchor's positives
    are its first ``positives`` other rows of the same label.  For each, the
    first ``negatives`` rows of other labels are returned that score from
    ``percent`` percent of the positive's score up to that score.

    Rows with a null id, label, vector or component take no part, and vectors
    of different length never meet.  Of rows that repeat an id, that with the
    smallest label, then vector, counts.  Anchors without positives or without
    negatives in a window have no rows for it.
    """
    usable = vectors.selectExpr("cast(id as long) id", "cast(label as long) label",
                                "cast(vector as array<long>) vector") \
        .where("id is not null and label is not null and vector is not null "
               "and not exists(vector, x -> x is null)") \
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")) \
        .selectExpr("id", "row.label", "row.vector", "size(row.vector) width")
    usable = stored(usable, "usable-vectors")
    along = stored(_along_curve(usable), "curve")
    blocks = _blocks(along, along.count())
    chosen = along.where(anchors)
    chosen = stored(chosen.repartitionByRange(
        math.ceil(chosen.count() / GROUP_ANCHORS) or 1, "width", "curve", "id").select(
        "id", "label", "vector", "width", F.spark_partition_id().alias("group")), "anchors")
    groups = (chosen.agg(F.max("group")).first()[0] or 0) + 1

    everything = chosen.selectExpr("*", f"array({LOWEST + 1}L) least", f"array({-LOWEST - 1}L) most")
    found = stored(_best_in_windows(everything, groups, blocks, True, positives), "positives")
    # The least score of a window is percent / 100 of the positive's, rounded up.
    rest = "pmod(score, 100)"
    windows = found.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(
        F.struct("rank", F.expr(f"(score - {rest}) div 100 * {percent} "
                                f"+ ({rest} * {percent} + 99) div 100").alias("least"),
                 F.col("score").alias("most")))).alias("w")) \
        .selectExpr("id", "w.least", "w.most")
    near = _best_in_windows(chosen.join(windows, "id"), groups, blocks, False, negatives)
    return near.select("anchor_id", (F.col("window") + 1).alias("place"), "rank",
                       F.col("id").alias("negative_id"), F.col("score").alias("negative_score")) \
        .join(found.select("anchor_id", F.col("rank").alias("place"),
                           F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score")), ["anchor_id", "place"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                "negative_score")


def mine_embeddings(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth of the labelled, finite embeddings, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return mine_negatives(embeddings.where(finite).select(
        F.col("vec_id").alias("id"), "label", F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")),
        "id % 100 = 0")
