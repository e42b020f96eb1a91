"""SimHash near-duplicates by covering locality-sensitive hashing.

A fingerprint has one bit per bit position of the shingle hashes: 1 if more
than half of them have it.  To find all fingerprints within a bit distance
``r``, the bit positions are spread over the non-zero vectors of ``r + 1``
bits; table ``v`` keeps the positions whose vector has an odd number of bits
in common with ``v``.  For any ``r`` differing positions some non-zero ``v``
is even with all of their vectors, so that table hides every difference:
each pair within the distance meets in a bucket, without exception.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.components import connected_components
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 1024


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text's lower-cased word shingles, as a signed integer."""
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    columns = [split[i:] for i in range(min(words, len(split)))]
    pattern = b" ".join([b"%b"] * len(columns))
    hashes = np.array([xxh64_intdigest(pattern % shingle, SEED) for shingle in zip(*columns)],
                      ">u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(x.as_py(), words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.int64())],
                                             ["id", "fingerprint"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")) \
        .mapInArrow(run, "id long, fingerprint long")


def covering_masks(bits: int) -> list[int]:
    """The signed 64-bit masks of the tables that cover every difference of up to ``bits`` bits."""
    vectors = [1 + i % ((1 << bits + 1) - 1) for i in range(64)]
    masks = (sum(((v & w).bit_count() & 1) << i for i, w in enumerate(vectors))
             for v in range(1, 1 << bits + 1))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _linked(prints: np.ndarray, nodes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what is linked within one bucket, fewer than its members."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= bits
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label, len(prints)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return nodes[moved], nodes[label[moved]]


def _bucket_edges(bits: int):
    """Edges of rows that come sorted by bucket."""
    def edges(cells: np.ndarray, prints: np.ndarray, nodes: np.ndarray):
        starts = np.flatnonzero(np.append(True, (cells[1:] != cells[:-1]).any(1)))
        sizes = np.diff(np.append(starts, len(cells)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= bits]
        found = [(nodes[two], nodes[two + 1])]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.append(_linked(prints[s:s + n], nodes[s:s + n], bits))
        a, b = (np.concatenate(side) for side in zip(*found))
        pairs = np.unique(np.column_stack([a, b]), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                          ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows])
            cells = rows[:, :3]
            cut = len(rows) - int(np.argmax((cells[::-1] != cells[-1]).any(1))) \
                if len(rows) and (cells != cells[-1]).any() else 0
            if cut:
                yield edges(cells[:cut], rows[:cut, 3].astype(np.uint64), rows[:cut, 4])
            rest = rows[cut:]
        if rest is not None and len(rest):
            yield edges(rest[:, :3], rest[:, 3].astype(np.uint64), rest[:, 4])

    return run


def bucket_cells(nodes: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """The nodes of each bucket that holds several, once per pair of blocks they take part in."""
    tables = F.array(*(F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(
        F.lit(m)).alias("k")) for t, m in enumerate(covering_masks(bits))))
    rows = nodes.select("fingerprint", "node", F.inline(tables))
    crowded = rows.groupBy("t", "k").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    # Spark takes the rows for no larger than the nodes they repeat, and would broadcast them all.
    return rows.join(crowded.hint("merge"), ["t", "k"]) \
        .select("t", "k", "fingerprint", "node", own.alias("own"), other) \
        .select("k", F.col("t").cast("long").alias("t"),
                (F.least("own", "other").cast("long") * (1 << 31)
                 + F.greatest("own", "other")).alias("cell"), "fingerprint", "node")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component): texts linked, directly or in steps, share a component.

    Fingerprints are linked when at most ``bits`` bits differ; a component is
    named by its smallest id.  Texts without words, and null, have
    fingerprint 0 and are linked like any other.  Rows with a null id are
    returned with their fingerprint and the component they belong to, but
    never name it: a component of null ids alone is null.  Every input row
    gives one output row.

    Equal fingerprints meet first, in a grouped minimum, so a mass of copies
    is one node afterwards.  Buckets of many different fingerprints are cut
    into blocks, and each pair of blocks is compared in a place of its own.
    """
    prints = stored(fingerprints(docs, id, text, words), "fingerprints")
    # A component of null ids alone still needs a node; no id lies beyond the largest long.
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    nodes = stored(nodes.select("fingerprint", F.coalesce(
        "first", F.lit((1 << 63) - 1)).alias("node")), "nodes")
    cells = bucket_cells(nodes, bits)
    edges = cells.repartition("k", "t", "cell").sortWithinPartitions("k", "t", "cell") \
        .mapInArrow(_bucket_edges(bits), "a long, b long")
    parts_of = connected_components(edges)
    named = nodes.join(parts_of, "node", "left").select(
        "fingerprint", F.nullif(F.coalesce("component", "node"), F.lit((1 << 63) - 1))
        .alias("component"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def hex_digits(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is linked to, itself included."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        hex_digits(F.col("fingerprint")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
