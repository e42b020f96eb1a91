"""Removes byte strings that occur earlier in the corpus, by suffix sorting.

A byte goes if a string of a fixed length that covers it also starts earlier:
in a document of smaller id, or before in the same one.  Sorting the suffixes
of the whole corpus would settle that, but few of them can matter:

- A document that is an exact copy needs no sorting.
- The smallest hash of the short groups inside a string is its anchor.  Equal
  strings have equal anchors, at the same distance from their start, so only
  text around anchors that occur twice is looked at.
- Of equal surroundings, all but the earliest are repeats as a whole.

What remains, the different surroundings of one anchor, is suffix-sorted from
the anchor on.  Two suffixes are compared by a binary search for their common
extension over prefix polynomial hashes, so a mergesort takes logarithmic
comparisons; the extensions found are then verified byte by byte.  Strings
that reach ``r`` bytes left of the anchor are equal if their suffixes share
the rest of the length and the ``r`` bytes before the anchor agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import _BYTE_VALUES, byte_hash, scramble, sliding_minimum, text_slices
from quarry.llm.passages import LAST_ID, _signed, _text_marks
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

LENGTH = 100
ANCHOR_BYTES = 30
#: Texts that a task remembers having returned.
MOST_SEEN = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Runs:
    """Runs of strings that have one anchor, in a slice of texts.

    ``low`` and ``high`` are the first and last start, ``at`` is where the
    anchor lies, and ``of`` numbers the text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        group = min(ANCHOR_BYTES, length)
        self.hashes = byte_hash(data)
        grams = self.hashes.every(group)
        places = np.arange(len(grams), dtype=np.uint64)
        # The place in the low bits makes the leftmost of equal groups the smallest.
        least = sliding_minimum(grams >> np.uint64(32) << np.uint64(32) | places,
                                length - group + 1)
        of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts = np.flatnonzero(of[:len(least)] == of[length - 1:]) if len(least) \
            else np.zeros(0, np.int64)
        at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begin = np.flatnonzero(np.diff(at, prepend=-1) | (np.diff(starts, prepend=-2) != 1))
        self.low, self.at = starts[begin], at[begin]
        self.high = starts[np.append(begin[1:], len(starts)) - 1] if len(starts) else starts
        self.of, self.anchor = of[self.low], grams[self.at]


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, last, data, offsets in text_slices(batch.column("text")):
                runs = _Runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first:last][runs.of]),
                                                  _signed(runs.anchor)], ["key", "anchor"])

    return run


def _surroundings(length: int, with_text: bool):
    """Where each run with a shared anchor is, and a hash of its text and the anchor's place in it.

    With text, the anchor, its place and the text itself come along, and a
    text that the task has returned for an earlier place isn't repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[int, int]] = {}
        for batch in batches:
            keys, marks = batch.column("key").to_numpy(), _text_marks(batch.column("text"))
            for first, last, data, offsets in text_slices(batch.column("text")):
                runs = _Runs(data, offsets, length)
                part = batch.column("anchors").slice(first, last - first)
                of = np.repeat(np.arange(last - first), part.value_lengths().to_numpy())
                hit = np.flatnonzero(np.isin(
                    runs.anchor ^ runs.of.astype(np.uint64) * _STEP,
                    part.flatten().to_numpy().view(np.uint64) ^ of.astype(np.uint64) * _STEP))
                low, high, at, of = (x[hit] for x in (runs.low, runs.high, runs.at, runs.of))
                size = high + length - low
                own = scramble(runs.hashes(low, low + size) + (at - low).astype(np.uint64))
                key, place = keys[first:last][of], (marks[first:last][of] << 32) + low - offsets[of]
                if not with_text:
                    yield pa.RecordBatch.from_arrays(
                        [_signed(own), pa.array(key), pa.array(place), pa.array(size)],
                        ["hash", "key", "place", "size"])
                    continue
                if len(seen) > MOST_SEEN:
                    seen.clear()
                new = []
                for i, (h, *where) in enumerate(zip(own.tolist(), key.tolist(), place.tolist())):
                    if h not in seen or where < seen[h]:
                        seen[h] = where
                        new.append(i)
                low, size, at = low[new], size[new], at[new]
                ends = np.cumsum(size)
                take = np.repeat(low - ends + size, size) + np.arange(size.sum())
                text = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(new), [None, pa.py_buffer(np.append(0, ends)),
                                                  pa.py_buffer(data[take])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[new]), pa.array(place[new]), _signed(runs.anchor[hit][new]),
                     pa.array((at - low).astype(np.int32)), text.cast(pa.binary())],
                    ["key", "place", "anchor", "before", "text"])

    return run


def suffix_order(texts: list[bytes]) -> list[int]:
    """Sort texts by mergesort; each comparison finds the common extension by binary search."""
    longest = max(map(len, texts))
    prefix = []
    for text in texts:
        sums, total = [0], 0
        for value in _BYTE_VALUES[np.frombuffer(text, np.uint8)].tolist():
            total = (total * 0x9E3779B97F4A7C15 + value) & 0xFFFFFFFFFFFFFFFF
            sums.append(total)
        prefix.append(sums)

    def compare(a: int, b: int) -> int:
        one, other = prefix[a], prefix[b]
        same, beyond = 0, min(len(one), len(other), longest + 1)
        while beyond - same > 1:
            middle = (same + beyond) // 2
            if one[middle] == other[middle]:
                same = middle
            else:
                beyond = middle
        x, y = texts[a][same:same + 1], texts[b][same:same + 1]
        return (x > y) - (x < y)

    return sorted(range(len(texts)), key=cmp_to_key(compare))


def earlier_strings(anchors: np.ndarray, keys: np.ndarray, places: np.ndarray,
                    before: np.ndarray, texts: list[bytes], length: int
                    ) -> tuple[np.ndarray, np.ndarray]:
    """(row, start in its text) of each string that an earlier row has; rows come by anchor."""
    bounds = np.flatnonzero(np.diff(anchors, prepend=anchors[0] - 1, append=anchors[-1] - 1))
    order = np.concatenate([
        a + np.array(suffix_order([t[b:] for t, b in zip(texts[a:z], before[a:z])]))
        if z - a > 1 else np.array([a]) for a, z in zip(bounds[:-1], bounds[1:])])
    anchors, keys, places, before = (x[order] for x in (anchors, keys, places, before))
    size = np.array([len(texts[i]) for i in order])
    data = np.frombuffer(b"".join(texts[i] for i in order) + bytes(length), np.uint8)
    begin = np.cumsum(size) - size
    # How far each suffix agrees with the one above it, byte by byte.
    agree = np.zeros(len(order), np.int64)
    alive = np.append(False, anchors[1:] == anchors[:-1])
    room = size - before
    for n in range(length):
        rows = np.flatnonzero(alive)
        go = (n < room[rows]) & (n < room[rows - 1]) & (
            data[begin[rows] + before[rows] + n] == data[begin[rows - 1] + before[rows - 1] + n])
        alive[rows[~go]] = False
        agree[rows[go]] = n + 1
    rank = np.empty(len(order), np.int64)
    rank[np.lexsort([places, keys])] = np.arange(len(order))
    left, found = np.zeros(len(order), np.uint64), []
    for r in range(int(before.max()) + 1):
        if r:
            left = left * _STEP + _BYTE_VALUES[data[np.maximum(begin + before - r, 0)]]
        rows = np.flatnonzero((r <= before) & (before - r + length <= size))
        block = np.cumsum(agree < length - r)[rows]
        by = np.lexsort([rank[rows], left[rows], block])
        rows, block = rows[by], block[by]
        again = np.flatnonzero((block[1:] == block[:-1])
                               & (left[rows[1:]] == left[rows[:-1]])) + 1
        found.append((order[rows[again]], before[rows[again]] - r))
    return tuple(np.concatenate(side) for side in zip(*found))


def _sorted_repeats(length: int):
    """Intervals of repeated strings among rows that come sorted by anchor."""
    names = ["anchor", "key", "place", "before"]

    def intervals(table: pa.Table) -> pa.RecordBatch:
        columns = [table.column(c).to_numpy() for c in names]
        row, start = earlier_strings(*columns, table.column("text").to_pylist(), length)
        by = np.lexsort([start, row])
        row, start = row[by], start[by]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(row)) - 1 if len(row) else begin
        size = start[end] - start[begin] + length
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[1][row[begin]]), pa.array(columns[2][row[begin]] + start[begin]),
             pa.array(size.astype(np.int64))], ["key", "place", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if cut:
                yield intervals(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and len(rest):
            yield intervals(rest)

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, marks = batch.column("key"), _text_marks(batch.column("text"))
            copied, found = batch.column("copied").to_pylist(), batch.column("found")
            for first, last, data, offsets in text_slices(batch.column("text")):
                n, part = last - first, found.slice(first, last - first)
                of = np.repeat(np.arange(n), part.value_lengths().fill_null(0).to_numpy())
                place, size = (part.flatten().field(c).to_numpy() for c in ("place", "size"))
                own = place >> 32 == marks[first:last][of]
                start = offsets[of[own]] + (place[own] & 0xFFFFFFFF)
                whole = np.flatnonzero(np.array(copied[first:last], bool)
                                       & (np.diff(offsets) >= length))
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, np.append(start, offsets[whole]), 1)
                np.add.at(edges, np.append(start + size[own], offsets[whole + 1]), -1)
                gone = np.cumsum(edges)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = offsets[:-1][offsets[:-1] < len(data)]
                opens[inner] = gone[inner]
                count = lambda marked: pa.array(np.diff(
                    np.concatenate([[0], np.cumsum(marked)])[offsets]).astype(np.int64))
                kept = data[~gone]
                ends = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int64)
                left = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(kept)])
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, n), left.cast(pa.binary()), pa.array(np.diff(offsets)),
                     count(gone), count(opens)],
                    ["key", "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def remove_repeated_strings(docs: DataFrame, id: str = "doc_id", text: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) of every row; ``kept`` holds the bytes that stay.

    Strings are ``length`` bytes of one text in UTF-8 and are judged on the
    texts as given.  Overlaps count, so a long run of one byte keeps only its
    first ``length`` bytes.  ``n_spans`` counts the maximal removed runs.

    Null text is empty text.  Repeated rows are one document and get equal
    results; a null id comes after all others.
    """
    key = F.coalesce(F.col(id).cast("long"), F.lit(LAST_ID)).alias("key")
    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = texts.where(F.octet_length("text") >= length).select("key", F.md5("text").alias("sum"))
    # What is joined back is stored first: Spark can then split the join on a text or string that
    # very many documents share, which it can't while one side is still being aggregated.
    firsts = stored(whole.groupBy("sum").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                    .where("first < last"), "copied-texts")
    copies = whole.join(firsts, "sum").where("key > first").groupBy("key") \
        .agg(F.collect_set("sum").alias("sums"))
    marked = texts.join(copies, "key", "left").select("key", "text", F.coalesce(
        F.array_contains("sums", F.md5("text")), F.lit(False)).alias("copied"))
    new = marked.where("not copied").select("key", "text")

    anchors = new.mapInArrow(_anchors(length), "key long, anchor long")
    twice = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"),
                   "repeated-anchors")
    shared = anchors.join(twice, "anchor").groupBy("key") \
        .agg(F.collect_set("anchor").alias("anchors"))
    near = new.join(shared, "key")
    runs = near.mapInArrow(_surroundings(length, False),
                           "hash long, key long, place long, size long")
    earliest = stored(runs.groupBy("hash").agg(F.min(F.struct("key", "place")).alias("first"),
                                               F.count("*").alias("n")).where("n > 1"),
                      "repeated-surroundings")
    copied = runs.join(earliest, "hash").where(F.struct("key", "place") != F.col("first")) \
        .select("key", "place", "size")
    sorted_ = near.mapInArrow(_surroundings(length, True), (
        "key long, place long, anchor long, before int, text binary")) \
        .repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(_sorted_repeats(length), "key long, place long, size long")
    found = copied.union(sorted_).groupBy("key") \
        .agg(F.collect_list(F.struct("place", "size")).alias("found"))
    cut = marked.join(found, "key", "left").mapInArrow(
        _cut(length), "key long, kept binary, n_bytes long, n_removed long, n_spans long")
    return cut.select(F.nullif("key", F.lit(LAST_ID)).alias(id), "kept", "n_bytes", "n_removed",
                      "n_spans")


def deduplicate_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts of every document before and after, and a checksum of the bytes that stay."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
