"""Removes passages that repeat across documents.

Every window of a fixed number of words has a Rabin-Karp hash.  Windows are
counted by hash in Spark; one that also starts in an earlier document is
repeated, and overlapping repeated windows merge into maximal intervals,
which are cut out.

Most windows are unique, and a cheap test spares them the count.  A window's
anchor is the smallest hash of the shorter word groups inside it.  Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so
there are few anchors, and a window whose anchor no other document has is
unique for certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import (
    PrefixHash,
    byte_hash,
    scramble,
    sliding_minimum,
    text_array,
    text_slices,
    word_spans,
)
from quarry.llm.storage import stored
from quarry.sources.tables import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
LAST_ID = (1 << 63) - 1


class _Words:
    """The words of a slice of texts with the hash and anchor of each window."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.starts, self.ends, self.text = word_spans(data, offsets)
        words = PrefixHash(byte_hash(data)(self.starts, self.ends))
        group = min(ANCHOR_WORDS, window)
        least = sliding_minimum(scramble(words.every(group)), window - group + 1)
        whole = self.text[:len(least)] == self.text[window - 1:] if len(least) \
            else np.zeros(0, bool)
        self.first = np.flatnonzero(whole)
        self.of = self.text[self.first]
        self.anchors = least[whole]
        self.windows = words.every(window)[whole]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, last, data, offsets in text_slices(batch.column("text")):
                w = _Words(data, offsets, window)
                new = np.ones(len(w.of), bool)
                new[1:] = (w.anchors[1:] != w.anchors[:-1]) | (w.of[1:] != w.of[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first:last][w.of[new]]), _signed(w.anchors[new])],
                    ["key", "anchor"])

    return run


def _text_marks(column: pa.Array) -> np.ndarray:
    """A number below 2**31 for each text, to tell texts of one id apart."""
    marks = []
    for _, _, data, offsets in text_slices(column):
        marks.append(byte_hash(data)(offsets[:-1], offsets[1:]) >> np.uint64(33))
    return np.concatenate(marks).astype(np.int64) if marks else np.zeros(0, np.int64)


def _windows(window: int):
    """Hash, key and place of the windows with a shared anchor; a place holds its text's mark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, marks = batch.column("key").to_numpy(), _text_marks(batch.column("text"))
            shared = batch.column("anchors")
            for first, last, data, offsets in text_slices(batch.column("text")):
                w = _Words(data, offsets, window)
                part = shared.slice(first, last - first)
                of = np.repeat(np.arange(last - first), part.value_lengths().to_numpy())
                known = part.flatten().to_numpy().view(np.uint64)
                text = np.uint64(0x9E3779B97F4A7C15)
                hit = np.isin(w.anchors ^ w.of.astype(np.uint64) * text,
                              known ^ of.astype(np.uint64) * text)
                begins = np.searchsorted(w.text, np.arange(last - first))
                place = (marks[first:last][w.of] << 32) + w.first - begins[w.of]
                for part in np.array_split(np.flatnonzero(hit), hit.sum() // 100_000 + 1):
                    yield pa.RecordBatch.from_arrays(
                        [_signed(w.windows[part]), pa.array(keys[first:last][w.of[part]]),
                         pa.array(place[part])], ["hash", "key", "place"])

    return run


def _cut(window: int, own_spacing: bool, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, places = _text_marks(batch.column("text")), batch.column("places")
            for first, last, data, offsets in text_slices(batch.column("text")):
                n = last - first
                starts, ends, text = word_spans(data, offsets)
                part = places.slice(first, n)
                of = np.repeat(np.arange(n), part.value_lengths().fill_null(0).to_numpy())
                place = part.flatten().to_numpy()
                own = place >> 32 == marks[first:last][of]
                begin = np.searchsorted(text, of[own]) + (place[own] & 0xFFFFFFFF)
                step = np.bincount(begin, minlength=len(starts) + 1) \
                    - np.bincount(begin + window, minlength=len(starts) + 1)
                gone = np.cumsum(step)[:len(starts)] > 0
                new = data.copy()
                edges = np.zeros(len(data) + 1, np.int64)
                if own_spacing:
                    # A removed word takes the white space up to the next word along.
                    until = np.append(starts[1:], len(data))
                    until = np.minimum(until, offsets[text + 1])
                    np.add.at(edges, starts[gone], 1)
                    np.add.at(edges, until[gone], -1)
                    keep = np.cumsum(edges)[:-1] == 0
                else:
                    edges[starts[~gone]] += 1
                    edges[ends[~gone]] -= 1
                    keep = np.cumsum(edges)[:-1] > 0
                    staying = np.flatnonzero(~gone)
                    joined = staying[:-1][text[staying[:-1]] == text[staying[1:]]]
                    new[ends[joined]] = 32
                    keep[ends[joined]] = True
                made = [text_array(new, keep, offsets), pa.array(np.bincount(text, minlength=n)),
                        pa.array(np.bincount(text[gone], minlength=n))]
                rows = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *made],
                                                 [*kept, "text", "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text",
                   window: int = WINDOW_WORDS, own_spacing: bool = True,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """(id, the columns named in ``carry``, text, n_words, n_removed) of every row.

    A word goes if a window of ``window`` words that covers it also starts in
    a document with a smaller id.  Windows are judged on the texts as given,
    not on what is left, so the earliest copy of a passage stays whole.
    Words are runs of anything but blanks, tabs and line breaks.  Kept words
    stay apart as they were, or by one blank without ``own_spacing``.

    Null text is empty text.  Repeated rows are one document and get equal
    results; a null id comes after all others.
    """
    key = F.coalesce(F.col(id).cast("long"), F.lit(LAST_ID)).alias("key")
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"),
                       *(F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)))
    texts = rows.select("key", "text")
    anchors = texts.mapInArrow(_anchors(window), "key long, anchor long")

    def repeated(df: DataFrame, by: str) -> DataFrame:
        # Stored, so that Spark can split the join of a passage that very many documents share:
        # it can't while one side is still being aggregated.
        return stored(df.groupBy(by).agg(F.min("key").alias("earliest"), F.max("key").alias(
            "latest")).where("earliest < latest"), f"repeated-{by}")

    shared = anchors.join(repeated(anchors, "anchor"), "anchor").groupBy("key") \
        .agg(F.collect_set("anchor").alias("anchors"))
    windows = texts.join(shared, "key").mapInArrow(
        _windows(window), "hash long, key long, place long")
    places = windows.join(repeated(windows, "hash"), "hash").where("key > earliest") \
        .groupBy("key").agg(F.collect_list("place").alias("places"))

    kept = ["key", *(f"carried_{i}" for i in range(len(carry)))]
    joined = rows.join(places, "key", "left")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema
                       if f.name in kept)
    cut = joined.mapInArrow(_cut(window, own_spacing, kept),
                            schema + ", text string, n_words long, n_removed long")
    return cut.select(F.nullif("key", F.lit(LAST_ID)).alias(id),
                      *(F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)),
                      F.col("text").alias(text), "n_words", "n_removed")


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document before and after, and a checksum of the words that stay."""
    kept = remove_repeats(read_table(spark, folder, "documents"), own_spacing=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
