"""Quality classifier: cumulative-link regression on graded ratings.

One weight vector scores a text; ordered thresholds cut the score into
grades.  ``P(grade >= k) = sigmoid(score - threshold[k])``, so all tail
probabilities and the expected grade come from one pass over the text.

The features are shares: of each hashed word among a text's words, with a
bucket of its own for a word that repeats the one before, and of each
three-character shape (kinds of letters, digits, the symbols themselves)
among its characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import byte_hash, scramble, text_slices, word_spans
from quarry.sources.tables import read_table

#: Ratings that a fit uses at most, chosen by a hash of the document's id.
SAMPLE_ROWS = 8000
KEEP_PROBABILITY = 0.3
WORDS = SHAPES = 2048
STEPS = 250

# Kinds of bytes: lower case and all letters beyond ASCII 1, upper case 2, digits 3, line
# breaks 4, other white space 5; a symbol is its own kind.
_KIND = np.arange(256, dtype=np.uint64) + np.uint64(8)
_KIND[ord("a"):ord("z") + 1] = _KIND[128:] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_KIND[[10, 13]] = 4
_KIND[[9, 11, 12, 32]] = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text number, feature number) of every word, and of every character shape."""
    starts, ends, text = word_spans(data, offsets)
    hashes = byte_hash(_LOWER[data])(starts, ends)
    words = (hashes % np.uint64(WORDS - 1)).astype(np.int64) + 1
    words[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])] = 0
    kinds = _KIND[data]
    shapes = scramble(kinds[:-2] << np.uint64(40) | kinds[1:-1] << np.uint64(20) | kinds[2:]) \
        if len(kinds) > 2 else kinds[:0]
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = of[:-2] == of[2:]
    return [(text, words), (of[:-2][inside],
                            WORDS + (shapes[inside] % np.uint64(SHAPES)).astype(np.int64))]


def _matrix(texts: pa.Array) -> np.ndarray:
    rows = []
    for first, last, data, offsets in text_slices(texts, rows=256):
        n, width = last - first, WORDS + SHAPES
        total = np.zeros((n, width), np.float32)
        for text, feature in _features(data, offsets):
            count = np.bincount(text * width + feature, minlength=n * width).reshape(n, width)
            total += count / np.maximum(count.sum(1, keepdims=True), 1)
        rows.append(total)
    return np.concatenate(rows) if rows else np.zeros((0, WORDS + SHAPES), np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ratings(texts: pa.Array, grades: np.ndarray, ridge: float = 8.0) -> Model:
    """Maximum penalised likelihood by gradient steps with adaptive sizes.

    Without any rating the model has no thresholds, and all it scores is kept.
    """
    x, top = _matrix(texts), int(grades.max(initial=0))
    scale = np.sqrt((x * x).mean(0)) + 1e-4 if len(x) else 1
    x /= scale
    # Free parameters: the weights, the first threshold and the logs of the gaps to the next.
    free = np.zeros(x.shape[1] + top)
    free[x.shape[1]:x.shape[1] + 1] = -1
    mean, square = np.zeros_like(free), np.zeros_like(free)
    at_least = grades[:, None] >= np.arange(1, top + 1)
    for step in range(1, STEPS + 1 if top else 1):
        weights, cuts = free[:x.shape[1]], free[x.shape[1]:]
        gaps = np.exp(cuts[1:])
        edges = np.concatenate([[np.inf], _sigmoid_cut(cuts, gaps), [-np.inf]])
        score = x @ weights.astype(np.float32)
        # P(y = k) = F(score - t[k]) - F(score - t[k + 1]), with t[0] = -inf, t[top + 1] = inf.
        low, high = _sigmoid(score + edges[grades]), _sigmoid(score + edges[grades + 1])
        chance = np.maximum(low - high, 1e-9)
        from_low, from_high = low * (1 - low) / chance, high * (1 - high) / chance
        slope = from_low - from_high
        by_cut = np.array([from_high[grades == k - 1].sum() - from_low[grades == k].sum()
                           for k in range(1, top + 1)]) / len(x)
        by_free = np.cumsum(by_cut[::-1])[::-1]
        by_free[1:] *= gaps
        by_weight = (ridge * weights - x.T @ slope.astype(np.float32)) / len(x)
        gradient = np.concatenate([by_weight, -by_free])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        free -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    cuts = free[x.shape[1]:]
    return Model(free[:x.shape[1]] / scale, -_sigmoid_cut(cuts, np.exp(cuts[1:])))


def _sigmoid_cut(cuts: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """The thresholds' negatives: what is added to a score before the logistic function."""
    return -np.cumsum(np.concatenate([cuts[:1], gaps]))


def fit(docs: DataFrame, ratings: DataFrame, id: str = "doc_id", text: str = "text",
        grade: str = "grade", sample: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample`` rated documents, in one task; grades are 0, 1, ... in order.

    Ratings with a null id or grade are left out, and null text is empty text.
    """
    chosen = ratings.select(F.col(id).alias("id"), F.col(grade).cast("int").alias("grade")) \
        .where("id is not null and grade is not null") \
        .orderBy(F.xxhash64("id"), "id", "grade").limit(sample)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")) \
        .join(F.broadcast(chosen), "id").select(F.lit(0).alias("all"), "grade", "text")

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = table.column("text").combine_chunks()
        model = fit_ratings(texts, table.column("grade").to_numpy())
        return pa.table({"weights": [model.weights.tobytes()],
                         "thresholds": [model.thresholds.tobytes()]})

    found = rows.groupBy("all").applyInArrow(run, "weights binary, thresholds binary").first()
    if found is None:
        return Model(np.zeros(WORDS + SHAPES), np.zeros(0))
    return Model(*(np.frombuffer(part, np.float64) for part in found))


def rate(docs: DataFrame, model: Model, text: str = "text", score: str = "tail") -> DataFrame:
    """Add ``score``: the tail probabilities P(grade >= 1), P(grade >= 2), ... of each text.

    They sum to the expected grade.  Null and empty texts have no features:
    they get what the thresholds alone say.  All rows and columns stay; a
    column of the same name is replaced.
    """
    kept = [c for c in docs.columns if c != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(batch))
            for first, last, data, offsets in text_slices(batch.column(text)):
                for of, feature in _features(data, offsets):
                    n = last - first
                    total[first:last] += np.bincount(of, model.weights[feature], n) \
                        / np.maximum(np.bincount(of, minlength=n), 1)
            tails = _sigmoid(total[:, None] - model.thresholds)
            made = pa.array(list(tails), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), made],
                                             [*kept, score])

    schema = docs.select(*(F.col(f"`{c}`") for c in kept), F.array(F.lit(0.0)).alias(score)).schema
    return docs.mapInArrow(run, schema)


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades from the two labels of a document: 0 junk, 1 sound but toxic, 2 sound and clean."""
    return read_table(spark, folder, "labels").select("doc_id", F.when(
        F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))


def rated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with ``tail``, by a model fitted on the folder's own documents and ratings."""
    return rate(docs, fit(read_table(spark, folder, "documents"), ratings(spark, folder)))


def kept() -> Column:
    """Whether a rated document is kept: it has a fair chance to be sound."""
    return F.coalesce(F.get("tail", F.lit(0)) >= KEEP_PROBABILITY, F.lit(True))


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance to be sound and to be clean too, expected grade, and selection."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return rated_documents(spark, docs, folder).select(
        "doc_id", F.get("tail", F.lit(0)).alias("p_sound"), F.get("tail", F.lit(1)).alias("p_clean"),
        F.aggregate("tail", F.lit(0.0), lambda a, b: a + b).alias("expected_grade"),
        kept().alias("kept"))
