"""Recorded labels that the text speaks against, for people to recheck."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import terms
from quarry.plans.messages.etl import (
    item_value,
    label_names,
    read_categories,
    read_messages,
    with_items,
)
from quarry.sources.tables import stored

FOLDS = 4
# A word counts as if this many more texts had it, with the labels of an average text.
AVERAGE_TEXTS = 10
# No expectation is surer than this.
LEAST_CHANCE = 0.002
# A block holds up to two to the power of this many texts.
BLOCK_BITS = 15
# Texts whose shares are looked up at once.
SLICE_TEXTS = 1000


def strongest_shares(texts: pa.Table, shares: pa.Table) -> pa.Table:
    """``texts`` with ``chances``: per label, the largest share of any of a text's words."""
    table = np.asarray(pc.list_flatten(shares["share"])).reshape(len(shares), -1)
    known, found = shares["word"].combine_chunks(), []
    for start in range(0, len(texts), SLICE_TEXTS):
        words = texts["words"].slice(start, SLICE_TEXTS)
        rows = np.asarray(pc.index_in(pc.list_flatten(words), value_set=known))
        ends = np.cumsum(np.asarray(pc.list_value_length(words)))
        found.append(np.maximum.reduceat(table[rows], np.append(0, ends[:-1])))
    chances = np.concatenate(found)
    offsets = np.arange(0, chances.size + 1, chances.shape[1], dtype="int32")
    return texts.select(["id", "values"]).append_column(
        "chances", pa.ListArray.from_arrays(offsets, chances.ravel()))


def suspicions(texts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """(id, suspicion, suspect_label, recorded_value) from id, message and ``values``.

    ``values`` holds 0, 1 or null for each of ``labels``.  A label is expected
    as often as the word of the text that goes with it most: the share of
    other texts with that word that have the label.  Equal texts share a fold,
    and a fold learns from the others only, so no text vouches for itself.
    The suspicion grows with the surprise over all labels, from 0 towards 1.

    The shares of a word go once to each block of texts that has it, not to
    each text: with all labels they are far larger than the word.
    """
    places = range(len(labels))
    # The empty word stands in every text, so its counts are those of an average text.
    words = F.array_append(F.array_distinct(terms("message")), F.lit(""))
    # Stored, so that the labels are unpacked once and the blocks stay as they are.
    texts = stored(texts.select(
        "id", "values", words.alias("words"), F.pmod(F.xxhash64("message"), F.lit(FOLDS)).cast("int")
        .alias("fold"), F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block")),
        "labelled-texts")
    seen = texts.select("block", "fold", "values", F.explode("words").alias("word"))
    counts = stored(seen.groupBy("word", "fold").agg(F.count("*").alias("texts"), F.array(*[
        F.coalesce(F.sum(F.get("values", F.lit(i))), F.lit(0)) for i in places]).alias("having")),
        "word-labels")
    average = np.zeros((FOLDS, len(labels) + 1))
    for r in counts.where("word = ''").collect():
        average[np.arange(FOLDS) != r["fold"]] += [*r["having"], r["texts"]]
    average = (average[:, :-1] + 0.5) / (average[:, -1:] + 1)

    # Per word and fold, what the other folds say.
    total = counts.groupBy("word").agg(F.sum("texts").alias("all_texts"), F.array(*[
        F.sum(F.get("having", F.lit(i))) for i in places]).alias("all_having"))
    usual = F.get(F.array(*[F.lit(a) for a in average]), F.col("fold"))
    share = F.transform("all_having", lambda n, i: (
        n - F.get("having", i) + AVERAGE_TEXTS * F.get(usual, i))
        / (F.col("all_texts") - F.col("texts") + AVERAGE_TEXTS))
    shares = stored(counts.join(total, "word").select("word", "fold", share.alias("share")),
                    "word-shares")

    needed = seen.select("block", "fold", "word").distinct().join(shares, ["word", "fold"]) \
        .select(F.col("block").alias("for_block"), F.col("fold").alias("for_fold"), "word", "share")
    expected = texts.groupBy("block", "fold").cogroup(
        needed.groupBy("for_block", "for_fold")).applyInArrow(
        strongest_shares, "id long, values array<int>, chances array<double>")
    names = F.array(*map(F.lit, labels))

    def surprise(chance, i):
        value = F.get("values", i)
        right = F.when(value == 1, chance).when(value == 0, 1 - chance)
        return F.struct((-F.ln(F.when(right < LEAST_CHANCE, LEAST_CHANCE).otherwise(right)))
                        .alias("surprise"), F.get(names, i).alias("label"), value.alias("value"))

    found = expected.select("id", F.transform("chances", surprise).alias("found"))
    whole = F.aggregate("found", F.lit(0.0), lambda s, x: s + F.coalesce(x["surprise"], F.lit(0.0)))
    worst = F.array_max("found")
    return found.select("id", (whole / (1 + whole)).alias("suspicion"),
                        worst["label"].alias("suspect_label"), worst["value"].alias("recorded_value"))


def labelled_texts(messages: DataFrame, categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """(id, message, values): one row per id with a text and a label string, the first of each."""
    packed = categories.where("categories is not null").groupBy("id").agg(
        F.min("categories").alias("categories"))
    one = messages.where("message is not null").groupBy("id").agg(F.min("message").alias("message"))
    items = with_items(one.join(packed, "id"))
    value = lambda label: item_value(F.col("__names"), F.col("__values"), label).try_cast("int")
    return items.select("id", "message", F.transform(
        F.array(*map(F.lit, labels)).cast("array<string>"), lambda label: F.when(value(label) > 0, 1)
        .when(value(label) == 0, 0)).alias("values"))


def suspect_message_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per message: how likely one of its labels is wrong, and which one most."""
    categories = read_categories(spark, folder)
    labels = label_names(categories)
    return suspicions(labelled_texts(read_messages(spark, folder), categories, labels), labels)
