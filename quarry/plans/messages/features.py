"""Text features of the messages: tokens, counts, vocabulary, TF-IDF, split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import (
    clean_tokens,
    documents,
    length_tokens,
    ngram_counts,
    term_counts,
    tfidf,
    vocabulary,
)
from quarry.plans.messages.etl import read_messages
from quarry.sources.tables import read_table

# Salt of the reproducible train/test assignment, and the share held out
# (one bucket in four).
SPLIT_SEED = "message-split-15"
TEST_BUCKETS = 4
VOCABULARY_SIZE = 10000


def id_pairs(messages: DataFrame) -> DataFrame:
    """Distinct (id, message) pairs with non-null message."""
    return messages.filter(F.col("message").isNotNull()).select("id", "message").distinct()


def message_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ASCII word tokens of each (id, message)."""
    rows = id_pairs(read_messages(spark, folder))
    return clean_tokens(rows, read_table(spark, folder, "stop_words"),
                        read_table(spark, folder, "lemmas"), ["id", "message"])


def message_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of length tokens in each (id, message)."""
    rows = id_pairs(read_messages(spark, folder))
    return rows.select("id", "message", length_tokens("message").alias("n_tokens"))


def corpus_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return term_counts(documents(read_messages(spark, folder)))


def message_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts per distinct message text."""
    return corpus_term_counts(spark, folder)


def message_ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and bigram counts per distinct message text."""
    return ngram_counts(documents(read_messages(spark, folder)))


def message_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 most frequent terms with rank, total count and document frequency."""
    return vocabulary(corpus_term_counts(spark, folder), VOCABULARY_SIZE)


def message_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed, unit-normalised TF-IDF weight per message text and term."""
    return tfidf(documents(read_messages(spark, folder)))


def features_frame(docs: DataFrame, use_idf: bool = True) -> DataFrame:
    """(message, feature, value): term weights plus one unscaled token-count row.

    The token-count row has a null feature, so it cannot clash with a term.
    """
    weights = tfidf(docs, use_idf)
    weight_rows = weights.select("message", F.col("term").alias("feature"),
                                 F.col("weight").alias("value"))
    length_rows = docs.select("message", F.lit(None).cast("string").alias("feature"),
                              length_tokens("message").cast("double").alias("value"))
    return weight_rows.unionByName(length_rows)


def message_features(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's feature rows for every distinct message text."""
    return features_frame(documents(read_messages(spark, folder)))


def split_bucket(id_col: str = "id") -> F.Column:
    """A bucket in [0, TEST_BUCKETS) from the md5 of the seeded id text.

    md5 is the same in every engine, so the split does not depend on the
    partitioning or on where it is computed.
    """
    digest = F.md5(F.concat(F.lit(SPLIT_SEED + ":"), F.col(id_col).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"),
                  F.lit(TEST_BUCKETS))


def split_of(id_col: str = "id") -> F.Column:
    return F.when(split_bucket(id_col) == 0, F.lit("test")).otherwise(F.lit("train"))


def message_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message id as ``train`` or ``test`` (about a quarter)."""
    ids = read_messages(spark, folder).select("id").filter(F.col("id").isNotNull()).distinct()
    return ids.select("id", split_of("id").alias("split"))
