"""Label statistics over the stored messages table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregate import top_k_per_group
from quarry.operators.text import terms
from quarry.plans.messages.etl import MESSAGE_COLUMNS, messages_etl


def label_columns(etl: DataFrame) -> list[str]:
    return etl.columns[len(MESSAGE_COLUMNS):]


def label_long(etl: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row, label): ``keep`` columns plus ``label`` and ``value``."""
    labels = label_columns(etl)
    cells = F.array(*[F.struct(F.lit(lb).alias("label"), F.col(f"`{lb}`").alias("value"))
                      for lb in labels])
    return etl.select(*keep, F.inline(cells))


def label_prevalence_frame(etl: DataFrame) -> DataFrame:
    long = label_long(etl.filter(F.col("genre").isNotNull()), ["genre"])
    out = long.groupBy("genre", "label").agg(
        F.count("value").alias("labelled"), F.count_if(F.col("value") == 1).alias("positives"))
    return out.withColumn("share", F.try_divide(F.col("positives").cast("double"),
                                                F.col("labelled")))


def label_prevalence_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and label: labelled rows, positives and their share."""
    return label_prevalence_frame(messages_etl(spark, folder))


def label_cooccurrence_frame(etl: DataFrame) -> DataFrame:
    """(label_a, label_b, rows) with label_a before label_b and rows > 0.

    Each row is repeated once per label it sets (at most one per label),
    and the repeats sum the row's 0/1 indicators of all labels: the rows of
    the label co-occurrence matrix, built with one grouped aggregation.
    """
    labels = label_columns(etl)
    order = {lb: i for i, lb in enumerate(labels)}
    flags = [F.when(F.col(f"`{lb}`") == 1, F.lit(lb)) for lb in labels]
    set_labels = F.filter(F.array(*flags), lambda x: x.isNotNull())
    rows = etl.select(F.explode(set_labels).alias("label_a"),
                      *[(F.col(f"`{lb}`") == 1).cast("int").alias(f"__{i}")
                        for i, lb in enumerate(labels)])
    sums = rows.groupBy("label_a").agg(*[F.sum(f"__{i}").alias(f"__{i}")
                                         for i in range(len(labels))])
    cells = F.array(*[F.struct(F.lit(lb).alias("label_b"), F.lit(i).alias("b_pos"),
                               F.col(f"__{i}").cast("bigint").alias("rows"))
                      for i, lb in enumerate(labels)])
    order_a = F.create_map(*[x for lb in labels for x in (F.lit(lb), F.lit(order[lb]))])
    long = sums.select("label_a", order_a[F.col("label_a")].alias("a_pos"), F.inline(cells))
    return (long.filter((F.col("b_pos") > F.col("a_pos")) & (F.col("rows") > 0))
            .select("label_a", "label_b", "rows"))


def label_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often two labels are both set on one message row."""
    return label_cooccurrence_frame(messages_etl(spark, folder))


def top_terms_frame(etl: DataFrame, k: int = 10) -> DataFrame:
    """Per label, the ``k`` terms found in most of its positive documents.

    Rows of equal text are one document, which carries all labels set on any of them.
    """
    labels = label_columns(etl)
    texts = etl.filter(F.col("message").isNotNull()).groupBy("message").agg(
        *[F.max(F.col(f"`{lb}`") == 1).alias(f"__{i}") for i, lb in enumerate(labels)])
    flags = F.array(*[F.when(F.col(f"__{i}"), F.lit(lb)) for i, lb in enumerate(labels)])
    # Outer generators: the filter that a plain one implies would build the terms twice.
    docs = (texts.select(flags.alias("labels"), F.array_distinct(terms("message")).alias("terms"))
            .select("labels", F.explode_outer("terms").alias("term")).where("term is not null")
            .select("term", F.explode_outer("labels").alias("label")).where("label is not null")
            .groupBy("label", "term").agg(F.count(F.lit(1)).alias("docs")))
    ranked = top_k_per_group(docs, "label", [F.desc("docs"), F.asc("term")], k)
    return ranked.select("label", F.col("rank").cast("int"), "term",
                         F.col("docs").cast("bigint"))


def top_terms_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """The ten terms in most messages carrying each label."""
    return top_terms_frame(messages_etl(spark, folder), 10)

