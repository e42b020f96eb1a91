"""Rule checks of messages and their label strings, with a quarantine.

What a row's check needs to know about other rows with its id is aggregated
once per id and stored, so that joining it back can split an id with very
many rows over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.messages.etl import MESSAGE_COLUMNS, label_names, read_categories, read_messages
from quarry.session import fresh_work_path
from quarry.sources.tables import table_scan, table_sink

# The checks of each table, in report order.
MESSAGE_CHECKS = ["unlabelled_message", "empty_message", "conflicting_message"]
LABEL_CHECKS = ["unknown_message", "conflicting_labels", "bad_labels"]


def _facts(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Per id: that it occurs (``has_<name>``) and whether its rows differ (``many_<name>``).

    Rows are told apart by a digest of the columns, with nulls equal.
    """
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    return df.select("id", digest.alias("digest")).groupBy("id").agg(
        F.lit(True).alias(f"has_{name}"),
        (F.min("digest") != F.max("digest")).alias(f"many_{name}"))


def _flagged(df: DataFrame, facts: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``df`` with ``failed_checks``, the names of the rules that hold for a row."""
    failed = F.filter(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]),
                      lambda x: x.isNotNull())
    return df.join(facts.withColumnRenamed("id", "fact_id"), F.col("id") == F.col("fact_id"), "left") \
        .select(*df.columns, failed.alias("failed_checks"))


def flag_messages(messages: DataFrame, categories: DataFrame, path: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Both tables with the names of the checks that each row fails.

    ``path`` is a new folder for what is known of each id.
    """
    facts = _facts(messages, ["message", "original", "genre"], "message").join(
        _facts(categories, ["categories"], "labels"), "id", "full")
    facts = table_scan(messages.sparkSession, table_sink(facts, path, mode="errorifexists"))
    holds = lambda c: F.coalesce(F.col(c), F.lit(False))
    names = label_names(categories)
    # Each name is quoted for the pattern, so that no character in it has a meaning there.
    proper = r"\A" + ";".join(rf"\Q{name}\E-[01]" for name in names) + r"\z"
    return (
        _flagged(messages, facts, {
            "unlabelled_message": ~holds("has_labels"),
            "empty_message": ~F.coalesce(F.col("message").rlike(r"[\p{L}\p{Nd}]"), F.lit(False)),
            "conflicting_message": holds("many_message")}),
        _flagged(categories, facts, {
            "unknown_message": ~holds("has_message"),
            "conflicting_labels": holds("many_labels"),
            "bad_labels": ~F.coalesce(F.col("categories").rlike(proper), F.lit(False))}))


def validate_messages(messages: DataFrame, categories: DataFrame, path: str) -> DataFrame:
    """Store all rows by verdict below the new folder ``path`` and count failures per check.

    ``<path>/messages`` and ``<path>/categories`` each hold the failing rows
    under ``passed=false``, with the names of their failed checks, and the
    others, unchanged, under ``passed=true``.
    """
    flagged = flag_messages(messages, categories, f"{path}/ids")
    counts = None
    for name, df, checks in zip(("messages", "categories"), flagged, (MESSAGE_CHECKS, LABEL_CHECKS)):
        table_sink(df.withColumn("passed", F.size("failed_checks") == 0), f"{path}/{name}",
                   mode="errorifexists", partition_by=["passed"])
        stored = messages.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")
        per = stored.agg(F.array(*[F.struct(F.lit(c).alias("check"), F.count_if(
            F.array_contains("failed_checks", c)).alias("rows")) for c in checks]).alias("c")) \
            .select(F.inline("c"))
        counts = per if counts is None else counts.union(per)
    return counts


def messages_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check messages and label strings, set failing rows apart, and count them per check."""
    return validate_messages(read_messages(spark, folder).select(*MESSAGE_COLUMNS),
                             read_categories(spark, folder).select("id", "categories"),
                             fresh_work_path(spark, "messages-validation"))
