"""Import of raw CSV exports into typed tables.

Exports have a header line, commas between fields, and double quotes around
fields that hold a comma, a quote or a line break, with inner quotes doubled.
Types are declared and not guessed: a column of digits such as a postcode may
well be text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.operators.profile import per_column_agg, quote
from quarry.sources.tables import table_path, table_sink

# Columns of each export that are not text.
COLUMN_TYPES = {
    "listings": {
        "bigint": ["id", "scrape_id", "host_id", "host_listings_count",
                   "host_total_listings_count", "accommodates", "guests_included",
                   "minimum_nights", "maximum_nights", "availability_30", "availability_60",
                   "availability_90", "availability_365", "number_of_reviews",
                   "calculated_host_listings_count"],
        "double": ["latitude", "longitude", "bathrooms", "bedrooms", "beds", "square_feet",
                   "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                   "review_scores_checkin", "review_scores_communication",
                   "review_scores_location", "review_scores_value", "reviews_per_month"],
    },
    "calendar": {"bigint": ["listing_id"], "date": ["date"]},
    "messages": {"bigint": ["id"]},
    "categories": {"bigint": ["id"]},
}


def read_export(spark: SparkSession, path: str, types: Mapping[str, list[str]]) -> DataFrame:
    """The rows of a CSV export, each column in its declared type, else as text.

    Text keeps its line breaks, outer blanks and case; an empty field is null,
    quoted or not.  A value that its type can't hold fails the job.  One file
    is read by one task, as a quoted line break can't be told from the end of
    a row when reading starts in the middle; large exports should come in
    several files, each with a header.
    """
    # A stated line separator keeps Spark from guessing one from the text.
    raw = spark.read.options(header=True, multiLine=True, quote='"', escape='"', lineSep="\n",
                             maxCharsPerColumn=-1, mode="FAILFAST").csv(path)
    declared = {column: kind for kind, columns in types.items() for column in columns}
    return raw.select([F.nullif(F.col(quote(c)), F.lit("")).cast(declared.get(c, "string")).alias(c)
                       for c in raw.columns])


def import_exports(spark: SparkSession, exports: str, target: str,
                   types: Mapping[str, Mapping[str, list[str]]] = COLUMN_TYPES) -> dict[str, str]:
    """Store ``<exports>/<table>.csv`` of each table below ``target``; returns the new paths."""
    return {table: table_sink(read_export(spark, f"{exports}/{table}.csv", columns),
                              table_path(target, table), mode="errorifexists")
            for table, columns in types.items()}


def column_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, type, rows, nulls and characters of text.

    An export and its import can be compared by it.
    """
    characters = lambda q, t: f"coalesce(sum(length({q})), 0)" if isinstance(t, StringType) \
        else "cast(null as bigint)"
    reports = []
    for table, df in tables.items():
        names = df.sparkSession.createDataFrame(
            [(table, f.name, i + 1, f.dataType.simpleString())
             for i, f in enumerate(df.schema.fields)],
            "table_name string, column_name string, position int, type string")
        stats = per_column_agg(df, df.columns, {
            "rows": lambda q, t: "count(1)", "nulls": lambda q, t: f"count_if({q} is null)",
            "characters": characters})
        reports.append(names.join(stats, "position").select(*names.columns, "rows", "nulls",
                                                            "characters"))
    out = reports[0]
    for report in reports[1:]:
        out = out.union(report)
    return out


def import_and_report(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Import all exports and report on every column of the stored tables."""
    paths = import_exports(spark, exports, target)
    return column_report({table: spark.read.parquet(path) for table, path in paths.items()})
