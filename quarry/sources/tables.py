"""Table sources and sinks.

Tables live as Parquet files named ``<folder>/<name>.parquet``.  CSV exports
are read once with a multi-line aware reader and should be converted to
Parquet: a multi-line CSV file cannot be split across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quarry.session import fresh_work_path

# Text that CSV exports use for a missing value.
CSV_NULL_TOKENS = ("", "N/A", "NA", "NaN", "nan", "null", "NULL")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_tokens: Iterable[str] = CSV_NULL_TOKENS) -> DataFrame:
    """Read a CSV export with a header row.

    Quoted fields may hold line breaks and doubled quotes.  Without a schema
    every column is read as text, so that nothing is guessed; the tokens in
    ``null_tokens`` become null in text columns.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("quote", '"'))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    tokens = list(null_tokens)
    if not tokens:
        return df
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(cols)


def table_sink(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: Iterable[str] = ()) -> str:
    """Write ``df`` as a Parquet table at ``path``, replacing it by default."""
    writer = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's work folder and read it back.

    Its size is then known to Spark, which can split a skewed join with it;
    a side that is aggregated in the stage of the join can't be split.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole table written by :func:`table_sink`."""
    return spark.read.parquet(path)
