"""The days table, built continuously as calendar rows arrive.

Each arriving calendar row is joined to the listings (a table that does not
change while the stream runs) and cleaned with exactly the rules of the
batch days table; the rows are appended to a Parquet table by the file
sink, whose commit log makes every micro-batch land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.listings.days import DAY_COLUMNS, clean_days, read_listings
from quarry.session import fresh_work_path, work_path
from quarry.sources.tables import table_path


def calendar_stream(spark: SparkSession, source: str, schema, max_files: int | None = None
                    ) -> DataFrame:
    """Calendar rows from the Parquet files appearing under ``source``.

    ``source`` is a folder that receives new files, whatever its name, or a
    single Parquet file (read as one batch of rows).
    """
    reader = spark.readStream.schema(schema)
    path = source.rstrip("/")
    parent, _, name = path.rpartition("/")
    if any(f.endswith(f"/{name}") for f in spark.read.schema(schema).parquet(path).inputFiles()):
        path, reader = parent, reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start_days_stream(spark: SparkSession, source: str, listings: DataFrame, output: str,
                      checkpoint: str, available_now: bool = True,
                      max_files: int | None = None) -> StreamingQuery:
    """Start the stream that appends cleaned days rows to ``output``."""
    schema = spark.read.parquet(source).schema
    days = clean_days(calendar_stream(spark, source, schema, max_files), listings)
    writer = (days.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_days_stream(spark: SparkSession, source: str, listings: DataFrame, output: str,
                    checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process every calendar file not yet seen, then return the days table."""
    query = start_days_stream(spark, source, listings, output, checkpoint, True, max_files)
    query.awaitTermination()
    return spark.read.parquet(output).select(*DAY_COLUMNS)


def streaming_listing_days(spark: SparkSession, folder: str, output: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Stream the calendar table of ``folder`` into a days table and return it.

    Without explicit locations, a fresh output table and checkpoint are
    taken below the session's work folder; passing the same ``output`` and
    ``checkpoint`` again resumes the earlier run.
    """
    target = output or fresh_work_path(spark, "days-stream")
    progress = checkpoint or work_path(spark, target.rsplit("/", 1)[-1] + "-checkpoint")
    return run_days_stream(spark, table_path(folder, "calendar"),
                           read_listings(spark, folder), target, progress)
