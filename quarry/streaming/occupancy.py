"""Per-listing booked and free day counts, kept current over a calendar stream.

A streaming aggregation keeps the running counts in the state store of
its checkpoint; each micro-batch publishes the complete, updated counts by
replacing the published table.  Replaying a micro-batch after a failure
rewrites the same counts, so the table never double counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.columns import bounded_ratio
from quarry.session import fresh_work_path, work_path
from quarry.sources.tables import table_path
from quarry.streaming.listing_days import calendar_stream


def running_counts(calendar: DataFrame) -> DataFrame:
    """Booked (``f``) and free (``t``) rows per listing; other values count in neither."""
    return calendar.groupBy("listing_id").agg(
        F.count_if(F.col("available") == "f").alias("booked"),
        F.count_if(F.col("available") == "t").alias("free"))


def with_ratio(counts: DataFrame) -> DataFrame:
    booked, free = F.col("booked").cast("bigint"), F.col("free").cast("bigint")
    return counts.select("listing_id", booked.alias("booked"), free.alias("free"),
                         bounded_ratio(booked, booked + free).alias("booked_ratio"))


def start_occupancy_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True, max_files: int | None = None
                           ) -> StreamingQuery:
    """Start the stream that keeps ``table`` equal to the counts seen so far.

    Each micro-batch writes a version of its own and then names it in the
    list of published versions, so readers never find half a table.
    """
    schema = spark.read.parquet(source).schema
    counts = running_counts(calendar_stream(spark, source, schema, max_files))

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"version-{uuid.uuid4().hex}"
        with_ratio(batch).write.parquet(f"{table}/{version}")
        batch.sparkSession.createDataFrame([(batch_id, version)], "batch long, version string") \
            .coalesce(1).write.mode("append").parquet(f"{table}/published")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def published_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts that the stream published last."""
    version = spark.read.parquet(f"{table}/published").agg(F.max_by("version", "batch")).first()[0]
    return spark.read.parquet(f"{table}/{version}")


def run_occupancy_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Process every calendar file not yet seen, then return the published counts."""
    query = start_occupancy_stream(spark, source, table, checkpoint, True, max_files)
    query.awaitTermination()
    return published_counts(spark, table)


def streaming_listing_occupancy(spark: SparkSession, folder: str, table: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Stream the calendar table of ``folder`` into running per-listing counts."""
    target = table or fresh_work_path(spark, "occupancy-stream")
    progress = checkpoint or work_path(spark, target.rsplit("/", 1)[-1] + "-checkpoint")
    return run_occupancy_stream(spark, table_path(folder, "calendar"), target, progress)
