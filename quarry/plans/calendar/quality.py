"""Calendar data quality: conflicting days and rule checks with a quarantine.

Every check is a column expression or a join against a pre-aggregated,
de-duplicated key set.  The calendar is shuffled once, by listing; only a
listing with a huge number of rows is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import key_membership
from quarry.operators.sequences import span_start
from quarry.plans.listings.days import read_calendar, read_listings
from quarry.session import fresh_work_path
from quarry.sources.tables import stored, table_sink

# Names of the checks, in report order.
CHECKS = [
    "unknown_listing", "outside_span", "bad_available", "bad_price",
    "booked_with_price", "free_without_price", "repeated_row", "conflicting_day",
]
# Well-formed money text: `$`, digits with a comma before each group of
# three, a point and two digits.
MONEY_PATTERN = r"^\$[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}\z"
CALENDAR_COLUMNS = ["listing_id", "date", "available", "price"]
# Copies of one row that are written together.
PIECE_ROWS = 10_000
# A listing with more calendar rows than this is not checked by one task.
LISTING_ROWS = 1_000_000
# Calendar rows that a task checks, about.
TASK_ROWS = 500_000


def day_states(calendar: DataFrame) -> DataFrame:
    """Per (listing_id, date): rows, distinct (available, price) pairs and booked rows.

    Exact repeats are combined first, so each listing-day reaches the final
    aggregation as one row per distinct state.
    """
    states = calendar.groupBy("listing_id", "date", "available", "price").agg(
        F.count(F.lit(1)).alias("n"))
    return states.groupBy("listing_id", "date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("states"),
        F.sum(F.when(F.col("available") == "f", F.col("n")).otherwise(0)).alias("booked_rows"))


def conflicts(calendar: DataFrame) -> DataFrame:
    """Listing-days with more than one distinct (available, price) pair."""
    out = day_states(calendar).filter(F.col("states") > 1)
    return out.select("listing_id", "date", F.col("rows").cast("bigint"),
                      F.col("states").cast("bigint"), F.col("booked_rows").cast("bigint"))


def calendar_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Listing-days whose rows disagree on availability or price."""
    return conflicts(read_calendar(spark, folder))


def flag_calendar(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """The calendar rows with ``failed_checks``: the names of the checks each row fails.

    All rows of a listing are checked by one task, after one shuffle.  Listings
    of more than ``LISTING_ROWS`` rows are checked apart: their groups of
    identical rows are spread over the tasks, and a large group is dealt out
    in pieces of ``PIECE_ROWS``, so that no task has to write all of it.
    """
    span = span_start(calendar, 365)
    huge = stored(calendar.groupBy("listing_id").agg(F.count("*").alias("rows"))
                  .where(F.col("rows") > LISTING_ROWS).select(F.col("listing_id").alias("__huge")),
                  "huge-listings")
    is_huge = F.col("listing_id").eqNullSafe(F.col("__huge"))
    tasks = calendar.count() // TASK_ROWS + 1
    usual = _flag_groups(calendar.join(huge, is_huge, "left_anti").repartition(tasks, "listing_id"),
                         listings.select("id").repartition(tasks, "id"), span)
    spread = _flag_groups(calendar.join(huge, is_huge, "left_semi"), listings, span)
    pieces = spread.select(*CALENDAR_COLUMNS, "failed_checks", "__copies", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("__copies") - 1,
                   F.lit(PIECE_ROWS).cast("bigint"))).alias("__from"))
    pieces = pieces.repartition("listing_id", "date", "__from").withColumn(
        "__copies", F.least(F.col("__copies") - F.col("__from"), F.lit(PIECE_ROWS))).drop("__from")
    return usual.union(pieces).select(*CALENDAR_COLUMNS, "failed_checks", F.explode(
        F.array_repeat(F.lit(0), F.col("__copies").cast("int"))).alias("__copy")).drop("__copy")


def _flag_groups(calendar: DataFrame, listings: DataFrame, span: tuple) -> DataFrame:
    """Each different row once, with ``failed_checks`` and ``__copies``, its number.

    ``repeated_row`` marks all but one copy, so a repeated row comes as two groups.
    """
    first_day, last_day = span
    groups = calendar.groupBy(*CALENDAR_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    groups = groups.withColumn("__states", F.count(F.lit(1)).over(
        Window.partitionBy("listing_id", "date")))
    known = key_membership(groups, listings, "listing_id", "id", "__known")
    copies = known.select("*", F.inline(F.array(
        F.struct(F.lit(1).cast("bigint").alias("__copies"), F.lit(False).alias("__repeat")),
        F.struct((F.col("__n") - 1).alias("__copies"), F.lit(True).alias("__repeat"))))) \
        .where("__copies > 0")
    avail, price = F.col("available"), F.col("price")
    rules = {
        "unknown_listing": ~F.col("__known"),
        "outside_span": (F.col("date") < first_day) | (F.col("date") > last_day),
        "bad_available": ~F.coalesce(avail.isin("t", "f"), F.lit(False)),
        "bad_price": price.isNotNull() & ~price.rlike(MONEY_PATTERN),
        "booked_with_price": (avail == "f") & price.isNotNull(),
        "free_without_price": (avail == "t") & price.isNull(),
        "repeated_row": F.col("__repeat"),
        "conflicting_day": (F.col("__states") > 1) & F.col("listing_id").isNotNull()
        & F.col("date").isNotNull(),
    }
    flags = copies.select(*CALENDAR_COLUMNS, "__copies", F.array(
        *[F.when(rules[c], F.lit(c)) for c in CHECKS]).alias("__failed"))
    failed = F.filter("__failed", lambda x: x.isNotNull())
    return flags.select(*CALENDAR_COLUMNS, failed.alias("failed_checks"), "__copies")


def check_counts(flagged: DataFrame) -> DataFrame:
    """(check, rows) for all checks, zeros included: one global aggregation."""
    entries = [F.struct(F.lit(c).alias("check"),
                        F.count_if(F.array_contains("failed_checks", c)).alias("rows"))
               for c in CHECKS]
    return flagged.agg(F.array(*entries).alias("p")).select(F.inline("p"))


def write_validated(flagged: DataFrame, path: str) -> str:
    """Store the flagged rows once, partitioned into passing and failing rows.

    ``<path>/passed=false`` is the quarantine (rows with the names of their
    failed checks); ``<path>/passed=true`` holds the rows that pass, unchanged.
    """
    out = flagged.withColumn("passed", F.size("failed_checks") == 0)
    return table_sink(out, path, partition_by=["passed"])


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter("passed = 'false'").drop("passed")


def passed_rows(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.parquet(path).filter("passed = 'true'")
            .select(*CALENDAR_COLUMNS))


def calendar_validation(spark: SparkSession, folder: str, path: str | None = None
                        ) -> DataFrame:
    """Check every calendar row, store quarantine and passing rows, count failures per check.

    The flagged rows are written once (below the session's work folder
    unless ``path`` is given); the counts are read back from the quarantine.
    """
    target = path or fresh_work_path(spark, "calendar-validation")
    flagged = flag_calendar(read_calendar(spark, folder), read_listings(spark, folder))
    write_validated(flagged, target)
    return check_counts(quarantine(spark, target))
