"""quarry: Spark-native profiling, cleaning, statistics and text classification.

The package turns raw rental-listing and message tables into analysis-ready
answers.  Every operator is a function from DataFrames to a DataFrame built
with Spark SQL expressions, so Catalyst prunes columns, pushes filters into
the Parquet scans and plans the shuffles.

Layout:

* ``quarry.sources``    reading and writing tables (Parquet, CSV, stored tables)
* ``quarry.functions``  column expressions (money and percent parsing, rounding)
* ``quarry.operators``  generic operators (profiles, joins, aggregates, statistics,
                        text features, calendar sequences, models)
* ``quarry.plans``      the analyses over listings, the calendar and messages,
                        each a function of ``(spark, folder)``
* ``quarry.streaming``  incremental versions of the calendar jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
