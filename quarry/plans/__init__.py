"""Analyses over the listing, calendar and message tables.

Each public function of the plan modules takes ``(spark, folder)``: the
session and the folder holding the input tables as ``<name>.parquet``.  It
returns a lazy DataFrame (or, for statistics that end in a small solve, a
DataFrame built from a Spark aggregate).
"""
