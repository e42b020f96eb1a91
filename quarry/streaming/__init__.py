"""Incremental versions of the calendar jobs on Structured Streaming.

Calendar rows arrive as new Parquet files in a folder.  Each job keeps its
progress (and, for aggregations, its state) in a checkpoint folder, so a
restarted job continues where it stopped without losing or repeating rows.
"""
