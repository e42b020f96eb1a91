"""Grouped aggregates, pivots, shares of a total and ordered limits.

Grouping follows the pivot-table rules of the analyses: rows whose group
key is null are left out, every function skips null values except
``size``, which counts rows.  All aggregates are algebraic or mergeable, so
Spark combines them on the map side and a hot key costs one partial row
per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import percent_of

AggSpec = str | Callable[[Column], Column]

# Named aggregate functions: mean, min, max, size (rows, nulls included),
# nunique (exact distinct non-null values) and sum.
_NAMED: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "size": lambda c: F.count(F.lit(1)),
    "nunique": F.count_distinct,
}


def _agg_fn(spec: AggSpec) -> Callable[[Column], Column]:
    return _NAMED[spec] if isinstance(spec, str) else spec


def _spec_name(spec: AggSpec) -> str:
    return spec if isinstance(spec, str) else getattr(spec, "__name__", "agg")


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose group keys are all non-null."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def group_agg(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """``groupBy(keys).agg(...)`` over rows with non-null keys; ``aggs`` maps alias to column."""
    return non_null_keys(df, keys).groupBy(*keys).agg(*[c.alias(a) for a, c in aggs.items()])


def group_mean(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None
               ) -> DataFrame:
    return group_agg(df, keys, {alias or f"mean_{value}": F.avg(value)})


def group_nunique(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None
                  ) -> DataFrame:
    return group_agg(df, keys, {alias or f"nunique_{value}": F.count_distinct(value)})


def group_size(df: DataFrame, keys: Sequence[str], alias: str = "size") -> DataFrame:
    return group_agg(df, keys, {alias: F.count(F.lit(1))})


def group_multi_agg(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                    funcs: Sequence[AggSpec]) -> DataFrame:
    """Several functions over several values, aliased ``<func>_<value>``."""
    aggs = {f"{_spec_name(f)}_{v}": _agg_fn(f)(F.col(v)) for f in funcs for v in values}
    return group_agg(df, keys, aggs)


def pivot_agg(df: DataFrame, rows: Sequence[str], columns: Sequence[str], value: str,
              func: AggSpec = "mean", levels: Sequence[str] | None = None) -> DataFrame:
    """Wide table: one row per ``rows`` key, one column per level of ``columns``.

    Two pivot columns are joined as ``<a>_<b>``.  Null row or column keys are
    left out and rows that are all null are dropped.  Passing ``levels``
    skips the job that discovers them.
    """
    fn = _agg_fn(func)
    base = non_null_keys(df, [*rows, *columns])
    level_col = (F.col(columns[0]).cast("string") if len(columns) == 1
                 else F.concat_ws("_", *[F.col(c).cast("string") for c in columns]))
    base = base.withColumn("__level", level_col)
    long = base.groupBy(*rows, "__level").agg(fn(F.col(value)).alias("__v"))
    wide = (long.groupBy(*rows).pivot("__level", list(levels) if levels is not None else None)
            .agg(F.first("__v")))
    value_cols = [c for c in wide.columns if c not in set(rows)]
    return wide.dropna(how="all", subset=value_cols) if value_cols else wide


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(column).distinct()


def distinct_count_with_null(df: DataFrame, column: str, alias: str = "n") -> DataFrame:
    """Number of distinct values, null counted as one more value when present."""
    has_null = F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0))
    return df.agg((F.count_distinct(column) + has_null).cast("bigint").alias(alias))


def share_of_total(df: DataFrame, count_col: str, alias: str = "pct",
                   places: int | None = None) -> DataFrame:
    """Add ``100 * count / sum(count)`` over all rows of ``df``.

    The total is a scalar subquery: Spark computes it once and never moves
    the rows to a single partition.
    """
    total = df.select(F.sum(count_col)).scalar()
    share = percent_of(F.col(count_col), total)
    if places is not None:
        share = F.bround(share, places)
    return df.withColumn(alias, share)


def sort_by(df: DataFrame, columns: Sequence[str], ascending: bool | Sequence[bool] = True
            ) -> DataFrame:
    """Sort, nulls last in both directions."""
    flags = [ascending] * len(columns) if isinstance(ascending, bool) else list(ascending)
    order = [F.asc_nulls_last(c) if a else F.desc_nulls_last(c) for c, a in zip(columns, flags)]
    return df.orderBy(*order)


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest non-null ``measure``; ties by ``tie_break`` ascending."""
    ranked = df.filter(F.col(measure).isNotNull())
    return ranked.orderBy(F.desc(measure), *[F.asc(c) for c in tie_break]).limit(k)


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                    k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), ranked from 1.

    A ``row_number`` window followed by a rank filter: Spark plans a partial
    per-group limit before the shuffle, so each task sends at most ``k``
    rows per group and a hot group costs no more than any other.
    """
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def describe(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """count, mean, std (n - 1), min, interpolated quartiles, max per group.

    Quartiles are exact (linear interpolation at p * (n - 1)); each group's
    buffer holds one count per distinct value, combined on the map side.
    """
    v = F.col(value)
    q = F.percentile(v, [0.25, 0.5, 0.75])
    stats = {
        "count": F.count(v),
        "mean": F.avg(v),
        "std": F.stddev_samp(v),
        "min": F.min(v),
        "__q": q,
        "max": F.max(v),
    }
    out = group_agg(df.filter(v.isNotNull()), keys, stats)
    return out.select(*keys, "count", "mean", "std", "min",
                      F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("median"),
                      F.col("__q")[2].alias("q75"), "max")
