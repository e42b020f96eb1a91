"""Column profiles and data-driven cleaning.

Every profile is a global aggregation with a few aggregates per column.
Columns are handled in chunks (see :func:`per_column_agg`) so that each
aggregation compiles to compact code; each chunk's map side reduces every
task to one row, and only one value per column reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from quarry.functions.columns import NA_TOKEN


def quote(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def per_column_agg(df: DataFrame, columns: Sequence[str],
                   stats: dict[str, Callable[[str, DataType], str]],
                   max_aggregates: int = 48) -> DataFrame:
    """One row per column: ``position`` (1-based in ``columns``) and the named stats.

    ``stats`` maps a result name to a function that, given the quoted column
    and its type, returns a SQL aggregate expression.  Columns are processed
    in chunks of at most ``max_aggregates`` aggregates per aggregation, so
    the generated code of each stays compact however wide the table is.
    Each chunk is a global aggregation whose map side reduces every task to
    one row.
    """
    per_chunk = max(1, max_aggregates // max(1, len(stats)))
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for start in range(0, len(columns), per_chunk):
        entries = []
        for pos, name in enumerate(columns[start:start + per_chunk], start + 1):
            q = quote(name)
            fields = ", ".join(f"'{s}', {fn(q, types[name])}" for s, fn in stats.items())
            entries.append(f"named_struct('position', {pos}, {fields})")
        parts.append(df.agg(F.expr(f"array({', '.join(entries)})").alias("p"))
                     .select(F.inline("p")))
    return reduce(DataFrame.unionAll, parts)


def _names(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    spark = df.sparkSession
    names = list(columns) if columns is not None else list(df.columns)
    return spark.createDataFrame(
        [(i + 1, n, df.schema[n].dataType.simpleString()) for i, n in enumerate(names)],
        "position int, column_name string, data_type string")


def _missing_sql(na_token: str | None, nan: bool) -> Callable[[str, DataType], str]:
    def fn(q: str, t: DataType) -> str:
        cond = f"{q} IS NULL"
        if na_token is not None and isinstance(t, StringType):
            cond += f" OR {q} = '{na_token}'"
        if nan and isinstance(t, (DoubleType, FloatType)):
            cond += f" OR isnan({q})"
        return f"count_if({cond})"
    return fn


def missing_profile(df: DataFrame, na_token: str | None = NA_TOKEN, nan: bool = True
                    ) -> DataFrame:
    """(position, column_name, missing_pct) for every column; 0 to 100.

    Null is missing, in text columns ``na_token`` too, and with ``nan`` what is not a number.
    """
    if not df.columns:
        return df.sparkSession.createDataFrame([], "position int, column_name string, "
                                                   "missing_pct double")
    per = per_column_agg(df, df.columns, {
        "missing": _missing_sql(na_token, nan),
        "rows": lambda q, t: "count(1)",
    })
    out = _names(df).join(per, "position", "left")
    return out.select("position", "column_name",
                      (F.lit(100.0) * F.try_divide(F.col("missing"), F.col("rows")))
                      .alias("missing_pct"))


def missing_report(profile: DataFrame) -> DataFrame:
    """Columns that have missing values, worst first."""
    return profile.filter(F.col("missing_pct") > 0).orderBy(F.desc("missing_pct"), "position")


def sparse_columns(profile: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Profile rows strictly above ``threshold`` percent missing."""
    return profile.filter(F.col("missing_pct") > F.lit(threshold))


def drop_sparse_columns(df: DataFrame, threshold: float = 50.0, keep: Iterable[str] = (),
                        na_token: str | None = NA_TOKEN) -> DataFrame:
    """Drop columns more than ``threshold`` percent missing, except ``keep``.

    Runs one aggregation job and collects one value per column.
    """
    protected = set(keep)
    candidates = [c for c in df.columns if c not in protected]
    if not candidates:
        return df
    rows = sparse_columns(missing_profile(df.select(candidates), na_token), threshold).collect()
    return df.drop(*[r["column_name"] for r in rows])


def _present_sql(na_token: str | None) -> Callable[[str, DataType], str]:
    def value(q: str, t: DataType) -> str:
        if na_token is not None and isinstance(t, StringType):
            return f"nullif({q}, '{na_token}')"
        if isinstance(t, (DoubleType, FloatType)):
            return f"nanvl({q}, CAST(NULL AS DOUBLE))"
        return q
    return value


def constant_flags(df: DataFrame, columns: Sequence[str] | None = None,
                   na_token: str | None = NA_TOKEN) -> DataFrame:
    """(column_name) of every column holding a single value, null counted as a value.

    A column is constant when all rows are missing, or none is and its
    minimum equals its maximum.  An empty input gives no rows.
    """
    names = list(columns) if columns is not None else list(df.columns)
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string")
    value = _present_sql(na_token)
    per = per_column_agg(df, names, {
        "rows": lambda q, t: "count(1)",
        "present": lambda q, t: f"count({value(q, t)})",
        "same": lambda q, t: f"min({value(q, t)}) = max({value(q, t)})",
    })
    constant = (F.col("rows") > 0) & ((F.col("present") == 0) | (
        (F.col("present") == F.col("rows")) & F.coalesce(F.col("same"), F.lit(False))))
    return (_names(df, names).join(per.filter(constant), "position")
            .orderBy("position").select("column_name"))


def drop_constant_columns(df: DataFrame, keep: Iterable[str] = (),
                          na_token: str | None = NA_TOKEN) -> DataFrame:
    """Drop single-valued columns except ``keep``; one job over the candidates only."""
    protected = set(keep)
    candidates = [c for c in df.columns if c not in protected]
    if not candidates:
        return df
    rows = constant_flags(df, candidates, na_token).collect()
    return df.drop(*[r["column_name"] for r in rows])


def schema_profile(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, non_null) for every column."""
    if not df.columns:
        return df.sparkSession.createDataFrame(
            [], "position int, column_name string, data_type string, non_null bigint")
    per = per_column_agg(df, df.columns, {"non_null": lambda q, t: f"count({q})"})
    out = _names(df).join(per, "position", "left")
    return out.select("position", "column_name", "data_type",
                      F.col("non_null").cast("bigint").alias("non_null"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """(rows, duplicate_rows): rows minus distinct rows, nulls equal to nulls."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal."""
    return df.dropDuplicates()
