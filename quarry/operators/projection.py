"""Projections, renames, recodes and row filters.

Each function returns a new DataFrame; none runs a job except
:func:`one_hot_levels`, which discovers the levels of categorical columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def drop_columns_like(df: DataFrame, fragment: str, keep: Iterable[str] = ()) -> DataFrame:
    """Drop every column whose name contains ``fragment`` (case-sensitive)."""
    protected = set(keep)
    return df.drop(*[c for c in df.columns if fragment in c and c not in protected])


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Project columns by 0-based position, in the given order."""
    return df.select([df.columns[i] for i in positions])


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of all numeric columns, in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in skip]


def select_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep the numeric columns."""
    return df.select(numeric_columns(df, exclude))


def rename_strict(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, failing when a source column is absent."""
    missing = [k for k in mapping if k not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def filter_isin(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose value is one of ``values``; null never matches."""
    return df.filter(F.col(column).isin(list(values)))


def drop_null_rows(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Drop rows holding a null in any of ``subset``."""
    return df.dropna(how="any", subset=list(subset))


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls by a constant per column."""
    return df.fillna(dict(values))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map exact values to new ones; other values, null included, pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for old, new in mapping.items():
        out = (F.when(col == F.lit(old), F.lit(new)) if out is None
               else out.when(col == F.lit(old), F.lit(new)))
    return col if out is None else out.otherwise(col)


def recode_values(df: DataFrame, recodes: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Apply :func:`recode` to several columns in one projection."""
    return df.withColumns({name: recode(name, m) for name, m in recodes.items()})


def feature_label_split(df: DataFrame, text_col: str, first_label: int,
                        key: str = "id") -> tuple[DataFrame, list[str]]:
    """Key, text and every column from position ``first_label`` on as labels."""
    labels = df.columns[first_label:]
    return df.select(key, text_col, *labels), labels


def indicator(c: Column | str, level: str) -> Column:
    """1 where the column equals ``level`` exactly, else 0 (null gives 0)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce((col == F.lit(level)).cast("int"), F.lit(0))


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(source_column, level, indicator, rows) for every non-null level of ``columns``.

    One aggregation: the columns are unpivoted into (column, value) pairs and
    counted, so the map side combines each level before the shuffle.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("level"))
        for c in columns])).alias("p")).select("p.*")
    return (pairs.filter(F.col("level").isNotNull())
            .groupBy("source_column", "level").agg(F.count(F.lit(1)).alias("rows"))
            .select("source_column", "level",
                    F.concat_ws("_", "source_column", "level").alias("indicator"), "rows"))


def one_hot_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Discover the sorted non-null levels of each column (one small job).

    Each level becomes a column, so the columns must be categorical.
    """
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in level_counts(df, columns).select("source_column", "level").collect():
        levels[r["source_column"]].append(r["level"])
    return {c: sorted(found) for c, found in levels.items()}


def one_hot(df: DataFrame, columns: Sequence[str],
            levels: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Replace categorical columns by ``<col>_<level>`` 0/1 indicators.

    Indicators of all levels, sorted, are appended after the remaining
    columns; a null marks no level.  Passing ``levels`` fixes the schema and
    skips the discovery job.
    """
    found = dict(levels) if levels is not None else one_hot_levels(df, columns)
    keep = [c for c in df.columns if c not in set(columns)]
    dummies = [indicator(c, lv).alias(f"{c}_{lv}") for c in columns for lv in found[c]]
    return df.select(*keep, *dummies)
