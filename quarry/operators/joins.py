"""Equi-joins with the naming rules of the analyses.

No join here forces a broadcast: adaptive execution turns a join into a
broadcast join only when the measured size of a side is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise keeps a sort-merge
join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outer_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on one key column; repeated keys multiply, null keys never match."""
    return left.join(right, on=key, how="full")


def left_join_suffixed(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join on differently named keys, keeping both key columns.

    Other column names present on both sides get the suffixes.
    """
    clash = (set(left.columns) & set(right.columns)) - {left_on, right_on}
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    lhs = left.select(lsel).alias("_l")
    rhs = right.select(rsel).alias("_r")
    lk = left_on + suffixes[0] if left_on in clash else left_on
    rk = right_on + suffixes[1] if right_on in clash else right_on
    cond = F.col(f"_l.{lk}") == F.col(f"_r.{rk}")
    out_cols = [F.col(f"_l.{c}") for c in lhs.columns] + [F.col(f"_r.{c}") for c in rhs.columns]
    return lhs.join(rhs, cond, "left").select(out_cols)


def key_membership(df: DataFrame, keys: DataFrame, left_key: str, right_key: str,
                   flag: str = "known") -> DataFrame:
    """Add a boolean ``flag``: whether ``left_key`` occurs among ``keys[right_key]``.

    The key side is reduced to its distinct values first, so the join never
    multiplies rows.
    """
    distinct = keys.select(F.col(right_key).alias("__k")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(distinct, df[left_key] == distinct["__k"], "left").drop("__k")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
