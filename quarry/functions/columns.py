"""Scalar column functions.

All of them are built from Spark SQL expressions, so they run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that the listing exports use for "no value".
NA_TOKEN = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str, token: str = NA_TOKEN) -> Column:
    """Null where the text is exactly ``token``."""
    return F.nullif(_col(c), F.lit(token))


def parse_money(c: Column | str, strict: bool = True) -> Column:
    """Money text such as ``$1,250.00`` as a double (1250.0).

    ``$`` and ``,`` are removed before the cast.  With ``strict`` a value
    that is still not a number fails the job, as a bad export should;
    otherwise it becomes null.
    """
    stripped = F.translate(_col(c), "$,", "")
    return stripped.cast("double") if strict else stripped.try_cast("double")


def parse_percent(c: Column | str, strict: bool = True) -> Column:
    """Percent text such as ``96%`` as a fraction (0.96)."""
    stripped = F.translate(_col(c), "%", "")
    number = stripped.cast("double") if strict else stripped.try_cast("double")
    return number / F.lit(100.0)


def date_parts(c: Column | str) -> tuple[Column, Column]:
    """``year`` and ``month`` of a date, as integers."""
    d = F.to_date(_col(c))
    return F.year(d).alias("year"), F.month(d).alias("month")


def split_part(c: Column | str, delimiter: str, index: int) -> Column:
    """The ``index``-th (0-based) piece of the text split on ``delimiter``; null past the end."""
    import re

    return F.get(F.split(_col(c), re.escape(delimiter)), index)


def drop_last_chars(c: Column | str, n: int) -> Column:
    """All but the last ``n`` characters."""
    col = _col(c)
    return F.left(col, F.length(col) - F.lit(n))


def last_char_int(c: Column | str) -> Column:
    """The last character read as an integer; null when it is not a digit."""
    return F.substring(_col(c), -1, 1).try_cast("int")


def bounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_of(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator``, null on a zero denominator."""
    return F.lit(100.0) * bounded_ratio(numerator, denominator)


def ratio_round(numerator: Column, denominator: Column, scale: float = 100.0,
                places: int = 2) -> Column:
    """Scaled ratio rounded half to even, so 0.125 becomes 0.12."""
    return F.bround(F.lit(scale) * bounded_ratio(numerator, denominator), places)
