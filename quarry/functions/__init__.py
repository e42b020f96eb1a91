"""Column expressions shared by the operators."""

from quarry.functions.columns import (
    bounded_ratio,
    date_parts,
    drop_last_chars,
    last_char_int,
    na_to_null,
    parse_money,
    parse_percent,
    percent_of,
    ratio_round,
    split_part,
)

__all__ = [
    "bounded_ratio",
    "date_parts",
    "drop_last_chars",
    "last_char_int",
    "na_to_null",
    "parse_money",
    "parse_percent",
    "percent_of",
    "ratio_round",
    "split_part",
]
