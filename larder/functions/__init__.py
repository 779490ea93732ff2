"""Column-level cleaning and parsing rules, all built from Spark's own functions."""

from larder.functions.casts import parse_double, parse_flag, parse_integer
from larder.functions.text import (
    blank_to_null,
    first_list_item,
    first_non_blank,
    is_blank,
    normalize_grade,
    trim_ws,
)
from larder.functions.timestamps import day_bucket, month_bucket, parse_timestamp

__all__ = [
    "blank_to_null",
    "day_bucket",
    "first_list_item",
    "first_non_blank",
    "is_blank",
    "month_bucket",
    "normalize_grade",
    "parse_double",
    "parse_flag",
    "parse_integer",
    "parse_timestamp",
    "trim_ws",
]
