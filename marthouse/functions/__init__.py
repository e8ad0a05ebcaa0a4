"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from marthouse.functions.parsing import (
    DAY_FIRST_PATTERN,
    parse_day_first_timestamp,
    parse_decimal_text,
    parse_integer_text,
    parse_iso_timestamp_ntz,
    strict_long,
)
from marthouse.functions.text import decode_utf8, join_array, require_no_null_elements
from marthouse.functions.time import duration_hours, duration_minutes, hour_start, micros_between
from marthouse.functions.rounding import half_even_quotient

__all__ = [
    "DAY_FIRST_PATTERN",
    "parse_day_first_timestamp",
    "parse_decimal_text",
    "parse_integer_text",
    "parse_iso_timestamp_ntz",
    "strict_long",
    "decode_utf8",
    "join_array",
    "require_no_null_elements",
    "micros_between",
    "duration_hours",
    "duration_minutes",
    "hour_start",
    "half_even_quotient",
]
