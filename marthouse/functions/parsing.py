"""Lenient and strict parsing of text fields.

Lenient parsers return NULL for anything that does not match, so that a
later ``dropna``-style filter removes the row; strict ones stop the job.
Both work under ANSI mode because they guard every cast with a pattern or
use the ``try_*`` family.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first reading time: one or two digits for day, month, hour and minute,
# a four-digit year, a single space, nothing else.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}\z"

# A finite decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# ISO date-time without zone, with an optional fraction of a second.
ISO_NTZ_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_timestamp(c: Column | str) -> Column:
    """``d-M-yyyy H:m`` text to ``timestamp_ntz``; NULL when it does not parse.

    The text must match exactly (no outer spaces) and name a real calendar
    time: 31 February, hour 24 or minute 60 give NULL. The pattern check
    bounds the digit counts, ``try_to_timestamp`` rejects impossible times
    without failing under ANSI mode, and the value is then read as a wall
    clock time, independent of the session time zone.
    """
    c = _col(c)
    fmt = F.lit("d-M-yyyy H:m")
    return F.when(c.rlike(DAY_FIRST_PATTERN) & F.try_to_timestamp(c, fmt).isNotNull(),
                  F.to_timestamp_ntz(c, fmt))


def parse_decimal_text(c: Column | str) -> Column:
    """Decimal text to double; NULL for NULL, empty, ``NaN``, ``30F`` and the like."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_integer_text(c: Column | str) -> Column:
    """Integer text to long; NULL when the text is not a plain integer."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def strict_long(c: Column | str, what: str) -> Column:
    """Integer text to long, failing the job on anything else (NULL included)."""
    c = _col(c)
    parsed = parse_integer_text(c)
    return F.when(parsed.isNull(), F.raise_error(F.concat(
        F.lit(f"{what}: not an integer: "), F.coalesce(c, F.lit("NULL"))))).otherwise(parsed)


def parse_iso_timestamp_ntz(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.f]`` text to ``timestamp_ntz``; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(ISO_NTZ_PATTERN), c.try_cast("timestamp_ntz"))
