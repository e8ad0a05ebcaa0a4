"""Durations between timestamps, kept fractional.

Durations are taken in microseconds (an exact integer) and divided last. They are the difference of wall-clock
times: ``timestamp_diff`` would read times without zone in the session's zone, and lose or gain an
hour where its clocks change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros_of_day(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts) * 1_000_000  # a decimal with all six digits
    return (F.hour(ts) * 60 + F.minute(ts)).cast("long") * MICROS_PER_MINUTE + seconds.cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds; negative when end precedes start."""
    start, end = _col(start), _col(end)
    return F.datediff(end, start).cast("long") * MICROS_PER_DAY + _micros_of_day(end) - _micros_of_day(start)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def duration_hours(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def hour_start(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, as ``timestamp_ntz``.

    ``date_trunc`` returns a zoned timestamp; subtracting the minutes and
    seconds keeps the wall-clock type and ignores the session time zone.
    """
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))


def iso_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSS``, the wall-clock time itself in every session zone."""
    ts = _col(ts)
    return F.concat(F.replace(F.substring(ts.cast("string"), 1, 19), F.lit(" "), F.lit("T")), F.lit("."),
                    F.lpad((_micros_of_day(ts) % 1_000_000).cast("string"), 6, "0"))
