"""Exact integer rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_quotient(total: Column, count: Column) -> Column:
    """``total / count`` rounded to a whole number, halves to the even neighbour.

    Works on exact integers (``total`` may be a ``decimal(38,0)`` sum), so no
    floating-point error can move a value across a half. NULL when count is 0.
    """
    total = total.cast("decimal(38,0)")
    count = count.cast("decimal(38,0)")
    q = F.floor(total / count).cast("decimal(38,0)")
    r = total - q * count
    twice = r * 2
    bump = (F.when(twice > count, 1)
            .when((twice == count) & (F.pmod(q, F.lit(2)) == 1), 1)
            .otherwise(0))
    return F.when(count > 0, (q + bump).cast("long"))
