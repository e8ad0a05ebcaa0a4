"""Top-k selections. ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``:
each task keeps its own k best rows and only those are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hottest_days(daily: DataFrame, k: int = 5, nulls_first: bool = False) -> DataFrame:
    """The k days with the highest ``avg_temp``; ties go to the earlier date.

    ``nulls_first`` ranks a NULL mean above every number, as SQL databases
    that sort NULL as the largest value do.
    """
    order = F.desc_nulls_first("avg_temp") if nulls_first else F.desc_nulls_last("avg_temp")
    return daily.orderBy(order, F.asc("noted_date")).limit(k).select("noted_date", "avg_temp", "cnt")


def coldest_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k days with the lowest ``avg_temp``; NULL last, ties to the earlier date."""
    return (daily.orderBy(F.asc_nulls_last("avg_temp"), F.asc("noted_date")).limit(k)
            .select("noted_date", "avg_temp", "cnt"))


def first_rows(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """A repeatable preview: the first n rows in the given order."""
    return df.orderBy(*order_by).limit(n)
