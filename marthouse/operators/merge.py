"""Key-based loading steps: look-back windows, uniqueness checks, upserts.

An upsert here is what ``INSERT ... ON CONFLICT (key) DO UPDATE`` does to a
table: incoming rows replace matched rows (their NULLs included) or are
added, and every other target row stays as it was. It is computed as
``target LEFT ANTI JOIN source  UNION ALL  source``: one shuffle of both
sides by key, no full outer join, and an incoming NULL can never be lost to
a ``coalesce``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_n_days(batch: DataFrame, col: str = "noted_date", days_back: int = 7) -> DataFrame:
    """Rows with ``col >= max(col) - days_back`` days; the maximum is over all rows.

    ``days_back = 7`` covers eight dates. The maximum is a scalar subquery, so
    the comparison reaches the scan as a pushed filter.
    """
    newest = batch.agg(F.max(col)).scalar()
    return batch.where(F.col(col) >= F.date_sub(newest, int(days_back)))


def check_unique(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Pass rows through, failing the job if a key is NULL or repeated.

    Repeats are found with a map-side combined count per key, reduced to a
    single number (the number of repeated keys) read as a scalar subquery,
    so no key's rows are ever gathered in one task. The checks are folded
    into the first key column, so they run wherever that column is read
    (the optimizer would prune a separate check column).
    """
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .agg(F.count(F.lit(1))).scalar())
    bad_null = F.lit(False)
    for k in keys:
        bad_null = bad_null | F.col(k).isNull()
    first = keys[0]
    checked = F.when(bad_null, F.raise_error(F.lit(f"{what}: NULL key"))).when(
        repeated > 0, F.raise_error(F.lit(f"{what}: repeated key"))).otherwise(F.col(first))
    return df.withColumn(first, checked)


def ntz_literal(value: datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, whatever the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def stamp(df: DataFrame, now: datetime | Column, col: str = "updated_at") -> DataFrame:
    """Set the load-time column to one value for the whole load."""
    value = now if isinstance(now, Column) else ntz_literal(now)
    return df.withColumn(col, value.cast("timestamp_ntz"))


def upsert(target: DataFrame, source: DataFrame, keys: list[str], now: datetime | Column,
           stamp_col: str = "updated_at") -> DataFrame:
    """Target after applying every source row by key, stamping applied rows.

    A repeated or NULL key in the source fails the job; target rows whose key
    is absent from the source keep all values, a NULL stamp included.
    """
    applied = stamp(check_unique(source, keys, "upsert source"), now, stamp_col).select(*target.columns)
    kept = target.join(applied.select(*keys), keys, "left_anti")
    return kept.unionByName(applied)
