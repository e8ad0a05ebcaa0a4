"""Nested documents to relational rows.

All of these are narrow transformations (projections and generators): they
run in the scan's stage with no shuffle, so normalizing a collection costs
one pass over it however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(c: Column | str, what: str) -> Column:
    """Pass a value through, failing the job when it is NULL.

    The check runs only where the column is evaluated, so select the column
    in every output that must be checked.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.raise_error(F.lit(f"required field is NULL: {what}"))).otherwise(col)


def require_all(df: DataFrame, fields: list[str], context: str) -> DataFrame:
    """Replace each listed column by its checked version."""
    return df.withColumns({f: require(f, f"{context}.{f}") for f in fields})


def explode_ordered(df: DataFrame, keys: list[str], array: str, value: str,
                    position: str) -> DataFrame:
    """One row per element with its 1-based position; NULL or empty arrays give none."""
    return df.select(*keys, F.posexplode(array).alias("_pos", value)).select(
        *keys, value, (F.col("_pos") + 1).cast("int").alias(position))


def explode_values(df: DataFrame, keys: list[str], array: str, value: str) -> DataFrame:
    """One row per element, no position; NULL or empty arrays give none."""
    return df.select(*keys, F.explode(array).alias(value))


def explode_structs(df: DataFrame, keys: list[str], array: str) -> DataFrame:
    """One row per struct element with its fields as columns."""
    return df.select(*keys, F.inline(array))


def flatten_struct(df: DataFrame, col: str, fields: list[str]) -> DataFrame:
    """Lift struct fields to top-level columns; a NULL struct gives NULLs."""
    return df.withColumns({f: F.col(f"{col}.{f}") for f in fields}).drop(col)


def array_size(c: Column | str) -> Column:
    """Number of elements; 0 for a NULL array (whatever ``size`` gives for NULL
    under the session's ANSI and legacy settings)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col)).cast("int")


def child_id(parent_key: Column | str, position: Column | str, sep: str = "#") -> Column:
    """Stable identity of a child row: parent key, separator and position.

    Unlike ``monotonically_increasing_id`` it is the same on every run and
    after any repartitioning.
    """
    key = F.col(parent_key) if isinstance(parent_key, str) else parent_key
    pos = F.col(position) if isinstance(position, str) else position
    return F.concat(key, F.lit(sep), pos.cast("string"))
