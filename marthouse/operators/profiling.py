"""Profiles of a raw table: shape, frequent values, time ranges."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marthouse.functions.parsing import parse_day_first_timestamp


def value_counts(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Frequency of each exact value of ``col``, NULL as its own group, largest first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc_nulls_first(col)))


#: Parts in which the tasks' sketches are merged before the last merge.
SKETCH_PARTS = 256


def frequent_values(df: DataFrame, share: float = 0.005, error: float = 0.001) -> DataFrame:
    """``column_name``, ``value`` (as text) and ``approx_count`` of the values that at least ``share`` of all rows hold.

    One scan counts all columns in frequent-items sketches, so a column with as many values as rows costs no more
    than others and nothing is grouped by value. Counts, and the line between frequent and rare values, are off by at most
    ``error`` of the rows. NULL and the empty text are values.
    """
    # A sketch errs by 3.5 rows in as many as it has places. Half the error is left for the line between the values.
    tracked, most = ceil(7 / error), int(1 / (share - error)) + 1
    sketches = df.groupBy((F.spark_partition_id() % SKETCH_PARTS).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), *[F.expr(f"approx_top_k_accumulate(CAST(`{c}` AS STRING), {tracked})").alias(f"c{i}")
                                        for i, c in enumerate(df.columns)])
    merged = sketches.groupBy(F.lit(0).alias("all")).agg(F.sum("n").alias("n"), *[F.expr(f"approx_top_k_combine(c{i}, {tracked})").alias(f"c{i}")
                                                   for i in range(len(df.columns))]).checkpoint()  # one row, if any
    found = reduce(DataFrame.unionByName, [
        merged.select("n", F.lit(c).alias("column_name"), F.expr(f"inline(approx_top_k_estimate(c{i}, {most}))").alias("value", "approx_count"))
        for i, c in enumerate(df.columns)])
    return found.where(F.col("approx_count") >= (share - error / 2) * F.col("n")).select("column_name", "value", "approx_count")


def shape_and_time_profile(df: DataFrame, time_col: str = "noted_date") -> DataFrame:
    """One row: row count, column count and names, and the reading-time range.

    ``n_unparsed_dates`` counts rows whose time is NULL or does not parse as
    ``d-M-yyyy H:m``; ``min_ts``/``max_ts`` span the parsed times.
    """
    ts = parse_day_first_timestamp(time_col)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_cols"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
        F.count_if(ts.isNull()).alias("n_unparsed_dates"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )


def null_counts(df: DataFrame, table_name: str, fields: list[str]) -> DataFrame:
    """One row per field: how many rows hold NULL in it (one scan for all fields)."""
    counts = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in fields])
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    return counts.selectExpr(f"stack({len(fields)}, {pairs}) as (field, n_null)").select(
        F.lit(table_name).alias("table_name"), "field", F.col("n_null").cast("long"))
