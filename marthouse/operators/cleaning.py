"""Cleaning steps for raw sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marthouse.functions.parsing import parse_day_first_timestamp, parse_decimal_text
from marthouse.operators.quantiles import approx_quantiles, exact_quantiles


def parse_readings(raw: DataFrame, category: str = "In") -> DataFrame:
    """Valid indoor readings: category equal to ``category`` (exactly), a parsed
    reading time and a finite temperature.

    Output: ``id, room_id, noted_ts, noted_date, temp, temp_text, in_out``.
    ``temp_text`` keeps the source text for exact decimal sums.
    """
    return (raw.where(F.col("out_in") == F.lit(category))
            .select(F.col("reading_id").alias("id"), "room_id",
                    parse_day_first_timestamp("noted_date").alias("noted_ts"),
                    parse_decimal_text("temp").alias("temp"),
                    F.col("temp").alias("temp_text"),
                    F.col("out_in").alias("in_out"))
            .where(F.col("noted_ts").isNotNull() & F.col("temp").isNotNull())
            .withColumn("noted_date", F.to_date("noted_ts")))


def temperature_bounds(valid: DataFrame, low: float = 0.05, high: float = 0.95,
                       exact: bool = True, count: str | None = None) -> DataFrame:
    """One row ``p5, p95`` of ``temp``; exact interpolation or a sketch.

    ``count`` names the column with the number of readings that a row stands for (exact bounds only).
    """
    names = ["p5", "p95"]
    if exact:
        return exact_quantiles(valid, "temp", [low, high], names, count)
    return approx_quantiles(valid, "temp", [low, high], names)


def bounds_value(bounds: DataFrame) -> Column:
    """The one-row bounds as a struct-valued scalar subquery.

    It is computed once (Spark reuses identical subqueries) and its fields
    compare like literals in every task; no join is needed.
    """
    return bounds.select(F.struct("p5", "p95")).scalar()


def trim_to_bounds(valid: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows with ``p5 <= temp <= p95``; the bounds are one row."""
    b = bounds_value(bounds)
    return valid.where(F.col("temp").between(b.getField("p5"), b.getField("p95")))


def count_temperatures(valid: DataFrame, by: list[str]) -> DataFrame:
    """Valid readings by ``by`` and temperature: ``total`` (exact sum of the source texts) and ``cnt``.

    This table is small however many readings there are, and bounds, counts and means all follow from it.
    """
    return valid.groupBy(*by, "temp").agg(
        F.sum(F.col("temp_text").try_cast("decimal(38,12)")).alias("total"), F.count(F.lit(1)).alias("cnt"))


def mean_temperatures(counted: DataFrame, by: list[str]) -> DataFrame:
    """Mean temperature and number of readings by ``by``.

    The mean is an exact decimal sum divided once, so it does not depend on
    how rows are split across partitions. A temperature too large for the sum stops the job.
    """
    total = F.coalesce("total", F.raise_error(F.lit("temperature out of range")).cast("decimal(38,12)"))
    return (counted.groupBy(*by).agg(F.sum(total).alias("_s"), F.sum("cnt").alias("cnt"))
            .select(*by, (F.col("_s").cast("double") / F.col("cnt").cast("double")).alias("avg_temp"), "cnt"))


def daily_means(kept: DataFrame) -> DataFrame:
    """Mean temperature and row count per date of the reading time."""
    return mean_temperatures(count_temperatures(kept, ["noted_date"]), ["noted_date"])


def trim_percentiles(df: DataFrame, col: str = "temp", low: float = 0.05, high: float = 0.95,
                     exact: bool = True) -> DataFrame:
    """Rows with ``q(low) <= col <= q(high)``, quantiles taken over all rows.

    Rows are dropped, not clipped; NULLs in ``col`` are dropped.
    """
    q = (exact_quantiles(df, col, [low, high], ["p5", "p95"]) if exact
         else approx_quantiles(df, col, [low, high], ["p5", "p95"]))
    b = bounds_value(q)
    return df.where(F.col(col).between(b.getField("p5"), b.getField("p95")))
