"""Exact and approximate quantiles of a numeric column.

Exact quantiles interpolate linearly at 0-based position ``p * (n - 1)``.
They are found without sorting the rows and without gathering the values in
one task:

1. Rows are reduced to ``(value, count)`` pairs with a map-side combined
   aggregation, so repeated values (the common case for sensor data, and
   any hot value) cost one row each.
2. Cumulative counts in value order come from ``running_total``, which
   orders the pairs in value ranges (see ``marthouse.operators.ordering``)
   and keeps them in the shared folder, so the input is scanned once.
3. Only the pairs whose running count spans a wanted rank are kept, and the
   answer is interpolated from them.

Where the values are stored with a histogram, ``narrowed_quantiles`` gives the same
answers from the few ranges of values that hold the wanted ranks.

Approximate quantiles use Greenwald-Khanna sketches (``percentile_approx``)
whose rank error is ``1 / accuracy`` of the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marthouse.operators.ordering import running_total


def _positions(n: Column, p: float) -> tuple[Column, Column]:
    pos = F.lit(float(p)) * (n - 1).cast("double")
    lo = F.floor(pos).cast("long")
    return lo, pos - lo.cast("double")


def exact_quantiles(df: DataFrame, col: str, probs: list[float],
                    names: list[str] | None = None, count: str | None = None) -> DataFrame:
    """One row holding the exact quantiles of ``col``; NULLs in ``col`` are ignored.

    With ``count``, each row stands for as many values as that column says.

    With no values every quantile is NULL.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    freq = (df.select(F.col(col).cast("double").alias("v"), (F.col(count) if count else F.lit(1)).cast("long").alias("c"))
            .where(F.col("v").isNotNull()).groupBy("v").agg(F.sum("c").alias("c")))
    return _interpolated(running_total(freq, "v", "c"), probs, names)


def _interpolated(cum: DataFrame, probs: list[float], names: list[str]) -> DataFrame:
    """One row of quantiles from values ``v`` with counts ``c``, running counts ``upto`` and the total ``n``."""
    cum = cum.withColumn("from", F.col("upto") - F.col("c"))
    # For each wanted rank k keep the value whose run [from, upto) holds k.
    wanted = []
    for i, p in enumerate(probs):
        lo, _ = _positions(F.col("n"), p)
        for j, rank in enumerate([lo, F.least(lo + 1, F.col("n") - 1)]):
            wanted.append(F.when((F.col("from") <= rank) & (rank < F.col("upto")), F.col("v"))
                          .alias(f"_{i}_{j}"))
    picked = cum.select("n", *wanted).agg(
        F.max("n").alias("n"), *[F.max(f"_{i}_{j}").alias(f"_{i}_{j}")
                                 for i in range(len(probs)) for j in range(2)])
    out = []
    for i, p in enumerate(probs):
        _, frac = _positions(F.col("n"), p)
        a, b = F.col(f"_{i}_0"), F.col(f"_{i}_1")
        out.append((a + (b - a) * frac).alias(names[i]))
    return picked.select(*out)


def approx_quantiles(df: DataFrame, col: str, probs: list[float],
                     names: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """One row of approximate quantiles; rank error at most ``n / accuracy``."""
    names = names or [f"q{i}" for i in range(len(probs))]
    q = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q"))
    return q.select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def value_range(value: Column) -> Column:
    """Number of the range that a finite value lies in; ranges follow the order of the values.

    A range spans one percent of its values' size, so there are fewer than 300,000 for all doubles
    and a few hundred for most measurements.
    """
    size = F.floor(F.ln(F.abs(value)) * 100) + 100_000
    return F.when(value == 0, 0).otherwise(F.when(value < 0, -size).otherwise(size)).cast("int")


def narrowed_quantiles(histogram: DataFrame, values: DataFrame, probs: list[float], names: list[str]) -> DataFrame:
    """Exact quantiles of ``values`` (``range``, ``v``, ``c``: how often) of which only a few ranges are read.

    ``histogram`` holds counts ``c`` by ``range``, in any number of rows. It tells which ranges hold the wanted ranks
    and how many values lie below them. ``values`` should be stored in the order of ``range``, so that scans skip the others.
    """
    ranges = histogram.groupBy("range").agg(F.sum("c").alias("c"))
    order = Window.orderBy("range")  # one row per range
    placed = ranges.select("range", "c", F.sum("c").over(order).alias("upto"), F.sum("c").over(Window.partitionBy(F.lit(1))).alias("n"))
    wanted = F.lit(False)
    for p in probs:
        lo, _ = _positions(F.col("n"), p)
        for rank in (lo, F.least(lo + 1, F.col("n") - 1)):
            wanted = wanted | ((F.col("upto") - F.col("c") <= rank) & (rank < F.col("upto")))
    found = placed.where(wanted).orderBy("range").collect()  # at most two for each quantile
    near = values.where(F.col("range").isin([r["range"] for r in found]))
    cum = running_total(near.groupBy("range", "v").agg(F.sum("c").alias("c")), "v", "c")
    below, read = F.lit(0).cast("long"), 0  # values of the ranges left out, below each range that is read
    for r in found:
        below = F.when(F.col("range") >= r["range"], r["upto"] - r["c"] - read).otherwise(below)
        read += r["c"]
    total = F.lit(found[0]["n"] if found else None).cast("long")
    return _interpolated(cum.withColumn("upto", F.col("upto") + below).withColumn("n", total), probs, names)
