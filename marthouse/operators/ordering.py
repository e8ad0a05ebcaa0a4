"""Running totals in a global order, without moving every row into one task.

``running_total`` adds to each row the sum of a weight over all rows that
come before it or are it, in the order of a key and tie-breaking columns, and
the grand total. With a weight of 1 this is a dense row position; with value
counts it gives cumulative counts for exact quantiles.

A global ``Window.orderBy`` would put every row in one partition. Instead the
rows are range partitioned by the key and the tie-breaking columns, so that a
key shared by very many rows is split too. Each range is ordered on its own
and offset by the totals of the ranges before it, one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, weight: str | None = None, tiebreak: list[str] | None = None) -> DataFrame:
    """``df`` plus ``upto`` (running sum of ``weight``) and ``n`` (total weight).

    ``weight`` defaults to 1 per row. The rows are checkpointed with the number of
    their range, so that both steps below see the same ranges.
    """
    order = [F.col(c).asc() for c in [key, *(tiebreak or [])]]
    ranged = (df.withColumn("_w", F.col(weight) if weight else F.lit(1).cast("long"))
              .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum("_w").alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"),
        F.sum("_total").over(Window.partitionBy(F.lit(1))).alias("n"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per shuffle partition, so small enough to broadcast.
    return (ranged.withColumn("_within", F.sum("_w").over(within)).join(F.broadcast(totals), "_range")
            .select(*df.columns, "n", (F.col("_before") + F.col("_within")).alias("upto")))
