"""As-of joins: for each row the newest row of another table that is not later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, time: str, others: DataFrame, other_time: str, key: str, tie: str, name: str) -> DataFrame:
    """``rows`` with a struct ``name``: the row of ``others`` with the same key and the latest time at or before ``time``.

    Of several at that time it is the one with the greatest ``tie``; NULL if there is none. Both tables are put into
    one timeline per key and day, so a key with very many rows is worked on in as many parts as it has days.
    What was newest at the end of the days before is handed on as a row at the start of each day.
    """
    row, other = F.struct(*rows.columns), F.struct(other_time, tie, *[c for c in others.columns if c not in (other_time, tie)])
    columns = ["key", "at", "kind", "other", "row"]

    def placed(frame: DataFrame, at: str, kind: int, found: Column, own: Column) -> DataFrame:
        return frame.select(F.col(key).alias("key"), F.col(at).alias("at"), F.lit(kind).alias("kind"), found.alias("other"), own.alias("row"))

    other_kind, row_kind = others.select(other.alias("s")).schema["s"].dataType, rows.select(row.alias("s")).schema["s"].dataType
    line = placed(others, other_time, 1, other, F.lit(None).cast(row_kind)).unionByName(
        placed(rows, time, 2, F.lit(None).cast(other_kind), row)).withColumn("day", F.to_date("at"))
    days = line.groupBy("key", "day").agg(F.max("other").alias("newest"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row per day
    handed_on = days.select("key", "day", F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("kind"),
                            F.max("newest").over(earlier).alias("other"), F.lit(None).cast(row_kind).alias("row"))
    so_far = Window.partitionBy("key", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    joined = line.select("day", *columns).unionByName(handed_on).withColumn("found", F.max("other").over(so_far))
    return joined.where("kind = 2").select("row.*", F.col("found").alias(name))
