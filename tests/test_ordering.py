"""Running totals in a global order agree with a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marthouse.operators.ordering import running_total


def test_row_positions_match_a_sort(spark):
    rng = random.Random(5)
    # Many ties on the key (a hot value included), broken by the id.
    rows = [(f"id{i:05d}", float(rng.choice([1.5, 2.0, 2.0, 2.0, 3.25, rng.uniform(-5, 5)])))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "pid string, key double").repartition(4)
    got = {r.pid: (r.upto, r.n) for r in running_total(df, "key", tiebreak=["pid"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {pid: (i + 1, len(rows)) for i, (pid, _) in enumerate(ordered)}


def test_one_shared_key_is_spread_over_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(4000).select(F.lit(1.0).alias("key"), "id")
        counts = running_total(df, "key", tiebreak=["id"]).groupBy(F.spark_partition_id()).count().collect()
        totals = running_total(df, "key", tiebreak=["id"]).where(F.col("upto") != F.col("id") + 1).count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert totals == 0 and max(r["count"] for r in counts) < 2500


def test_weighted_running_sum(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (5.0, 6), (-1.0, 2)], "v double, c long")
    assert {r.v: r.upto for r in running_total(df, "v", "c").collect()} == {-1.0: 2, 1.0: 5, 2.0: 6, 5.0: 12}
