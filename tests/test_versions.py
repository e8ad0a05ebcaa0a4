"""Versions of tables: shared partitions, competing loads, failures."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marthouse.plans import loading as L
from marthouse.sinks import versions as V
from marthouse.sources.schemas import DAILY, DAILY_MART

D = dt.date
NOW = dt.datetime(2025, 1, 2)


def folders(spark, root, table, number):
    return V._tables(spark, root, number)[table]["parts"]


def test_upsert_rewrites_only_the_months_of_its_rows(spark, scratch):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(300)]
    mart = spark.createDataFrame([(d, 1.0, i, NOW) for i, d in enumerate(days)], DAILY_MART)
    L._publish_mart(spark, scratch, mart)
    batch = spark.createDataFrame([(D(2024, 10, 28) - dt.timedelta(days=i), 50.0 + i, 7) for i in range(8)], DAILY)
    out = L.incremental_load(spark, batch, scratch, now=NOW)
    before, after = folders(spark, scratch, L.MART, 1), folders(spark, scratch, L.MART, 2)
    assert set(before) == set(after) and {m for m in after if before[m] != after[m]} == {"2024-10"}
    assert out.count() == 302 and out.where("avg_temp >= 50").count() == 8
    assert V.read_version(spark, scratch, L.MART, 1).where("avg_temp >= 50").count() == 0  # older versions stay readable
    assert [r.avg_temp for r in V.read_version(spark, scratch, L.HOTTEST).collect()][0] == 57.0


def test_competing_loads_are_all_applied(spark, scratch):
    L._publish_mart(spark, scratch, spark.createDataFrame([(D(2024, 1, 31), 0.0, 0, NOW)], DAILY_MART))

    def add(day):
        rows = spark.createDataFrame([(D(2024, 1, day), float(day), day), (D(2024, 1 + day, 1), float(day), day)], DAILY)
        return L.upsert_mart(spark, rows, scratch, NOW).count()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(1, 5)))
    assert V.version_numbers(spark, scratch) == [1, 2, 3, 4, 5]
    final = V.read_version(spark, scratch, L.MART)
    assert sorted(r.noted_date for r in final.collect()) == sorted(
        [D(2024, 1, 31), *(D(2024, 1, d) for d in range(1, 5)), *(D(2024, 1 + d, 1) for d in range(1, 5))])


def test_a_file_is_created_once(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: V.create_once(spark, f"{scratch}/versions/000000000001", f"text of {i}"), range(24)))
    assert sum(won) == 1
    with open(f"{scratch}/versions/000000000001") as f:
        assert f.read() == f"text of {won.index(True)}"


def test_losing_load_starts_again_from_the_winner(spark, scratch):
    seen = []

    def slow(load):
        seen.append("t" in load)
        if len(seen) == 1:  # another load is published in the meantime
            V.load_tables(spark, scratch, lambda other: other.write("t", spark.range(3)))
        load.append("t", spark.range(10, 12))

    assert V.load_tables(spark, scratch, slow) == 2
    assert seen == [False, True] and V.read_version(spark, scratch, "t").count() == 5
    assert len(os.listdir(f"{scratch}/data")) == 2  # the files of the lost attempt are gone

    def always_late(load):
        load.write("t", spark.range(7))
        V.load_tables(spark, scratch, lambda other: other.write("t", spark.range(1)))

    with pytest.raises(V.LoadConflict):
        V.load_tables(spark, scratch, always_late, attempts=2)
    assert V.read_version(spark, scratch, "t").count() == 1
    assert V.load_tables(spark, scratch, lambda load: None) == V.version_numbers(spark, scratch)[-1] == 4  # nothing written, no version


def test_failed_load_leaves_the_newest_version(spark, scratch):
    V.load_tables(spark, scratch, lambda load: load.write("t", spark.range(4), F.col("id").cast("string")))

    def broken(load):
        load.write("t", spark.range(9))
        raise RuntimeError("made-up failure in the middle of a load")

    with pytest.raises(RuntimeError, match="made-up"):
        V.load_tables(spark, scratch, broken)
    with pytest.raises(ValueError, match="not to be replaced"):
        V.load_tables(spark, scratch, lambda load: load.write("t", spark.range(2), F.col("id").cast("string"), instead_of=["1"]))
    assert V.version_numbers(spark, scratch) == [1] and V.read_version(spark, scratch, "t").count() == 4
    with pytest.raises(FileNotFoundError):
        V.read_version(spark, scratch, "other")
