"""The stored percentile band: exact after every load, from a narrow part of the stored temperatures."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marthouse.operators.quantiles import narrowed_quantiles, value_range
from marthouse.plans import temperature_band as T
from marthouse.sinks.versions import read_version
from tests.conftest import assert_same_rows

RAW = "reading_id string, room_id string, noted_date string, temp string, out_in string"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_shift_matches_reference_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(T.temperature_band_shift(spark, tables), tables, T.TEMPERATURE_BAND_SHIFT_SQL)


def readings(day: int, temps: list[float]) -> list[tuple]:
    return [(f"{day}-{i}", "r", f"{day:02}-01-2024 10:00", f"{t:.3f}", "In") for i, t in enumerate(temps)]


def test_days_are_added_and_replaced(spark, scratch):
    random_ = random.Random(3)
    days = {d: [random_.gauss(20, 8) for _ in range(400)] for d in range(1, 6)}

    def load(*chosen):
        rows = [r for d in chosen for r in readings(d, days[d])]
        number = T.store_days(spark, T.count_days(spark.createDataFrame(rows, RAW)), scratch)
        return number, tuple(T.temperature_band(spark, scratch).first())

    def band(*known):
        return tuple(np.quantile([float(f"{t:.3f}") for d in known for t in days[d]], [0.05, 0.95]))

    first, found = load(1, 2, 3)
    assert found == pytest.approx(band(1, 2, 3), rel=1e-12)
    before = band(1, 2, 3)
    days[3] = [*days[3], *[-40.0] * 300]  # late readings
    assert load(3, 4, 5)[1] == pytest.approx(band(1, 2, 3, 4, 5), rel=1e-12)
    assert tuple(T.temperature_band(spark, scratch, first).first()) == pytest.approx(before, rel=1e-12)
    assert read_version(spark, scratch, T.HISTOGRAM).agg(F.sum("c")).first()[0] == 2300
    empty = T.count_days(spark.createDataFrame([], RAW))
    assert T.store_days(spark, empty, scratch) == first + 1  # nothing new, no version


def test_no_readings_no_band(spark, scratch):
    T.store_days(spark, T.count_days(spark.createDataFrame([], RAW)), scratch)
    assert tuple(T.temperature_band(spark, scratch).first()) == (None, None)


@pytest.mark.parametrize("seed", range(6))
def test_narrowed_quantiles_equal_brute_force(spark, seed):
    random_ = random.Random(seed)
    kinds = [lambda: 0.0, lambda: random_.gauss(0, 3), lambda: float(random_.randint(-2, 2)), lambda: random_.choice([1e-300, -1e300, 7.0])]
    data = [random_.choice(kinds[:seed % 4 + 1])() for _ in range(random_.choice([1, 2, 300]))]
    values = (spark.createDataFrame([(v,) for v in data], "v double").groupBy("v").agg(F.count("*").alias("c"))
              .withColumn("range", value_range(F.col("v"))))
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    found = narrowed_quantiles(values.select("range", "c"), values, probs, [f"q{i}" for i in range(5)]).first()
    assert tuple(found) == pytest.approx(tuple(np.quantile(data, probs)), rel=1e-12)


def test_ranges_follow_the_values(spark):
    values = sorted({s * 10.0 ** (e / 7) for e in range(-2100, 2100, 11) for s in (-1, 1)} | {0.0, 5e-324, 1.7e308})
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(value_range(F.col("v"))).collect()]
    assert found == sorted(found)
