"""Sensor readings: parsing rules, exact trimming and daily means."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marthouse.functions.parsing import parse_day_first_timestamp, parse_decimal_text
from marthouse.operators.quantiles import exact_quantiles
from marthouse.plans import readings as R
from tests.conftest import assert_same_rows

QUERIES = [
    (R.transform_readings, R.TRANSFORM_READINGS_SQL),
    (R.clean_readings, R.CLEAN_READINGS_SQL),
    (R.cleaning_report, R.CLEANING_REPORT_SQL),
    (R.profile_raw_readings, R.PROFILE_RAW_READINGS_SQL),
    (R.reading_category_counts, R.READING_CATEGORY_COUNTS_SQL),
    (R.room_daily_temperature, R.ROOM_DAILY_TEMPERATURE_SQL),
    (R.reading_quality_by_room, R.READING_QUALITY_BY_ROOM_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, which, query, sql):
    tables = f"{data_root}/{which}"
    assert_same_rows(query(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_top_days_match_on_values(spark, data_root, which):
    from tests.conftest import duck_rows, normalize
    tables = f"{data_root}/{which}"
    for query, sql in [(R.hottest_days, R.HOTTEST_DAYS_SQL), (R.coldest_days, R.COLDEST_DAYS_SQL)]:
        got = [r["avg_temp"] for r in query(spark, tables).collect()]
        want = [r[1] for r in duck_rows(tables, sql)]
        assert normalize([(x,) for x in got]) == normalize([(x,) for x in want])


def test_preview_is_first_ten_by_id(spark, odd):
    rows = R.readings_preview(spark, odd).collect()
    ids = [r["reading_id"] for r in rows]
    assert len(rows) == 10 and ids == sorted(ids, key=lambda s: s.encode())


def test_day_first_parsing(spark):
    df = spark.createDataFrame(
        [("3-4-2020 5:06",), ("31-02-2020 05:06",), ("02-06-2024 14:52 ",), ("2024-04-03 05:06",),
         ("bad",), (None,), ("12-03-2024 24:00",), ("01-03-2024 00:38",)], "s string")
    got = [r[0] for r in df.select(parse_day_first_timestamp("s")).collect()]
    assert got == [dt.datetime(2020, 4, 3, 5, 6), None, None, None, None, None, None,
                   dt.datetime(2024, 3, 1, 0, 38)]


def test_decimal_parsing(spark):
    df = spark.createDataFrame([("30",), ("-10.3",), ("NaN",), ("30F",), ("",), (None,),
                                ("err",), ("30d",), (" 30",), ("+2.5",)], "s string")
    got = [r[0] for r in df.select(parse_decimal_text("s")).collect()]
    assert got == [30.0, -10.3, None, None, None, None, None, None, None, 2.5]


def test_exact_quantiles_interpolate(spark):
    df = spark.range(1, 11).select(F.col("id").cast("double").alias("x"))
    row = exact_quantiles(df, "x", [0.05, 0.95], ["lo", "hi"]).first()
    assert row["lo"] == pytest.approx(1.45) and row["hi"] == pytest.approx(9.55)


def test_exact_quantiles_constant_and_empty(spark):
    const = spark.createDataFrame([(7.0,)] * 5, "x double")
    row = exact_quantiles(const, "x", [0.05, 0.95]).first()
    assert (row[0], row[1]) == (7.0, 7.0)
    empty = spark.createDataFrame([], "x double")
    row = exact_quantiles(empty, "x", [0.05, 0.95]).first()
    assert (row[0], row[1]) == (None, None)


def test_exact_quantiles_agree_with_numpy_on_skewed_values(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    values = np.concatenate([np.full(3000, 21.5), np.round(rng.normal(25, 8, 7000), 1)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    want = np.quantile(values, probs, method="linear")
    assert list(exact_quantiles(df, "x", probs).first()) == pytest.approx(list(want), rel=1e-12)


def test_partition_count_does_not_change_means(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/temp_readings.parquet")
    one = {r[0]: r[1] for r in R.daily(raw.coalesce(1)).collect()}
    many = {r[0]: r[1] for r in R.daily(raw.repartition(7)).collect()}
    assert one == many


def test_transform_job_writes_csv_outputs(spark, odd, scratch):
    from marthouse.sinks.files import write_csv
    raw = spark.read.parquet(f"{odd}/temp_readings.parquet").withColumnRenamed("out_in", "out/in")
    src = f"{scratch}/raw"
    write_csv(raw, src)
    result = R.transform_readings_job(spark, src, f"{scratch}/out")
    report = R.cleaning_report(spark, odd).first()
    assert (result.rows_valid, result.rows_kept) == (report["rows_valid"], report["rows_kept"])
    assert result.p5 == pytest.approx(report["p5"])
    daily = spark.read.option("header", True).csv(result.outputs["iot_temp_daily"])
    assert daily.columns == ["noted_date", "avg_temp", "cnt"]
    assert daily.count() == R.transform_readings(spark, odd).count()
    hot = spark.read.option("header", True).csv(result.outputs["top5_hottest_days"])
    assert hot.count() == 5


def test_profile_job_reports_three_views(spark, odd, scratch):
    from marthouse.sinks.files import write_csv
    raw = spark.read.parquet(f"{odd}/temp_readings.parquet").withColumnRenamed("out_in", "out/in")
    write_csv(raw, f"{scratch}/raw")
    prof = R.profile_readings_job(spark, f"{scratch}/raw")
    assert prof.summary.first()["n_rows"] == raw.count()
    assert prof.preview.count() == 10
    assert sum(r["n"] for r in prof.categories.collect()) == raw.count()


def test_top_days_ties_nulls_and_short_input(spark):
    from marthouse.operators.ranking import coldest_days, hottest_days
    from marthouse.sources.schemas import DAILY
    d = dt.date
    rows = [(d(2024, 1, 1), 30.0, 1), (d(2024, 1, 2), 34.0, 1), (d(2024, 1, 3), 34.0, 1),
            (d(2024, 1, 4), 20.0, 1), (d(2024, 1, 5), 25.0, 1), (d(2024, 1, 6), 25.0, 1),
            (d(2024, 1, 7), None, 1)]
    daily = spark.createDataFrame(rows, DAILY)
    hot = [r.noted_date.day for r in hottest_days(daily).collect()]
    assert hot == [2, 3, 1, 5, 6]
    cold = [r.noted_date.day for r in coldest_days(daily).collect()]
    assert cold == [4, 5, 6, 1, 2]
    assert [r.noted_date.day for r in hottest_days(daily, nulls_first=True).collect()][0] == 7
    three = spark.createDataFrame(rows[:3], DAILY)
    assert hottest_days(three).count() == 3


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-400, 1500), min_size=1, max_size=300))
def test_trim_agrees_with_pandas(spark, tenths):
    import pandas as pd
    from marthouse.operators.cleaning import trim_percentiles
    values = [t / 10 for t in tenths]
    df = spark.createDataFrame([(v,) for v in values], "temp double")
    got = sorted(r.temp for r in trim_percentiles(df, "temp").collect())
    s = pd.Series(values)
    lo, hi = s.quantile(0.05), s.quantile(0.95)
    want = sorted(v for v in values if lo <= v <= hi)
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_bounds_within_rank_error(spark, data_root, which):
    import numpy as np
    from marthouse.operators.cleaning import parse_readings
    tables = f"{data_root}/{which}"
    raw = spark.read.parquet(f"{tables}/temp_readings.parquet")
    vals = np.sort([r.temp for r in parse_readings(raw).select("temp").collect()])
    n = len(vals)
    row = R.approx_temperature_bounds(spark, tables).first()
    for p, got in [(0.05, row.p5), (0.95, row.p95)]:
        exact_rank = p * (n - 1) + 1
        lo = np.searchsorted(vals, got, "left") + 1
        hi = np.searchsorted(vals, got, "right")
        assert lo - 0.001 * n <= exact_rank <= hi + 0.001 * n


def test_report_without_valid_rows(spark):
    from marthouse.sources.schemas import RAW_READINGS
    # Made-up raw rows, none of them valid.
    raw = spark.createDataFrame([("r1", "room", "bad", "30", "In"), ("r2", "room", "1-1-2024 1:1", "30", "in"),
                                 ("r3", "room", "1-1-2024 1:1", "NaN", "In")], RAW_READINGS)
    row = R.report(raw).first()
    assert tuple(row) == (None, None, 0, 0)
    assert R.daily(raw).count() == 0
