"""Daily mart loads: look-back window, upsert semantics, all-or-nothing publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marthouse.operators.merge import last_n_days, upsert
from marthouse.plans import loading as L
from marthouse.sinks.files import write_csv
from marthouse.sinks.versions import read_version, version_numbers
from marthouse.sources.schemas import DAILY, DAILY_MART
from tests.conftest import assert_same_rows, normalize

QUERIES = [
    (L.recent_staged_days, L.RECENT_STAGED_DAYS_SQL),
    (L.merged_mart, L.LOAD_READINGS_INCREMENTAL_SQL),
    (L.load_readings_incremental, L.LOAD_READINGS_INCREMENTAL_SQL),
    (L.load_readings_full, L.LOAD_READINGS_FULL_SQL),
    (L.upsert_all_staged_days, L.UPSERT_ALL_STAGED_DAYS_SQL),
    (L.mart_hottest_days, L.MART_HOTTEST_DAYS_SQL),
    (L.mart_coldest_days, L.MART_COLDEST_DAYS_SQL),
    (L.readings_to_mart_full, L.READINGS_TO_MART_FULL_SQL),
    (L.readings_to_mart_incremental, L.READINGS_TO_MART_INCREMENTAL_SQL),
]

D = dt.date
NOW = dt.datetime(2025, 1, 2, 3, 4, 5)
OLD = dt.datetime(2024, 12, 1)


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def test_window_covers_eight_dates(spark):
    batch = spark.createDataFrame([(D(2024, 1, 20), 1.0, 1), (D(2024, 1, 13), 2.0, 2),
                                   (D(2024, 1, 12), 3.0, 3)], DAILY)
    got = sorted(r.noted_date for r in last_n_days(batch, "noted_date", 7).collect())
    assert got == [D(2024, 1, 13), D(2024, 1, 20)]
    assert last_n_days(spark.createDataFrame([], DAILY), "noted_date", 7).count() == 0


def _mart(spark, rows):
    return spark.createDataFrame(rows, DAILY_MART)


def test_upsert_semantics(spark):
    target = _mart(spark, [(D(2024, 1, 1), 1.0, 10, OLD), (D(2024, 1, 2), 2.0, 20, OLD),
                           (D(2024, 1, 3), 3.0, 30, None)])
    source = spark.createDataFrame([(D(2024, 1, 1), 1.5, 11),      # changed
                                    (D(2024, 1, 2), 2.0, 20),      # unchanged: restamped
                                    (D(2024, 1, 4), None, 40)],    # new, NULL mean
                                   DAILY)
    got = {r.noted_date: tuple(r)[1:] for r in upsert(target, source, ["noted_date"], NOW).collect()}
    assert got == {D(2024, 1, 1): (1.5, 11, NOW), D(2024, 1, 2): (2.0, 20, NOW),
                   D(2024, 1, 3): (3.0, 30, None), D(2024, 1, 4): (None, 40, NOW)}


def test_upsert_rejects_repeated_key(spark):
    target = _mart(spark, [(D(2024, 1, 1), 1.0, 10, OLD)])
    source = spark.createDataFrame([(D(2024, 1, 5), 1.0, 1), (D(2024, 1, 5), 2.0, 2)], DAILY)
    with pytest.raises(Exception, match="repeated key"):
        upsert(target, source, ["noted_date"], NOW).collect()


def test_incremental_rerun_is_idempotent_and_failure_keeps_previous(spark, sf001, scratch):
    batch = spark.read.parquet(f"{sf001}/temp_daily_staged.parquet")
    initial = spark.read.parquet(f"{sf001}/temp_daily_mart.parquet")
    root = f"{scratch}/mart"
    first = normalize(tuple(r) for r in L.incremental_load(
        spark, batch, root, initial, 7, NOW, staging_root=f"{scratch}/staging").collect())
    again = normalize(tuple(r) for r in L.incremental_load(
        spark, batch, root, initial, 7, NOW, staging_root=f"{scratch}/staging").collect())
    assert first == again
    runs = version_numbers(spark, root)
    bad = batch.unionByName(batch.orderBy("noted_date", ascending=False).limit(1))
    with pytest.raises(Exception):
        L.incremental_load(spark, bad, root, initial, 7, NOW)
    assert version_numbers(spark, root) == runs
    assert normalize(tuple(r) for r in read_version(spark, root, L.MART).collect()) == first
    hot = read_version(spark, root, L.HOTTEST).collect()
    assert len(hot) == 5 and hot[0].avg_temp is None


def test_full_load_from_typed_csv(spark, sf001, scratch):
    batch = spark.read.parquet(f"{sf001}/temp_daily_staged.parquet")
    write_csv(batch, f"{scratch}/staged")
    staged = L.read_staged_csv(spark, f"{scratch}/staged")
    out = L.full_load(spark, staged, f"{scratch}/full", NOW)
    assert out.count() == batch.count()
    assert {r.updated_at for r in out.collect()} == {NOW}
    assert read_version(spark, f"{scratch}/full", L.COLDEST).count() == 5


def test_typed_csv_read_fails_on_text(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write("noted_date,avg_temp,cnt\n2024-01-01,abc,3\n")
    with pytest.raises(Exception):
        L.read_staged_csv(spark, path).collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.floats(-50, 50)),
                          st.integers(0, 100)), unique_by=lambda t: t[0], max_size=12),
       st.lists(st.tuples(st.integers(0, 30), st.floats(-50, 50), st.integers(0, 100)),
                unique_by=lambda t: t[0], max_size=12))
def test_upsert_is_idempotent_at_fixed_clock(spark, src, tgt):
    base = D(2024, 1, 1)
    source = spark.createDataFrame([(base + dt.timedelta(days=d), v, c) for d, v, c in src], DAILY)
    target = _mart(spark, [(base + dt.timedelta(days=d), v, c, OLD) for d, v, c in tgt])
    once = upsert(target, source, ["noted_date"], NOW)
    twice = upsert(once, source, ["noted_date"], NOW)
    assert normalize(tuple(r) for r in once.collect()) == normalize(tuple(r) for r in twice.collect())
    assert once.count() == len({d for d, _, _ in src} | {d for d, _, _ in tgt})
