"""Plan shape checks and properties of the unnesting steps."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marthouse.plans import documents as D
from marthouse.plans import marts as M
from marthouse.plans import readings as R
from marthouse.sources.schemas import WEB_SESSIONS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NORMALIZERS = [D.session_table, D.session_pages_table, D.session_actions_table, D.event_log_table,
               D.ticket_table, D.ticket_messages, D.user_recommendation_table,
               D.recommended_products_table, D.moderation_queue_table, D.moderation_flags_table]


@pytest.mark.parametrize("query", NORMALIZERS, ids=[q.__name__ for q in NORMALIZERS])
def test_normalizers_do_not_shuffle(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("query", [R.hottest_days, R.transform_readings, M.user_activity_mart,
                                   M.support_efficiency_mart, D.moderation_flag_counts,
                                   D.daily_active_users, D.hourly_event_counts])
def test_no_python_in_hot_paths(spark, sf001, query):
    assert "Python" not in _plan(query(spark, sf001))


def test_reading_scan_prunes_columns_and_pushes_the_category_filter(spark, sf001):
    plan = _plan(R.clean_readings(spark, sf001))
    assert "PushedFilters: [IsNotNull(out_in), EqualTo(out_in,In)]" in plan


@pytest.mark.parametrize("query", [R.transform_readings, R.cleaning_report, R.hottest_days, R.room_daily_temperature])
def test_readings_are_scanned_once(spark, sf001, query):
    # The only scan has filled the stored counts by then.
    assert "parquet" not in _plan(query(spark, sf001)).lower()


def test_activity_mart_reads_no_unused_column(spark, sf001):
    plan = _plan(M.user_activity_mart(spark, sf001))
    assert "device" not in plan


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["/a", "/b", "/c"])),
                                               max_size=6)), min_size=1, max_size=8))
def test_children_add_up_and_regroup_to_the_arrays(spark, arrays):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(f"s{i}", "u", t0, t0, pages, "d", None) for i, pages in enumerate(arrays)]
    sessions = spark.createDataFrame(rows, WEB_SESSIONS)
    pages = D.session_pages(sessions)
    assert pages.count() == sum(len(a) for a in arrays if a)
    regrouped = {r.session_id: [p.page for p in sorted(r.items, key=lambda x: x.page_order)]
                 for r in pages.groupBy("session_id").agg(
                     F.collect_list(F.struct("page_order", "page")).alias("items")).collect()}
    for i, a in enumerate(arrays):
        assert regrouped.get(f"s{i}", []) == (a or [])


def test_scale_conf_sizes_partitions():
    from marthouse.session import scale_conf
    conf = scale_conf(100 << 40)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert scale_conf(1 << 20)["spark.sql.shuffle.partitions"] == "200"
