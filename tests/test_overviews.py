"""Payroll changes, funnels, overviews, outages, histories and the event log against their reference SQL."""

from __future__ import annotations

import os

import pytest

from marthouse.plans import loading, marts, moderation, payroll, readings, topics
from tests.conftest import assert_same_rows

REVIEWS = "review_id string, review_text string, rating int, moderation_status string, flags array<string>"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (payroll.payroll_changes, payroll.PAYROLL_CHANGES_SQL),
    (marts.purchase_funnel_by_day, marts.PURCHASE_FUNNEL_BY_DAY_SQL),
    (marts.user_overview_mart, marts.USER_OVERVIEW_MART_SQL),
    (topics.event_message_faults, topics.EVENT_MESSAGE_FAULTS_SQL),
    (topics.unified_event_log, topics.UNIFIED_EVENT_LOG_SQL),
    (marts.ticket_last_session, marts.TICKET_LAST_SESSION_SQL),
    (readings.sensor_outages, readings.SENSOR_OUTAGES_SQL),
    (loading.daily_mart_history, loading.DAILY_MART_HISTORY_SQL),
])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(query(spark, tables), tables, sql)


def test_transfer_report(spark, sf001):
    assert_same_rows(payroll.payroll_transfer_report(spark, sf001), sf001, payroll.PAYROLL_TRANSFER_REPORT_SQL)


def test_a_record_without_salary_stops_the_transfer_report(spark, scratch):
    # Made-up staff for the test.
    staff = spark.createDataFrame([("k", "1", "Ann", "x", None)],
                                  "object_key string, emp_code string, full_name string, department string, salary string")
    with pytest.raises(Exception, match="not an integer"):
        payroll.transfer_snapshots(staff, scratch, "1").collect()


def test_transfers_keep_line_breaks_and_earlier_files(spark, scratch):
    # Made-up staff for the test.
    rows = [("2024/a b.csv", "1", 'Ann "A"\nLee', "x,y", "3"), ("2024/a b.csv", "2", "", None, "4"), ("k", None, None, None, None)]
    staff = spark.createDataFrame(rows, "object_key string, emp_code string, full_name string, department string, salary string")
    for transfer in ("1", "2"):
        assert [tuple(r) for r in payroll.transfer_snapshots(staff, scratch, transfer).collect()] == [("2024/a b.csv", 2, 4, 4, 3)]
    assert {"transfer=1", "transfer=2"} <= set(os.listdir(scratch))


def test_held_out_metrics(spark, sf001):
    rejected, approved = sorted(moderation.review_moderation_classifier_metrics(spark, sf001).collect(), key=lambda r: r["class"] != "rejected")
    total = rejected.n_reviews + approved.n_reviews
    assert total == rejected.n_predicted + approved.n_predicted
    assert rejected.accuracy == approved.accuracy > max(rejected.n_reviews, approved.n_reviews) / total
    few = spark.createDataFrame([("r1", "made up", 5, "approved", None)], REVIEWS)
    assert sorted(map(tuple, moderation.held_out_metrics(few).collect())) == [
        ("approved", 1, None, None, None, None, None), ("rejected", 0, None, None, None, None, None)]
