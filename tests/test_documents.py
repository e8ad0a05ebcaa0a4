"""Document normalization, reports over collections, and the marts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marthouse.plans import documents as D
from marthouse.plans import marts as M
from marthouse.sinks.publish import published_runs, read_published
from marthouse.sources.schemas import WEB_SESSIONS
from tests.conftest import assert_same_rows, duck_rows, normalize

QUERIES = [
    (D.session_table, D.SESSION_TABLE_SQL),
    (D.session_pages_table, D.SESSION_PAGES_SQL),
    (D.session_actions_table, D.SESSION_ACTIONS_SQL),
    (D.event_log_table, D.EVENT_LOG_TABLE_SQL),
    (D.ticket_table, D.TICKET_TABLE_SQL),
    (D.ticket_messages, D.TICKET_MESSAGES_SQL),
    (D.user_recommendation_table, D.USER_RECOMMENDATION_TABLE_SQL),
    (D.recommended_products_table, D.RECOMMENDED_PRODUCTS_SQL),
    (D.moderation_queue_table, D.MODERATION_QUEUE_TABLE_SQL),
    (D.moderation_flags_table, D.MODERATION_FLAGS_SQL),
    (D.required_field_check, D.REQUIRED_FIELD_CHECK_SQL),
    (D.event_type_page_counts, D.EVENT_TYPE_PAGE_COUNTS_SQL),
    (D.moderation_flag_counts, D.MODERATION_FLAG_COUNTS_SQL),
    (D.recommended_product_popularity, D.RECOMMENDED_PRODUCT_POPULARITY_SQL),
    (D.session_page_counts, D.SESSION_PAGE_COUNTS_SQL),
    (D.daily_active_users, D.DAILY_ACTIVE_USERS_SQL),
    (D.hourly_event_counts, D.HOURLY_EVENT_COUNTS_SQL),
    (M.session_durations, M.SESSION_DURATIONS_SQL),
    (M.user_activity_mart, M.USER_ACTIVITY_MART_SQL),
    (M.user_activity_session_weighted, M.USER_ACTIVITY_SESSION_WEIGHTED_SQL),
    (M.support_efficiency_mart, M.SUPPORT_EFFICIENCY_MART_SQL),
    (M.ticket_first_response, M.TICKET_FIRST_RESPONSE_SQL),
    (M.device_usage, M.DEVICE_USAGE_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, which, query, sql):
    tables = f"{data_root}/{which}"
    assert_same_rows(query(spark, tables), tables, sql)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, WEB_SESSIONS)


def test_fanout_weighting_hand_case(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("s1", "u", t0, t0 + dt.timedelta(minutes=10), ["a", "b"], "mobile", ["x", "y"]),
            ("s2", "u", t0, t0 + dt.timedelta(minutes=40), ["a", "b", "c"], "mobile", ["x", "y", "z", "w"]),
            ("s3", "u", t0, t0 + dt.timedelta(minutes=100), None, "mobile", [])]
    stats = M.session_stats(_sessions(spark, rows))
    fan = M.activity_mart(stats, "fanout").first()
    plain = M.activity_mart(stats, "session").first()
    assert fan["sessions_count"] == 3 and fan["total_pages_visited"] == 5 and fan["total_actions"] == 6
    assert fan["avg_session_duration_minutes"] == pytest.approx(620 / 17)
    assert plain["avg_session_duration_minutes"] == pytest.approx(50.0)


def test_fractional_and_negative_durations(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("s1", "u", t0, t0 + dt.timedelta(seconds=90.5), None, "d", None),
            ("s2", "v", t0, t0 - dt.timedelta(minutes=3), None, "d", None)]
    got = {r["session_id"]: r["duration_minutes"] for r in
           M.session_stats(_sessions(spark, rows)).select(
               "session_id", (F.col("micros") / 6e7).alias("duration_minutes")).collect()}
    assert got["s1"] == pytest.approx(1.5083333333) and got["s2"] == pytest.approx(-3.0)


def test_null_required_field_fails(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("s1", None, t0, t0, None, "d", None)]
    with pytest.raises(Exception, match="required field is NULL"):
        D.user_sessions(_sessions(spark, rows)).collect()


def test_children_keep_order_repeats_and_null_elements(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("s1", "u", t0, t0, ["/a", "/a", None], "d", []), ("s2", "u", t0, t0, None, "d", None)]
    pages = D.session_pages(_sessions(spark, rows)).orderBy("page_order").collect()
    assert [(r.page, r.page_order) for r in pages] == [("/a", 1), ("/a", 2), (None, 3)]
    assert D.session_actions(_sessions(spark, rows)).count() == 0


def test_replication_is_all_or_nothing(spark, sf001, scratch):
    root = f"{scratch}/replica"
    counts = {r.table_name: r.n_rows for r in
              D.replicate(spark, D.read_collections(spark, sf001), root).collect()}
    want = {r[0]: r[1] for r in duck_rows(sf001, D.REPLICATE_COLLECTIONS_SQL)}
    assert counts == want
    good = published_runs(spark, root)
    broken = D.read_collections(spark, sf001)
    broken["review_docs"] = broken["review_docs"].withColumn(
        "rating", F.when(F.col("review_id") == F.lit(broken["review_docs"].first()["review_id"]),
                         F.lit(None).cast("int")).otherwise(F.col("rating")))
    with pytest.raises(Exception):
        D.replicate(spark, broken, root)
    assert published_runs(spark, root) == good
    assert read_published(spark, root, "user_sessions").count() == counts["user_sessions"]


def test_replication_from_json_exports(spark, odd, scratch):
    audit = {r.collection: (r.n_documents, r.n_equal) for r in
             D.export_collections_job(spark, D.read_collections(spark, odd), f"{scratch}/exp").collect()}
    want = {r[0]: (r[1], r[2]) for r in duck_rows(odd, D.EXPORT_COLLECTIONS_SQL)}
    assert audit == want
    from marthouse.sinks.publish import latest_run
    counts = {r.table_name: r.n_rows for r in
              D.replicate_from_exports(spark, latest_run(spark, f"{scratch}/exp"), f"{scratch}/rep").collect()}
    assert counts == {r[0]: r[1] for r in duck_rows(odd, D.REPLICATE_COLLECTIONS_SQL)}


def test_build_marts_reads_the_replica(spark, sf001, scratch):
    D.replicate(spark, D.read_collections(spark, sf001), f"{scratch}/replica")
    out = {r.mart_name: r.n_rows for r in
           M.build_marts_job(spark, f"{scratch}/replica", f"{scratch}/marts").collect()}
    assert out == {r[0]: r[1] for r in duck_rows(sf001, M.BUILD_MARTS_SQL)}
    mart = read_published(spark, f"{scratch}/marts", "user_activity_mart")
    assert normalize(tuple(r) for r in mart.collect()) == normalize(
        tuple(r) for r in M.user_activity_mart(spark, sf001).collect())


def test_activity_mart_plan_has_no_expand_or_python(spark, sf001):
    plan = M.user_activity_mart(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "Python" not in plan


def test_approx_quantiles_within_rank_error(spark, sf001):
    import numpy as np
    got = {r.device: r for r in M.approx_session_duration_quantiles(spark, sf001).collect()}
    durations = {}
    for r in M.session_durations(spark, sf001).join(
            spark.read.parquet(f"{sf001}/web_sessions.parquet").select("session_id", "device"),
            "session_id").collect():
        durations.setdefault(r.device, []).append(r.duration_minutes)
    for device, vals in durations.items():
        vals = np.sort(vals)
        n = len(vals)
        for q, col in [(0.5, "median_minutes"), (0.95, "p95_minutes")]:
            v = got[device][col]
            lo = np.searchsorted(vals, v, "left")
            hi = np.searchsorted(vals, v, "right")
            assert min(abs(lo - q * n), abs(hi - q * n)) <= 0.01 * n + 1


def test_approx_distinct_users_within_error(spark, sf001):
    exact = {r.day: r.n_users for r in D.daily_active_users(spark, sf001).collect()}
    approx = {r.day: r.approx_users for r in D.approx_distinct_users_by_day(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_replication_audit_and_child_ids(spark, odd, scratch):
    D.replicate(spark, D.read_collections(spark, odd), f"{scratch}/rep")
    audit = {r.collection: r.n_documents for r in read_published(spark, f"{scratch}/rep", D.AUDIT_TABLE).collect()}
    assert audit == {t: spark.read.parquet(f"{odd}/{t}.parquet").count() for t in D.REQUIRED}
    pages = read_published(spark, f"{scratch}/rep", "session_pages")
    assert pages.select("id").distinct().count() == pages.count()


def _write_lines(path, lines):
    import os
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.json", "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_exports_with_truncated_or_incomplete_documents_fail(spark, odd, scratch):
    D.export_collections_job(spark, D.read_collections(spark, odd), f"{scratch}/exp")
    # Made-up session documents: one cut off mid-way.
    _write_lines(f"{scratch}/bad/web_sessions", [
        '{"session_id":"s1","user_id":"u1","start_time":"2024-01-01T00:00:00","end_time":"2024-01-01T00:10:00","device":"mobile"}',
        '{"session_id":"s2","user_id":"u2","start_time":"2024-01-'])
    for name in ["site_events", "ticket_docs", "recommendation_docs", "review_docs"]:
        _write_lines(f"{scratch}/bad/{name}", [])
    with pytest.raises(Exception):
        D.replicate_from_exports(spark, f"{scratch}/bad", f"{scratch}/rep").collect()
    # A document without a required key.
    _write_lines(f"{scratch}/bad/web_sessions", [
        '{"session_id":"s1","start_time":"2024-01-01T00:00:00","end_time":"2024-01-01T00:10:00","device":"mobile"}'])
    with pytest.raises(Exception, match="required field is NULL"):
        D.replicate_from_exports(spark, f"{scratch}/bad", f"{scratch}/rep").collect()
    from marthouse.sinks.publish import published_runs
    assert published_runs(spark, f"{scratch}/rep") == []
