"""Replicas brought up to date by changes equal full replications."""

from __future__ import annotations

import datetime as dt

import pytest

from marthouse.plans import replication as R
from marthouse.plans.documents import relational_frames
from marthouse.sinks.versions import version_numbers
from marthouse.sources.schemas import REVIEW_DOCS, WEB_SESSIONS
from tests.conftest import normalize

T = dt.datetime(2024, 5, 1)


def collections(spark, sessions, reviews):
    """Made-up documents from (id, pages) and (id, flags)."""
    return {"web_sessions": spark.createDataFrame([(i, "u", T, T, pages, "mobile", ["a"]) for i, pages in sessions], WEB_SESSIONS),
            "review_docs": spark.createDataFrame([(i, "u", "p", "text", 3, "pending", flags, T) for i, flags in reviews], REVIEW_DOCS)}


def assert_replica(spark, root, docs):
    for table, frame in relational_frames(docs).items():
        assert normalize(map(tuple, R.read_replica(spark, root, table).collect())) == normalize(map(tuple, frame.collect())), table


def test_only_changes_are_written(spark, scratch):
    first = collections(spark, [("s1", ["x"]), ("s2", None), ("s2", None), ("s3", ["a", None]), ("s4", [])], [("r1", ["f"]), ("r2", None)])
    second = collections(spark, [("s1", ["x", "y"]), ("s2", None), ("s3", [None, "a"]), ("s5", ["new"])], [("r2", None), ("r1", ["f"])])
    counts = {r.table_name: tuple(r)[1:] for r in R.apply_export(spark, first, scratch).collect()}
    assert counts == {"web_sessions": (4, 0, 0, 0), "review_docs": (2, 0, 0, 0)}
    assert_replica(spark, scratch, first)
    counts = {r.table_name: tuple(r)[1:] for r in R.apply_export(spark, second, scratch).collect()}
    assert counts == {"web_sessions": (1, 3, 1, 0), "review_docs": (0, 0, 0, 2)}  # a copy less is a change, too
    assert_replica(spark, scratch, second)
    R.apply_export(spark, second, scratch)
    assert version_numbers(spark, scratch) == [1, 2]  # nothing to write
    R.compact_replica(spark, scratch)
    assert_replica(spark, scratch, second)
    R.apply_export(spark, first, scratch)  # what was deleted comes back
    assert_replica(spark, scratch, first)


def test_a_failed_load_leaves_the_replica(spark, scratch):
    docs = collections(spark, [("s1", ["x"])], [("r1", None)])
    R.apply_export(spark, docs, scratch)
    broken = collections(spark, [("s1", ["x"]), ("s2", [])], [("r2", None)])
    broken["web_sessions"] = broken["web_sessions"].selectExpr("session_id", "if(session_id = 's2', NULL, user_id) AS user_id", "start_time",
                                                               "end_time", "pages_visited", "device", "actions")
    with pytest.raises(Exception, match="user_id"):
        R.apply_export(spark, broken, scratch)
    assert_replica(spark, scratch, docs)
