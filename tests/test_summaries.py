"""Sketches within their errors, final counts across restarts, times in other zones, as-of joins."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from marthouse.functions.time import duration_minutes, iso_text
from marthouse.operators.profiling import frequent_values
from marthouse.plans import audience, loading, streams
from marthouse.sources.schemas import DAILY, DAILY_MART, TOPIC_RECORD
from marthouse.sources.topics import TopicSource
from marthouse.streaming import topics as S

D, T = dt.date, dt.datetime


def test_frequent_values_are_within_the_error(spark):
    table = spark.range(200_000).select(
        F.col("id").cast("string").alias("unique"), F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 50 == 1, "").otherwise(
            (F.col("id") % 1000).cast("string")).alias("mixed"), (F.sqrt("id") / 4).cast("int").alias("skewed")).repartition(7)
    found = {(r.column_name, r.value): r.approx_count for r in frequent_values(table).collect()}
    exact = {(c, str(v) if v is not None else None): n for c in table.columns for v, n in table.groupBy(c).count().collect()}
    assert all(key in found for key, n in exact.items() if n >= 1000)
    assert all(exact[key] >= 800 and abs(exact[key] - n) <= 200 for key, n in found.items())
    assert ("mixed", None) in found and ("mixed", "") in found and not any(c == "unique" for c, _ in found)
    assert frequent_values(table.where("false")).count() == 0


def test_returning_users_come_from_stored_days(spark, scratch):
    rng = random.Random(5)
    rows = [(f"user {rng.randrange(60_000)}", T(2024, 1, 1) + dt.timedelta(days=rng.randrange(21))) for _ in range(120_000)]
    sessions = spark.createDataFrame([*rows, ("", T(2024, 3, 1))], "user_id string, start_time timestamp_ntz").checkpoint()
    old = sessions.where("start_time < '2024-01-20'")
    audience.add_days(spark, old, scratch)
    summaries = audience.add_days(spark, sessions, scratch)
    assert summaries.groupBy("day").count().where("count > 1").isEmpty()
    weeks = {}
    for user, time in [*rows, ("", T(2024, 3, 1))]:
        weeks.setdefault(time.date() - dt.timedelta(days=time.weekday()), set()).add(user)
    found = {r.week_start: r for r in audience.returning_users(summaries).collect()}
    assert set(found) == set(weeks)
    for week, users in weeks.items():
        after = weeks.get(week + dt.timedelta(days=7), set())
        assert abs(found[week].approx_users - len(users)) <= max(2, 0.05 * len(users))
        assert abs(found[week].approx_returning - len(users & after)) <= max(2, 0.05 * len(users | after))
    exact = len(set().union(*weeks.values())) - 1
    assert abs(audience.users_between(summaries, D(2024, 1, 1), D(2024, 1, 31)).first()[0] - exact) < 0.05 * exact
    assert audience.users_between(summaries, D(2025, 1, 1), D(2025, 1, 31)).first()[0] == 0


def message(offset, appended, event_id="e", event_time=None, event_type="view"):
    """A made-up record of a topic; without an event time its value is no event."""
    value = json.dumps({"event_id": event_id, "timestamp": event_time.isoformat(), "event_type": event_type}) if event_time else "junk"
    return (None, value.encode(), "app", 0, offset, appended, 0)


def test_hourly_counts_are_written_once_and_final(spark, scratch):
    hour, hours = T(2024, 3, 10, 2), dt.timedelta(hours=1)
    source, files = TopicSource(table=f"{scratch}/topic"), [
        [message(0, hour, "a", hour), message(1, hour, "a", hour), message(2, hour, "b", hour + dt.timedelta(minutes=59)),
         message(3, hour, "c", hour, None)],
        [message(4, hour + 3 * hours, "d", hour), message(5, hour + 3 * hours)],  # at the deadline: still counts, and the hour is open
        [message(6, hour + 3 * hours + dt.timedelta(microseconds=1))],  # past the deadline, though no event
        [message(7, hour + 4 * hours, "late", hour), message(8, hour + 4 * hours, "x", hour + 4 * hours)],
        [message(9, hour + 30 * hours, "later", hour)]]
    want, seen = {(hour, "view", 3), (hour, None, 1)}, []
    for rows in files:
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(source.table)
        counts = S.final_hourly_counts(spark, source, "app", f"{scratch}/job", lateness=2 * hours)  # stops and resumes
        seen.append({tuple(r) for r in counts.collect()})
    assert seen == [set(), set(), want, want, want | {(hour + 4 * hours, "view", 1)}]
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch}/job/late").collect()) == ["late", "later"]


def test_replaced_source_files_are_read_anew(spark, odd, scratch):
    path = f"{scratch}/topic_messages.parquet"
    stored = spark.read.parquet(os.path.join(odd, "topic_messages.parquet"))
    os.mkdir(path)

    def put(name, frame):
        frame.toPandas().to_parquet(f"{path}/{name}.parquet", coerce_timestamps="us")

    put("a", stored.where("partition < 3"))
    first = streams.stream_dedup_events(spark, scratch).count()
    put("b", stored.where("partition between 3 and 5"))
    second = streams.stream_dedup_events(spark, scratch).count()
    put("a", stored.where("partition > 5"))
    third = {r.event_id for r in streams.stream_dedup_events(spark, scratch).collect()}
    from marthouse.plans.topics import parse_events
    now = {r.event_id for r in parse_events(stored.where("partition > 2 and topic = 'site-events'")).where("parsed").collect()}
    assert first < second and third == now


def test_history_tells_the_mart_at_any_time(spark, scratch):
    start = spark.createDataFrame([(D(2024, 1, 1), 1.0, 1, None), (D(2024, 2, 1), 2.0, 2, T(2024, 2, 2))], DAILY_MART)
    load = lambda rows, now: loading.load_history(spark, spark.createDataFrame(rows, DAILY), scratch, start, now=now)
    load([(D(2024, 2, 1), None, 5)], T(2024, 3, 1))
    load([], T(2024, 3, 15))
    history = load([(D(2024, 2, 1), 7.0, 7), (D(2024, 2, 3), 8.0, 8)], T(2024, 4, 1))
    at = lambda *time: {(r.noted_date.month, r.noted_date.day, r.avg_temp) for r in loading.mart_as_of(history, T(*time)).collect()}
    assert at(2024, 1, 5) == {(1, 1, 1.0)} and at(2024, 2, 2) == {(1, 1, 1.0), (2, 1, 2.0)}
    assert at(2024, 3, 1) == {(1, 1, 1.0), (2, 1, None)}
    assert at(2030, 1, 1) == {(1, 1, 1.0), (2, 1, 7.0), (2, 3, 8.0)} and history.count() == 5


@pytest.mark.parametrize("zone", ["America/New_York", "UTC", "Asia/Kolkata"])
def test_wall_clock_times_do_not_depend_on_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:  # clocks in New York jump from 02:00 to 03:00 on this day
        row = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.00005' AS a, TIMESTAMP_NTZ '2024-03-10 03:30:00.00005' AS b").select(
            duration_minutes("a", "b"), duration_minutes("b", "a"), iso_text("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(row) == (60.0, -60.0, "2024-03-10T02:30:00.000050")
