"""Message topics: batch consumers, parsing, publishing and streaming jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marthouse.plans import streams as ST
from marthouse.plans import topics as T
from marthouse.sources.files import table_path
from marthouse.sources.topics import TopicSource, starting_offsets_json
from marthouse.streaming import topics as S
from tests.conftest import assert_same_rows, normalize


@pytest.mark.parametrize("query,sql", [
    (T.consume_topic, T.CONSUME_TOPIC_SQL),
    (T.topic_preview, T.TOPIC_PREVIEW_SQL),
    (T.topic_partition_summary, T.TOPIC_PARTITION_SUMMARY_SQL),
    (T.parse_event_messages, T.PARSE_EVENT_MESSAGES_SQL),
    (T.publish_events_to_topic, T.PUBLISH_EVENTS_TO_TOPIC_SQL),
], ids=["consume", "preview", "summary", "parse", "publish"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, which, query, sql):
    tables = f"{data_root}/{which}"
    assert_same_rows(query(spark, tables), tables, sql)


def _expected_records(spark, tables, topic):
    rows = spark.read.parquet(table_path(tables, "topic_messages")).where(F.col("topic") == topic).collect()
    return normalize((r.partition, r.offset, None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
                     for r in rows)


def test_invalid_bytes_become_replacement_characters(spark, odd):
    got = normalize(tuple(r) for r in T.consume_topic(spark, odd, "site-events")
                    .select(F.lit(0), F.lit(0), "message").collect())
    want = normalize((0, 0, m) for _, _, m in _expected_records(spark, odd, "site-events"))
    assert got == want


def test_offsets_resume_split_runs_exactly_once(spark, odd, scratch):
    source = TopicSource(table=table_path(odd, "topic_messages"))
    root = f"{scratch}/offsets"
    everything = _expected_records(spark, odd, "site-events")
    first = T.consume_from_offsets(spark, "site-events", source, root)
    assert normalize(tuple(r) for r in first.collect()) == everything
    again = T.consume_from_offsets(spark, "site-events", source, root)
    assert again.count() == 0


def test_offsets_split_at_a_stored_map(spark, odd, scratch):
    from marthouse.sinks.publish import new_run
    source = TopicSource(table=table_path(odd, "topic_messages"))
    root = f"{scratch}/offsets"
    with new_run(spark, root) as run:
        run.write("offsets", spark.createDataFrame([(0, 100), (3, 7)], "partition int, next_offset long"))
        run.write("records", spark.createDataFrame([], "partition int, offset long, message string"))
    second = T.consume_from_offsets(spark, "site-events", source, root).collect()
    assert all(r.offset >= {0: 100, 3: 7}.get(r.partition, 0) for r in second)
    everything = _expected_records(spark, odd, "site-events")
    skipped = [r for r in everything if r[1] < {0: 100, 3: 7}.get(r[0], 0)]
    assert len(second) + len(skipped) == len(everything)


def test_starting_offsets_json():
    assert starting_offsets_json("t", {1: 5, 0: 2}) == '{"t": {"0": 2, "1": 5}}'


def test_quarantine_holds_what_does_not_parse(spark, odd, scratch):
    source = TopicSource(table=table_path(odd, "topic_messages"))
    events = T.parse_event_messages_job(spark, source, f"{scratch}/q")
    from marthouse.sinks.publish import read_published
    quarantine = read_published(spark, f"{scratch}/q", "messages").where("parsed = 0")
    total = spark.read.parquet(table_path(odd, "topic_messages")).where("topic = 'site-events'").count()
    assert events.count() + quarantine.count() == total
    assert quarantine.count() > 0


@pytest.mark.parametrize("query,sql", [
    (ST.stream_dedup_events, ST.STREAM_DEDUP_EVENTS_SQL),
    (ST.stream_hourly_event_counts, ST.STREAM_HOURLY_EVENT_COUNTS_SQL),
], ids=["dedup", "hourly"])
def test_streams_match_reference_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_ingest_survives_restart_without_repeats(spark, odd, scratch):
    source = TopicSource(table=f"{scratch}/landing")
    src = spark.read.parquet(table_path(odd, "topic_messages"))
    # Land the topic in three files, restart the stream between them.
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(f"{scratch}/landing")
        out = S.ingest_topics(spark, source, f"{scratch}/table", f"{scratch}/ckpt", max_files_per_trigger=1)
    assert out.count() == src.count()
    assert out.select("topic", "partition", "offset").distinct().count() == src.count()
    want = _expected_records(spark, odd, "site-events")
    got = normalize(tuple(r) for r in out.where("topic = 'site-events'").select("partition", "offset", "message").collect())
    assert got == want


def test_dedup_resumes_after_restart(spark, odd, scratch):
    source = TopicSource(table=f"{scratch}/landing")
    src = spark.read.parquet(table_path(odd, "topic_messages"))
    a, b = src.randomSplit([1.0, 1.0], seed=3)
    a.write.parquet(f"{scratch}/landing")
    S.dedup_events(spark, source, f"{scratch}/dedup")
    b.write.mode("append").parquet(f"{scratch}/landing")
    got = S.dedup_events(spark, source, f"{scratch}/dedup")
    assert_same_rows(got, odd, ST.STREAM_DEDUP_EVENTS_SQL)
    hourly_a = S.hourly_event_counts(spark, source, f"{scratch}/hourly")
    assert_same_rows(hourly_a, odd, ST.STREAM_HOURLY_EVENT_COUNTS_SQL)


def test_kafka_options_come_from_configuration(spark):
    from marthouse.sources.topics import kafka_options
    # Made-up connection settings for the test.
    spark.conf.set("spark.marthouse.kafka.bootstrap.servers", "broker.invalid:9093")
    spark.conf.set("spark.marthouse.kafka.security.protocol", "SASL_SSL")
    try:
        opts = kafka_options(spark)
        assert opts["kafka.bootstrap.servers"] == "broker.invalid:9093"
        assert opts["kafka.security.protocol"] == "SASL_SSL"
    finally:
        spark.conf.unset("spark.marthouse.kafka.bootstrap.servers")
        spark.conf.unset("spark.marthouse.kafka.security.protocol")


def test_event_lag_quantiles_within_rank_error(spark, odd):
    import numpy as np
    got = {r.partition: r for r in T.event_lag_by_partition(spark, odd).collect()}
    parsed = T.parse_events(spark.read.parquet(table_path(odd, "topic_messages"))
                            .where("topic = 'site-events'")).where("parsed AND event_time IS NOT NULL")
    lags = {}
    for r in parsed.select("partition", "event_time", "timestamp").collect():
        lags.setdefault(r.partition, []).append((r.timestamp - r.event_time).total_seconds() / 60)
    assert got.keys() == lags.keys()
    for p, vals in lags.items():
        vals = np.sort(vals)
        n = len(vals)
        assert got[p].n_records == n and got[p].n_late == int((vals > 60).sum())
        for q, col in [(0.5, "median_lag_minutes"), (0.95, "p95_lag_minutes")]:
            lo = np.searchsorted(vals, got[p][col] - 1e-9, "left")
            hi = np.searchsorted(vals, got[p][col] + 1e-9, "right")
            assert min(abs(lo - q * n), abs(hi - q * n)) <= 0.001 * n + 1


def test_event_parsing_rules(spark):
    # Made-up topic values: valid events, a numeric id, an object id, a JSON
    # array, truncated JSON, invalid UTF-8 and a bad time.
    values = [
        b'{"event_id":"e1","timestamp":"2024-05-01T10:00:00.123456","event_type":"view","page":"/a"}',
        b'{"event_id":"e2","timestamp":"2024-05-01T10:00:00","event_type":"Click"}',
        b'{"event_id":7,"timestamp":"2024-05-01T10:00:00","event_type":"view"}',
        b'{"event_id":{"x":1},"timestamp":"2024-05-01T10:00:00"}',
        b'["e3"]',
        b'{"event_id":"e4","timestamp":"2024-05-',
        b'{"event_id":"\xff\xfe broken',
        b'{"event_id":"e5","timestamp":"2024-05-01 10:00:00","event_type":"view"}',
        None,
    ]
    rows = [(None, v, "site-events", 0, i, None, 0) for i, v in enumerate(values)]
    from marthouse.sources.schemas import TOPIC_RECORD
    got = {r.offset: r for r in T.parse_events(spark.createDataFrame(rows, TOPIC_RECORD)).collect()}
    assert [o for o, r in sorted(got.items()) if r.parsed] == [0, 1, 7]
    import datetime as dt
    assert got[0].event_time == dt.datetime(2024, 5, 1, 10, 0, 0, 123456) and got[0].page == "/a"
    assert got[1].event_type == "Click" and got[1].page is None
    assert got[7].event_time is None and got[7].event_id == "e5"


def test_bounded_dedup_keeps_one_row_per_event(spark, odd, scratch):
    source = TopicSource(table=table_path(odd, "topic_messages"))
    out = S.dedup_events_bounded(spark, source, f"{scratch}/t", f"{scratch}/c", resend_horizon="30 days")
    exact = ST.stream_dedup_events(spark, odd)
    assert out.count() == out.select("event_id").distinct().count() == exact.count()
    again = S.dedup_events_bounded(spark, source, f"{scratch}/t", f"{scratch}/c", resend_horizon="30 days")
    assert again.count() == exact.count()
