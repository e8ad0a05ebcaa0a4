"""Sources and sinks: JDBC round trip, JSON records, CSV reloads, topic producers."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from marthouse.plans import loading as L
from marthouse.plans import readings as R
from marthouse.plans import topics as T
from marthouse.sinks.files import write_csv
from marthouse.sinks.publish import read_published
from marthouse.sinks.versions import version_numbers
from marthouse.sources.files import read_json_records
from marthouse.sources.jdbc import read_jdbc, write_jdbc
from marthouse.sources.schemas import PET_ENVELOPE
from marthouse.sources.topics import TopicSource
from tests.conftest import normalize


def test_jdbc_round_trip_with_truncate(spark, sf001, scratch):
    # Embedded Derby runs inside the JVM; no server or port is opened.
    url = f"jdbc:derby:{scratch}/db;create=true"
    mart = spark.read.parquet(f"{sf001}/temp_daily_mart.parquet").select(
        "noted_date", "avg_temp", "cnt")
    write_jdbc(mart, url, "IOT_TEMP_DAILY", mode="overwrite", truncate=True)
    write_jdbc(mart.limit(3), url, "IOT_TEMP_DAILY", mode="overwrite", truncate=True)
    back = read_jdbc(spark, url, "IOT_TEMP_DAILY")
    assert back.count() == 3
    write_jdbc(mart, url, "IOT_TEMP_DAILY", mode="overwrite", truncate=True)
    parts = read_jdbc(spark, url, "IOT_TEMP_DAILY", partition_column="CNT", lower_bound=0,
                      upper_bound=2000, num_partitions=4)
    assert parts.rdd.getNumPartitions() == 4
    got = normalize((r[0], r[1], r[2]) for r in parts.collect())
    assert got == normalize(tuple(r) for r in mart.collect())


def test_json_records_one_row_per_element(spark, scratch):
    # Made-up envelopes: one without the array, one with an empty array.
    os.makedirs(f"{scratch}/env")
    docs = [{"envelope_id": "a", "pets": [{"name": "x", "birthYear": 2000}, {"name": "y"}]},
            {"envelope_id": "b"}, {"envelope_id": "c", "pets": []}]
    for i, d in enumerate(docs):
        with open(f"{scratch}/env/{i}.json", "w") as fh:
            json.dump(d, fh, indent=1)
    rows = read_json_records(spark, f"{scratch}/env", PET_ENVELOPE, "pets").collect()
    assert sorted(r.name for r in rows) == ["x", "y"]


def test_reload_outputs_replaces_all_four_together(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/temp_readings.parquet").withColumnRenamed("out_in", "out/in")
    write_csv(raw, f"{scratch}/raw")
    R.transform_readings_job(spark, f"{scratch}/raw", f"{scratch}/out")
    tables = L.reload_outputs(spark, f"{scratch}/out", f"{scratch}/mart")
    assert set(tables) == {"iot_temp_clean", L.MART, L.HOTTEST, L.COLDEST}
    assert tables[L.MART].count() == R.transform_readings(spark, odd).count()
    assert tables[L.MART].where(F.col("updated_at").isNull()).count() == 0
    runs = version_numbers(spark, f"{scratch}/mart")
    with open(f"{scratch}/out/{L.COLDEST}/bad.csv", "w") as fh:
        fh.write("noted_date,avg_temp,cnt\nnot-a-date,1.0,2\n")
    with pytest.raises(Exception):
        L.reload_outputs(spark, f"{scratch}/out", f"{scratch}/mart")
    assert version_numbers(spark, f"{scratch}/mart") == runs


def test_incremental_job_from_csv(spark, sf001, scratch):
    write_csv(spark.read.parquet(f"{sf001}/temp_daily_staged.parquet"), f"{scratch}/staged")
    initial = spark.read.parquet(f"{sf001}/temp_daily_mart.parquet")
    out = L.load_incremental_job(spark, f"{scratch}/staged", f"{scratch}/mart", f"{scratch}/staging",
                                 initial_mart=initial)
    want = L.merged_mart(spark, sf001)
    assert normalize(tuple(r) for r in out.collect()) == normalize(tuple(r) for r in want.collect())
    assert read_published(spark, f"{scratch}/staging", L.STAGING).count() == 106


def test_message_round_trip(spark, scratch):
    T.publish_messages(spark, T.messages(spark, 10), "test-topic", f"{scratch}/topic", "b1")
    back = spark.read.parquet(f"{scratch}/topic")
    got = sorted(r.m for r in back.select(F.col("value").cast("string").alias("m")).collect())
    assert got == sorted(f"message {i}" for i in range(10))
    assert back.where(F.col("key").isNotNull()).count() == 0
    landed = back.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id()) \
        .withColumn("timestampType", F.lit(0))
    landed.write.parquet(f"{scratch}/landed")
    msgs = T.consume_job(spark, "test-topic", TopicSource(table=f"{scratch}/landed")).collect()
    assert sorted(r.message for r in msgs) == got


def test_read_collection_by_format(spark, odd, scratch):
    from marthouse.sources.files import read_collection
    from marthouse.sources.schemas import SITE_EVENTS
    from marthouse.sinks.files import write_json_collection
    events = spark.read.parquet(f"{odd}/site_events.parquet")
    write_json_collection(events, f"{scratch}/events")
    as_json = read_collection(spark, f"{scratch}/events", SITE_EVENTS)
    as_parquet = read_collection(spark, f"{odd}/site_events.parquet", SITE_EVENTS, fmt="parquet")
    assert normalize(tuple(r) for r in as_json.collect()) == normalize(tuple(r) for r in as_parquet.collect())
