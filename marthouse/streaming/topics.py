"""Structured Streaming jobs over message topics.

Every job keeps its progress in a checkpoint folder below the shared
folder, so it can be stopped and restarted at any point without losing or
repeating records:

* ingestion appends decoded records to a Parquet table through the file
  sink, whose commit log makes each micro-batch visible exactly once;
* deduplication and hourly counts keep their state in the state store and
  write each micro-batch's changed rows to ``updates/batch=<id>``; a
  replayed batch overwrites its own folder, so the table of updates is
  exactly-once, and the result is the newest value per key.

Runs use ``availableNow`` triggers: they process everything present, in
bounded micro-batches, and stop. The same code runs continuously with a
processing-time trigger.

Late events are kept: the state of the exact jobs is not evicted by a
watermark, so it grows with the number of distinct keys (event ids, or
hour/type/id triples); use the RocksDB state store provider for large key
counts. ``dedup_events_bounded`` trades the exact tie rule for state bounded
by a re-send horizon. ``final_hourly_counts`` bounds the state by the lateness that it allows, and
writes each count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marthouse.functions.text import decode_utf8
from marthouse.functions.time import hour_start, micros_between
from marthouse.plans.topics import EVENTS_TOPIC, parse_events
from marthouse.sinks.publish import _fs
from marthouse.sources.topics import TopicSource, stream_topics


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _updates_writer(folder: str):
    """Write each micro-batch to its own folder. A batch replayed after a
    restart rewrites only the folder that this job made for that batch id,
    which is what makes the table of updates exactly-once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def ingest_topics(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Append every topic's records, decoded, to ``table``; returns the table.

    The per-trigger limits bound each micro-batch when a backlog is read.
    """
    records = stream_topics(spark, source, None, max_files_per_trigger, max_offsets_per_trigger).select(
        "topic", "partition", "offset", F.col("timestamp").alias("append_time"),
        decode_utf8("key").alias("key_text"), decode_utf8("value").alias("message"))
    q = (records.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", table)
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(table)


def dedup_events(spark: SparkSession, source: TopicSource, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per site-event id, from its earliest-appended record.

    The state holds, per event id, the minimum of ``(append time, partition,
    offset)`` with the event's fields; each batch writes the ids it changed.
    """
    events = parse_events(stream_topics(spark, source, EVENTS_TOPIC, max_files_per_trigger)).where("parsed")
    best = events.groupBy("event_id").agg(F.min(F.struct(
        F.col("timestamp").alias("append_time"), "partition", "offset",
        "event_time", "event_type", "page")).alias("best"))
    q = (best.writeStream.outputMode("update").foreachBatch(_updates_writer(f"{folder}/updates"))
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return read_dedup_result(spark, folder)


def dedup_events_bounded(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
                         resend_horizon: str = "1 day",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per site-event id with state bounded by a re-send horizon.

    Copies of an event appended within ``resend_horizon`` (of append time)
    after the first one seen are dropped, and an id's state is evicted once
    the watermark passes that horizon, so state stays proportional to the
    events of one horizon instead of all events ever seen. The first copy
    seen is kept (not necessarily the smallest partition/offset among
    copies in the same micro-batch); use ``dedup_events`` for that exact
    rule. Rows are appended to ``table`` exactly once.
    """
    # Watermarks need a zoned timestamp; the append time is one instant either way.
    events = (parse_events(stream_topics(spark, source, EVENTS_TOPIC, max_files_per_trigger)).where("parsed")
              .withColumn("append_ts", F.col("timestamp").cast("timestamp"))
              .withWatermark("append_ts", resend_horizon)
              .dropDuplicatesWithinWatermark(["event_id"])
              .select("event_id", "event_time", "event_type", "page"))
    q = (events.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", table)
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(table)


def read_dedup_result(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated events from the table of updates."""
    upd = spark.read.parquet(f"{folder}/updates")
    return (upd.groupBy("event_id").agg(F.min("best").alias("best"))
            .select("event_id", "best.event_time", "best.event_type", "best.page"))


def hourly_event_counts(spark: SparkSession, source: TopicSource, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct site events per hour of event time and event type.

    Re-sent copies are dropped by a streaming deduplication on (hour, type,
    event id), then counted per (hour, type); counts only grow, so the
    newest count of a key is its largest.
    """
    events = parse_events(stream_topics(spark, source, EVENTS_TOPIC, max_files_per_trigger)).where(
        F.col("parsed") & F.col("event_time").isNotNull())
    triples = events.select(hour_start("event_time").alias("window_start"),
                            "event_type", "event_id").dropDuplicates(["window_start", "event_type", "event_id"])
    counts = triples.groupBy("window_start", "event_type").agg(F.count(F.lit(1)).alias("n_events"))
    q = (counts.writeStream.outputMode("update").foreachBatch(_updates_writer(f"{folder}/updates"))
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return read_hourly_result(spark, folder)


#: Parts of an hour's event ids, so that no hour has to fit into one task.
ID_PARTS = 8
LATENESS = timedelta(hours=72)


def _count_until_final(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Collect the event ids of a part of an hour; when its timer fires, count them per type and forget them."""
    hour, part = key
    if state.hasTimedOut:
        found = pd.DataFrame({"event_type": state.get[0], "event_id": state.get[1]}, dtype=object)
        counts = found.groupby("event_type", dropna=False).size()
        state.remove()
        yield pd.DataFrame({"window_start": hour, "event_type": [None if pd.isna(t) else t for t in counts.index], "n_events": counts.to_numpy()})
        return
    held = dict.fromkeys(zip(*state.get, strict=True)) if state.exists else {}
    for frame in frames:
        held.update(dict.fromkeys(zip(frame["event_type"], frame["event_id"], strict=True)))
    state.update(([t for t, _ in held], [i for _, i in held]))
    ends = pd.Timestamp(hour).tz_localize("UTC") + pd.Timedelta(hours=1)
    state.setTimeoutTimestamp(max(int(ends.timestamp() * 1000), state.getCurrentWatermarkMs() + 1))


def final_hourly_counts(spark: SparkSession, source: TopicSource, topic: str, folder: str, lateness: timedelta = LATENESS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct events per hour of event time and event type, each count written once, when it can't change any more.

    An hour's deadline is its end plus ``lateness``. Records appended after it don't count; they are set aside in
    ``<folder>/late``. An hour is final once any record of the topic, usable or not, was appended after its deadline. Then a
    timer on the append time counts its events and drops its state, so the state holds the
    events of ``lateness`` and the hours not yet over. Hours that are not final have no row, and later records never change one.

    Append times are expected in order, or out of order by less than ``lateness``. A stopped job resumes from its checkpoints.
    """
    def events() -> DataFrame:
        # The clock counts whole milliseconds, as the timers do; it is rounded up, so that it passes a deadline when the record does.
        micros = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), "timestamp")
        clocked = (stream_topics(spark, source, topic, max_files_per_trigger)
                   .withColumn("clock", F.timestamp_millis(F.ceil(micros / 1000).cast("long")))
                   .withWatermark("clock", f"{int(lateness.total_seconds())} seconds"))
        hour = hour_start("event_time")
        return (parse_events(clocked).withColumn("usable", F.col("fault") == "none").withColumn("window_start", hour)
                .withColumn("deadline", hour + F.expr(f"INTERVAL '{int(lateness.total_seconds()) + 3600}' SECOND")))

    late = events().where("usable and timestamp > deadline").select(
        "topic", "partition", "offset", F.col("timestamp").alias("append_time"), "event_id", "event_time", "event_type", "page")
    _run(late.writeStream.format("parquet").option("path", f"{folder}/late").option("checkpointLocation", f"{folder}/late_checkpoint")
         .trigger(availableNow=True).start())
    # The filter needs the parsed values, so it comes after the watermark: records that don't count move the clock as well.
    part = F.when(F.col("usable") & (F.col("timestamp") <= F.col("deadline")), F.pmod(F.xxhash64("event_id"), F.lit(ID_PARTS)).cast("int"))
    counts = (events().withColumn("part", part).where("part is not null")
              .groupBy("window_start", "part").applyInPandasWithState(
                  _count_until_final, "window_start timestamp_ntz, event_type string, n_events long",
                  "event_type array<string>, event_id array<string>", "append", GroupStateTimeout.EventTimeTimeout))

    def write(batch: DataFrame, batch_id: int) -> None:
        # All parts of an hour have the same timer, so they come in the same batch.
        batch.groupBy("window_start", "event_type").agg(F.sum("n_events").alias("n_events")).write.mode("overwrite").parquet(
            f"{folder}/final/batch={batch_id}")

    _run(counts.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    fs, final = _fs(spark, f"{folder}/final")
    columns = "window_start timestamp_ntz, event_type string, n_events long"
    written = spark.read.schema(columns).parquet(str(final)) if fs.exists(final) else spark.createDataFrame([], columns)
    return written.select("window_start", "event_type", "n_events")


def read_hourly_result(spark: SparkSession, folder: str) -> DataFrame:
    upd = spark.read.parquet(f"{folder}/updates")
    return upd.groupBy("window_start", "event_type").agg(F.max("n_events").alias("n_events"))
