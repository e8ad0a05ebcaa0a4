"""Batch jobs over message topics: consume, preview, coverage, parse, publish.

Values are bytes; they are decoded as UTF-8 with each invalid sequence
replaced by U+FFFD. Site-event values are JSON objects ``{event_id,
timestamp, event_type, page}``; a record *parses* when its bytes are valid
UTF-8 holding a JSON object whose ``event_id`` is a string. Records that do
not parse are quarantined with their coordinates and raw bytes.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.functions.parsing import parse_iso_timestamp_ntz
from marthouse.functions.text import decode_utf8
from marthouse.functions.time import MICROS_PER_MINUTE, iso_text, micros_between
from marthouse.operators.ranking import first_rows
from marthouse.session import new_run_id, work_path
from marthouse.sinks.publish import latest_run, new_run
from marthouse.sinks.topics import BATCH_HEADER, write_topic
from marthouse.sources.files import read_table, table_path
from marthouse.sources.topics import TopicSource, kafka_options, read_topic, starting_offsets_json

DEFAULT_TOPIC = "test-topic"
EVENTS_TOPIC = "site-events"
APP_TOPIC = "app-events"
#: Fields of an event message, whatever their JSON types.
EVENT_MESSAGE = "event_id variant, timestamp variant, event_type variant, page variant"
PARSED = "_parsed_value"


def decoded(records: DataFrame) -> DataFrame:
    """Records with ``message`` (decoded value) and ``key_text`` (decoded key)."""
    return records.withColumn("message", decode_utf8("value")).withColumn("key_text", decode_utf8("key"))


def parse_events(records: DataFrame) -> DataFrame:
    """Site-event records with their parsed fields, a ``parsed`` flag and the first ``fault`` of each.

    The value is parsed once into a VARIANT, so the JSON types of the fields
    can be checked (a number or object is not text) and every field is
    extracted without a second parse. The variant is a column generated for each row, which keeps the
    optimizer from copying the parser into every expression and filter that uses
    it. The parser ignores what follows a complete value, so the value is read as the first element of an array
    whose second one is its own hash: any other text after it breaks that. It also rejects objects that
    repeat a name; of those, the last value of each field counts. ``event_time`` is the
    payload's ``yyyy-MM-ddTHH:mm:ss[.f]`` text as a time without zone, NULL
    when it does not match. A record with a bad time still counts as parsed.
    """
    text = F.col("value").cast("string")
    end = F.xxhash64(text)

    def enclosed(json: Column) -> Column:
        return F.concat(F.lit("["), json, F.lit(","), end, F.lit("]"))

    valid = F.when(F.is_valid_utf8(text), text)
    repeats = F.when(F.json_array_length(enclosed(valid)) == 2, F.when(
        valid.rlike(r"^\s*\{"), F.to_json(F.from_json(valid, EVENT_MESSAGE))).otherwise("[]"))
    parsed = F.coalesce(F.try_parse_json(enclosed(valid)), F.try_parse_json(enclosed(repeats)))
    v = F.col(PARSED)

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")), F.lit("VOID"))

    def field(name: str) -> Column:
        return F.when(kind(f"$[0].{name}") == "STRING", F.try_variant_get(v, f"$[0].{name}", "string"))

    event_time = parse_iso_timestamp_ntz(field("timestamp"))
    whole = F.coalesce(F.try_variant_get(v, "$[1]", "long") == end, F.lit(False))
    fault = (F.when(text.isNull(), "no_value").when(~F.is_valid_utf8(text), "not_utf8").when(~whole, "not_json")
             .when(~kind("$[0]").startswith("OBJECT"), "not_object")
             .when(kind("$[0].event_id") == "VOID", "no_event_id")
             .when(kind("$[0].event_id") != "STRING", "event_id_not_text")
             .when(event_time.isNull(), "bad_time").otherwise("none"))
    return records.select("*", F.explode_outer(F.array(parsed)).alias(PARSED)).select(
        *records.columns, fault.isin("none", "bad_time").alias("parsed"), field("event_id").alias("event_id"),
        event_time.alias("event_time"), field("event_type").alias("event_type"), field("page").alias("page"),
        fault.alias("fault"))


def _event_columns() -> list[Column]:
    return [F.col("event_id"), F.col("event_time"), F.col("event_type"), F.col("page")]


def parse_event_messages_job(spark: SparkSession, source: TopicSource, quarantine_root: str) -> DataFrame:
    """Parse the site-events topic; quarantine what does not parse.

    Both go into one table of a published run, ``messages``, in a partition each: records with ``parsed``
    1 have their fields, those with 0 their raw ``value``. So the topic is read and parsed once.
    Returns the parsed records from the run.
    """
    parsed = parse_events(read_topic(spark, EVENTS_TOPIC, source))
    with new_run(spark, quarantine_root) as run:
        run.write("messages", parsed.select("topic", "partition", "offset", *_event_columns(), "fault",
                                            F.when(~F.col("parsed"), F.col("value")).alias("value"), F.col("parsed").cast("int")), ["parsed"])
    return run.read("messages").where("parsed = 1").select("partition", "offset", *_event_columns())


def consume_from_offsets(spark: SparkSession, topic: str, source: TopicSource,
                         offsets_root: str) -> DataFrame:
    """Read each partition from its stored next offset; store the new offsets.

    The stored map is the newest published run under ``offsets_root``
    (``partition, next_offset``); a partition missing from it starts at the
    earliest offset. The records read and the updated map are published
    together, so a failed run changes nothing and the next run starts where
    this one stopped. Returns the records read.
    """
    prev = latest_run(spark, offsets_root)
    stored = spark.read.parquet(f"{prev}/offsets") if prev is not None else None
    if source.table is None:
        # Kafka seeks each partition itself; the stored map has one entry per
        # partition of the topic, so it is small enough to pass as an option.
        # Partitions added to the topic after the last run must be added to
        # the stored map with offset -2 (earliest) before the next run.
        start = ({int(r.partition): int(r.next_offset) for r in stored.collect()} if stored is not None else {})
        records = read_topic(spark, topic, source,
                             starting_offsets_json(topic, start) if start else "earliest")
    else:
        records = read_topic(spark, topic, source)
        # One row per partition of the topic. As plain comparisons the offsets reach the scan,
        # which skips the row groups that were read before.
        start = stored.collect() if stored is not None else []
        if start:
            unread = ~F.col("partition").isin([r.partition for r in start])
            for r in start:
                unread |= (F.col("partition") == r.partition) & (F.col("offset") >= r.next_offset)
            records = records.where(unread)
    with new_run(spark, offsets_root) as run:
        run.write("records", records.select("partition", "offset", decode_utf8("value").alias("message")))
        read = run.read("records").groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
        if stored is not None:
            read = stored.join(read, "partition", "full_outer").select(
                "partition", F.coalesce(read["next_offset"], stored["next_offset"]).alias("next_offset"))
        run.write("offsets", read)
    return run.read("records")


def publish_events(spark: SparkSession, events: DataFrame, topic: str, folder: str | None,
                   batch_id: str) -> DataFrame:
    """Publish event rows as JSON values keyed by event id; returns the batch read back.

    The value holds ``event_id``, ``timestamp`` (ISO text with microseconds),
    ``event_type`` and ``page`` (JSON null when missing). From Kafka the
    batch is read back from the records appended since the write started,
    picked by their batch header.
    """
    started_ms = int(time.time() * 1000)
    payload = F.to_json(F.struct(
        F.col("event_id"),
        iso_text("timestamp").alias("timestamp"),
        F.col("event_type"), F.col("details.page").alias("page")), {"ignoreNullFields": "false"})
    write_topic(spark, events.select(F.col("event_id").cast("binary").alias("key"),
                                     payload.cast("binary").alias("value")),
                topic, folder, batch_id)
    if folder:
        back = spark.read.parquet(f"{folder.rstrip('/')}/batch={batch_id}")
    else:
        back = (spark.read.format("kafka").options(**kafka_options(spark)).option("subscribe", topic)
                .option("startingTimestamp", str(started_ms)).option("endingOffsets", "latest")
                .option("includeHeaders", "true").load()
                .where(F.exists("headers", lambda h: (h["key"] == F.lit(BATCH_HEADER))
                                & (h["value"] == F.lit(batch_id).cast("binary")))))
    parsed = parse_events(back.withColumn("partition", F.lit(None).cast("int"))
                          .withColumn("offset", F.lit(None).cast("long")))
    return parsed.select(decode_utf8("key").alias("key_text"), *_event_columns())


def messages(spark: SparkSession, n: int, prefix: str = "message ") -> DataFrame:
    """``n`` text values ``<prefix>0`` ... generated in parallel by ``spark.range``."""
    return spark.range(n).select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value"))


def publish_messages(spark: SparkSession, values: DataFrame, topic: str,
                     folder: str | None = None, batch_id: str | None = None) -> None:
    """Produce a one-column ``value`` table to a topic in one batch, with no key."""
    write_topic(spark, values.select(F.lit(None).cast("binary").alias("key"), "value"), topic, folder,
                batch_id or new_run_id())


def consume_job(spark: SparkSession, topic: str, source: TopicSource) -> DataFrame:
    """Every record of a topic from the earliest offset, decoded, as ``message``.

    The caller shows or writes it; ``show(n, truncate=False)`` keeps
    messages whole.
    """
    return read_topic(spark, topic, source).select(decode_utf8("value").alias("message"))


def message_faults(records: DataFrame) -> DataFrame:
    """Records per topic and fault, with the append times between which each fault was seen."""
    return parse_events(records).groupBy("topic", "fault").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_append"),
        F.max("timestamp").alias("last_append"))


def one_event_log(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Each event of the event documents and of the topics' records once, with its number of copies.

    The fields are those of the copy with the earliest time, then the smallest type and page; missing ones come last.
    """
    events = documents.select("event_id", F.col("timestamp").alias("event_time"), "event_type",
                              F.col("details.page").alias("page")).unionByName(
        parse_events(records).where("parsed").select(*_event_columns()))
    fields = ["event_time", "event_type", "page"]
    ranked = F.struct(*[c for f in fields for c in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))])
    return (events.groupBy("event_id").agg(F.min(ranked).alias("first"), F.count(F.lit(1)).alias("n_copies"))
            .select("event_id", *[f"first.{f}" for f in fields], "n_copies"))


# ---------------------------------------------------------------- queries

def _source(tables_dir: str) -> TopicSource:
    return TopicSource(table=table_path(tables_dir, "topic_messages"))


def consume_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record of the topic from the earliest offset, decoded."""
    return consume_job(spark, topic, _source(tables_dir))


def topic_preview(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The first 20 records by (partition, offset), decoded and whole."""
    recs = read_topic(spark, topic, _source(tables_dir))
    return first_rows(recs, ["partition", "offset"], 20).select(
        "partition", "offset", decode_utf8("value").alias("message"))


def _all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the site's and the app's event topics."""
    return read_topic(spark, EVENTS_TOPIC, _source(tables_dir)).unionByName(
        read_topic(spark, APP_TOPIC, TopicSource(table=table_path(tables_dir, "app_messages"))))


def event_message_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why event messages of the site and the app can't be used, and since when."""
    return message_faults(_all_events(spark, tables_dir))


def unified_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one event log of the event documents and both event topics; its rows."""
    log = one_event_log(read_table(spark, tables_dir, "site_events"), _all_events(spark, tables_dir))
    with new_run(spark, work_path(spark, "event_log")) as run:
        run.write("events", log)
    return run.read("events")


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, offset range and append-time range per topic partition."""
    recs = read_table(spark, tables_dir, "topic_messages")
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_append"),
        F.max("timestamp").alias("last_append"))


def event_lag_by_partition(spark: SparkSession, tables_dir: str, late_minutes: float = 60.0) -> DataFrame:
    """How late site events reach each topic partition.

    Per partition, over parsing records with an event time: the number of
    records, the number appended more than ``late_minutes`` after their
    event time, and sketch-based median and 95th percentile of the lag in
    minutes (rank error 0.01%). This sizes watermarks and state retention
    for the streaming jobs.
    """
    parsed = parse_events(read_topic(spark, EVENTS_TOPIC, _source(tables_dir))).where(
        F.col("parsed") & F.col("event_time").isNotNull())
    lag = (micros_between(F.col("event_time"), F.col("timestamp")) / F.lit(float(MICROS_PER_MINUTE)))
    q = (parsed.select("partition", lag.alias("lag")).groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("lag") > F.lit(float(late_minutes))).alias("n_late"),
        F.percentile_approx("lag", [0.5, 0.95], 10_000).alias("q")))
    return q.select("partition", "n_records", "n_late", F.col("q")[0].alias("median_lag_minutes"),
                    F.col("q")[1].alias("p95_lag_minutes"))


def parse_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed site events with their coordinates; the rest are quarantined."""
    return parse_event_messages_job(spark, _source(tables_dir), work_path(spark, "event_messages"))


def consume_topic_from_offsets(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC,
                               offsets_root: str | None = None) -> DataFrame:
    """Resume the topic from stored offsets (a fresh store reads everything)."""
    root = offsets_root or work_path(spark, "consumer_offsets", new_run_id())
    return consume_from_offsets(spark, topic, _source(tables_dir), root)


def publish_events_to_topic(spark: SparkSession, tables_dir: str, topic: str = "site-events-out") -> DataFrame:
    """Publish every site event as a keyed JSON message; the records read back."""
    events = read_table(spark, tables_dir, "site_events")
    return publish_events(spark, events, topic, work_path(spark, "topics", topic), new_run_id())


# ---------------------------------------------------------------- reference SQL

CONSUME_TOPIC_SQL = "SELECT decode(value) AS message FROM topic_messages WHERE topic = 'test-topic'"

TOPIC_PREVIEW_SQL = """
SELECT partition, "offset", decode(value) AS message FROM topic_messages
WHERE topic = 'test-topic' ORDER BY partition, "offset" LIMIT 20"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_append, max("timestamp") AS last_append
FROM topic_messages GROUP BY topic, partition"""

PUBLISH_EVENTS_TO_TOPIC_SQL = """
SELECT event_id AS key_text, event_id, "timestamp" AS event_time, event_type, details.page AS page
FROM site_events"""

PARSED_EVENTS_SQL = r"""
WITH t AS (
  SELECT topic, partition, "offset", "timestamp" AS append_time,
         CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS s
  FROM topic_messages WHERE topic = 'site-events'
),
p AS (
  SELECT *, json_extract_string(s, '$.timestamp') AS ts_text FROM t
  WHERE json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.event_id') = 'VARCHAR'
)
SELECT partition, "offset", append_time, json_extract_string(s, '$.event_id') AS event_id,
       CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
            THEN TRY_CAST(ts_text AS TIMESTAMP) END AS event_time,
       json_extract_string(s, '$.event_type') AS event_type,
       json_extract_string(s, '$.page') AS page
FROM p"""

PARSE_EVENT_MESSAGES_SQL = f"""
SELECT partition, "offset", event_id, event_time, event_type, page FROM ({PARSED_EVENTS_SQL})"""

_ALL_EVENTS_SQL = r"""
t AS (
  SELECT topic, "timestamp" AS append_time, value, CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS s
  FROM (SELECT topic, "timestamp", value FROM topic_messages WHERE topic = 'site-events' UNION ALL
        SELECT topic, "timestamp", value FROM app_messages WHERE topic = 'app-events')
),
j AS (SELECT *, CASE WHEN json_valid(s) THEN s END AS j FROM t),
f AS (
  SELECT *, CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                 THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) END AS event_time,
         CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
         CASE WHEN json_type(j, '$.page') = 'VARCHAR' THEN json_extract_string(j, '$.page') END AS page
  FROM j
)"""

EVENT_MESSAGE_FAULTS_SQL = f"""
WITH {_ALL_EVENTS_SQL}
SELECT topic, CASE WHEN value IS NULL THEN 'no_value' WHEN s IS NULL THEN 'not_utf8' WHEN j IS NULL THEN 'not_json'
                   WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
                   WHEN coalesce(json_type(j, '$.event_id'), 'NULL') = 'NULL' THEN 'no_event_id'
                   WHEN json_type(j, '$.event_id') <> 'VARCHAR' THEN 'event_id_not_text'
                   WHEN event_time IS NULL THEN 'bad_time' ELSE 'none' END AS fault,
       count(*) AS n_records, min(append_time) AS first_append, max(append_time) AS last_append
FROM f GROUP BY topic, fault"""

UNIFIED_EVENT_LOG_SQL = f"""
WITH {_ALL_EVENTS_SQL},
e AS (
  SELECT event_id, "timestamp" AS event_time, event_type, details.page AS page FROM site_events UNION ALL
  SELECT json_extract_string(j, '$.event_id'), event_time, event_type, page FROM f
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event_id') = 'VARCHAR'
)
SELECT event_id, event_time, event_type, page, count(*) OVER (PARTITION BY event_id) AS n_copies FROM e
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY event_time NULLS LAST, event_type NULLS LAST, page NULLS LAST) = 1"""
