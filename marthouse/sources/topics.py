"""Message topics read as bounded batches or as streams.

A topic source is either a Kafka cluster (``spark.read.format("kafka")``,
which needs the Kafka connector on the classpath) or a Parquet table with
Kafka's record columns (``key, value, topic, partition, offset, timestamp,
timestampType``), such as a landed copy of a topic. Both give the same
DataFrame, so the jobs downstream do not care which one they read.

Connection and credentials come from the session configuration, never from
code: every ``spark.marthouse.kafka.<option>`` setting is passed to the
connector as ``kafka.<option>`` (for example ``bootstrap.servers``,
``security.protocol=SASL_SSL``, ``sasl.mechanism=SCRAM-SHA-512`` and
``sasl.jaas.config``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.sources.schemas import TOPIC_RECORD

CONF_PREFIX = "spark.marthouse.kafka."
RECORD_COLUMNS = TOPIC_RECORD.fieldNames()


@dataclass(frozen=True)
class TopicSource:
    """Where records come from: ``table`` (a Parquet path) or Kafka when None."""

    table: str | None = None


def kafka_options(spark: SparkSession) -> dict[str, str]:
    """Connector options taken from ``spark.marthouse.kafka.*`` settings."""
    conf = spark.sparkContext.getConf().getAll()
    opts = {f"kafka.{k[len(CONF_PREFIX):]}": v for k, v in conf if k.startswith(CONF_PREFIX)}
    for k, v in spark.conf.getAll.items():
        if k.startswith(CONF_PREFIX):
            opts[f"kafka.{k[len(CONF_PREFIX):]}"] = v
    return opts


def starting_offsets_json(topic: str, next_offsets: dict[int, int]) -> str:
    """Kafka ``startingOffsets`` for a topic from a partition -> next offset map.

    Kafka's batch source wants every partition of the topic listed; give a
    partition that has never been read the offset -2 (earliest).
    """
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(next_offsets.items())}})


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder; a single-file table is watched through
    its folder with a filter on its file name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def read_topic(spark: SparkSession, topic: str, source: TopicSource,
               starting_offsets: str = "earliest") -> DataFrame:
    """All records of ``topic`` from the starting offsets to the latest at read time."""
    if source.table is not None:
        return spark.read.parquet(source.table).where(F.col("topic") == F.lit(topic)).select(*RECORD_COLUMNS)
    return _wall_clock(spark.read.format("kafka").options(**kafka_options(spark))
                       .option("subscribe", topic).option("startingOffsets", starting_offsets)
                       .option("endingOffsets", "latest").load().select(*RECORD_COLUMNS))


@dataclass(frozen=True)
class SourceFile:
    path: str
    length: int
    modified: int


def source_files(spark: SparkSession, path: str) -> list[SourceFile]:
    """The data files of a landed topic."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found, files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True), []
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files.append(SourceFile(status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return files


def _wall_clock(records: DataFrame) -> DataFrame:
    """Kafka's append time, an instant, as a UTC time without zone, like that of landed topics."""
    return records.withColumn("timestamp", F.timestamp_add(
        "MICROSECOND", F.unix_micros("timestamp"), F.lit("1970-01-01").cast("timestamp_ntz")))


def stream_topics(spark: SparkSession, source: TopicSource, topic: str | None = None,
                  max_files_per_trigger: int | None = None,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records as a stream from the earliest offsets, one topic or all of them.

    The per-trigger limits bound each micro-batch (files of a landed topic,
    records of a Kafka topic), so a backlog is worked off in batches of a
    known size instead of one huge first batch.
    """
    if source.table is not None:
        reader = spark.readStream.schema(TOPIC_RECORD)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder, name = _stream_location(spark, source.table)
        if name is not None:
            reader = reader.option("pathGlobFilter", name)
        df = reader.parquet(folder)
        if topic is not None:
            df = df.where(F.col("topic") == F.lit(topic))
        return df.select(*RECORD_COLUMNS)
    reader = spark.readStream.format("kafka").options(**kafka_options(spark)).option(
        "startingOffsets", "earliest").option("failOnDataLoss", "true")
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", ".*")
    return _wall_clock(reader.load().select(*RECORD_COLUMNS))
