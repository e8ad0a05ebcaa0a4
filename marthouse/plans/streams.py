"""Entry points of the streaming jobs over the stored topic table.

Each job's sink and checkpoint live below the shared folder in a folder
named after the source table, so running a job again resumes from its
checkpoint: records already processed are not processed again, and the
result is unchanged. If a file that was read has been replaced, the job starts anew.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marthouse.plans.topics import APP_TOPIC, PARSED_EVENTS_SQL
from marthouse.session import new_run_id, work_path
from marthouse.sinks.versions import Load, load_tables, read_version
from marthouse.sources.files import table_path
from marthouse.sources.topics import TopicSource, source_files
from marthouse.streaming import topics as S


# Part of every job folder name: bump it when a job's output or state schema
# changes, so a changed job starts a new checkpoint instead of resuming one
# whose state it cannot read.
JOB_LAYOUT = "3"
FILES = "source_files"
FILES_SCHEMA = "path string, length long, modified long, folder string"


def _job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The job's folder for a source: the one that was used last, unless a file it has read was replaced or removed since.

    A stream never reads a file again, so a replaced one would leave the old records in the
    result. The folder keeps the length and time of change of the files, and a
    new folder is started when one of them differs; new files don't matter.
    """
    digest = hashlib.sha1(f"{JOB_LAYOUT}:{source}".encode()).hexdigest()[:16]
    root = work_path(spark, "streams", job, digest)
    now = {f"{f.path}": [f.length, f.modified] for f in source_files(spark, source)}

    def change(load: Load) -> None:
        known = {r.path: [r.length, r.modified] for r in load.read(FILES).collect()} if FILES in load else {}  # one row per file
        same = bool(known) and all(now.get(path) == was for path, was in known.items())
        folder = load.read(FILES).first().folder if same else new_run_id()
        load.write(FILES, spark.createDataFrame([(p, *f, folder) for p, f in now.items()], FILES_SCHEMA))

    return f"{root}/{read_version(spark, root, FILES, load_tables(spark, root, change)).first().folder}"


def _source(tables_dir: str, table: str = "topic_messages") -> tuple[TopicSource, str]:
    path = table_path(tables_dir, table)
    return TopicSource(table=path), path


def stream_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topics' records ingested into a table, exactly once across restarts."""
    source, path = _source(tables_dir)
    folder = _job_folder(spark, "ingest", path)
    return S.ingest_topics(spark, source, f"{folder}/table", f"{folder}/checkpoint")


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site events deduplicated by event id in a streaming job."""
    source, path = _source(tables_dir)
    return S.dedup_events(spark, source, _job_folder(spark, "dedup", path))


def stream_hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct site events per event-time hour and type in a streaming job."""
    source, path = _source(tables_dir)
    return S.hourly_event_counts(spark, source, _job_folder(spark, "hourly", path))


def stream_hourly_event_counts_bounded(spark: SparkSession, tables_dir: str, lateness: timedelta = S.LATENESS) -> DataFrame:
    """Distinct app events per hour and type, final once written; events that came too late are set aside."""
    source, path = _source(tables_dir, "app_messages")
    hours = int(lateness.total_seconds())
    return S.final_hourly_counts(spark, source, APP_TOPIC, _job_folder(spark, f"final_hourly_{hours}", path), lateness)


STREAM_DEDUP_EVENTS_SQL = f"""
SELECT event_id, event_time, event_type, page FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY append_time, partition, "offset") AS rn
  FROM ({PARSED_EVENTS_SQL}))
WHERE rn = 1"""

STREAM_HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(DISTINCT event_id) AS n_events
FROM ({PARSED_EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL"""
