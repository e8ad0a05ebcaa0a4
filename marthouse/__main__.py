"""Command-line entry points for the batch jobs.

Run with ``python -m marthouse <job> ...`` (or pass this module to
``spark-submit``). Cluster settings come from the Spark configuration; the
shared folder for work tables is ``spark.checkpoint.dir``.

Jobs:
    profile-readings RAW_CSV                  print shape, preview and category counts
    transform-readings RAW_CSV OUT_DIR        clean, trim, daily means, top fives (CSV)
    reload-outputs CSV_DIR MART_ROOT          full reload of the four transform outputs
    load-incremental STAGED_CSV MART_ROOT STAGING_ROOT [--days-back N] [--now TS]
    json-to-flat ENVELOPES_DIR OUT_DIR        flatten pet envelopes to CSV
    employee-report PREFIX [--which first|latest|all]
    replicate EXPORT_ROOT REPLICA_ROOT        document exports -> ten published tables
    replicate-changes EXPORT_ROOT REPLICA_ROOT  apply only new, changed and deleted documents
    build-marts REPLICA_ROOT MARTS_ROOT       rebuild both marts from the replica
    consume TOPIC [--table PATH] [--show N]   show a topic's messages, untruncated
            [--out DIR | --resume OFFSETS_ROOT]   write them all to a new folder, or only those not read before
    parse-events QUARANTINE_ROOT [--table PATH]   parsed site events and a quarantine, as one published run
    stream-hourly-final FOLDER TOPIC [--table PATH]  hourly counts, written once they are final
    publish-messages TOPIC N [--folder PATH]  produce "message 0" ... "message N-1"
    export-collections TABLES_DIR EXPORT_ROOT write the five collections as JSON and audit them
    stream-ingest SINK_TABLE CHECKPOINT [--table PATH]   all topics -> table, exactly once
    stream-dedup FOLDER [--table PATH]        site events deduplicated by event id
    stream-hourly FOLDER [--table PATH]       distinct site events per hour and type
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from marthouse.plans import documents, loading, marts, payroll, pets, readings, replication, topics
from marthouse.session import build_session
from marthouse.sources.topics import TopicSource
from marthouse.streaming import topics as streaming


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marthouse", description="Batch ETL and reporting jobs.")
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("profile-readings")
    s.add_argument("raw_csv")
    s = sub.add_parser("transform-readings")
    s.add_argument("raw_csv")
    s.add_argument("out_dir")
    s = sub.add_parser("reload-outputs")
    s.add_argument("csv_dir")
    s.add_argument("mart_root")
    s = sub.add_parser("load-incremental")
    s.add_argument("staged_csv")
    s.add_argument("mart_root")
    s.add_argument("staging_root")
    s.add_argument("--days-back", type=int, default=7)
    s.add_argument("--now", type=datetime.fromisoformat, default=None)
    s = sub.add_parser("json-to-flat")
    s.add_argument("src")
    s.add_argument("dst")
    s = sub.add_parser("employee-report")
    s.add_argument("prefix")
    s.add_argument("--which", choices=["first", "latest", "all"], default="first")
    s = sub.add_parser("replicate")
    s.add_argument("export_root")
    s.add_argument("replica_root")
    s = sub.add_parser("replicate-changes")
    s.add_argument("export_root")
    s.add_argument("replica_root")
    s = sub.add_parser("build-marts")
    s.add_argument("replica_root")
    s.add_argument("marts_root")
    s = sub.add_parser("consume")
    s.add_argument("topic")
    s.add_argument("--table", default=None, help="Parquet copy of the topic instead of Kafka")
    s.add_argument("--show", type=int, default=20, help="messages to display")
    where = s.add_mutually_exclusive_group()
    where.add_argument("--out", default=None, help="new folder for all messages, as Parquet")
    where.add_argument("--resume", default=None, help="folder of stored offsets; reads and stores what came since")
    s = sub.add_parser("parse-events")
    s.add_argument("quarantine_root")
    s.add_argument("--table", default=None, help="Parquet copy of the topic instead of Kafka")
    s = sub.add_parser("stream-hourly-final")
    s.add_argument("folder", help="checkpoint and result folder of the job")
    s.add_argument("topic")
    s.add_argument("--table", default=None, help="Parquet copy of the topic instead of Kafka")
    s = sub.add_parser("publish-messages")
    s.add_argument("topic")
    s.add_argument("n", type=int)
    s.add_argument("--folder", default=None, help="Parquet topic folder instead of Kafka")
    s = sub.add_parser("export-collections")
    s.add_argument("tables_dir")
    s.add_argument("export_root")
    s = sub.add_parser("stream-ingest")
    s.add_argument("sink_table")
    s.add_argument("checkpoint")
    s.add_argument("--table", default=None, help="Parquet copy of the topics instead of Kafka")
    for name in ("stream-dedup", "stream-hourly"):
        s = sub.add_parser(name)
        s.add_argument("folder", help="checkpoint and result folder of the job")
        s.add_argument("--table", default=None, help="Parquet copy of the topics instead of Kafka")
    return p


def run(spark: SparkSession, argv: list[str]) -> None:
    """Run one job; results are printed, outputs written where the job says."""
    args = _parser().parse_args(argv)
    if args.job == "profile-readings":
        prof = readings.profile_readings_job(spark, args.raw_csv)
        prof.summary.show(truncate=False)
        prof.preview.show(truncate=False)
        prof.categories.show(truncate=False)
    elif args.job == "transform-readings":
        result = readings.transform_readings_job(spark, args.raw_csv, args.out_dir)
        print(f"p5={result.p5} p95={result.p95} rows_valid={result.rows_valid} rows_kept={result.rows_kept}")
    elif args.job == "reload-outputs":
        for name, df in loading.reload_outputs(spark, args.csv_dir, args.mart_root).items():
            print(name, df.count())
    elif args.job == "load-incremental":
        mart = loading.load_incremental_job(spark, args.staged_csv, args.mart_root, args.staging_root,
                                            args.days_back, args.now)
        print("mart rows", mart.count())
    elif args.job == "json-to-flat":
        print("rows", pets.json_to_flat_job(spark, args.src, args.dst).count())
    elif args.job == "employee-report":
        payroll.employee_report_job(spark, args.prefix, args.which).show(truncate=False)
    elif args.job == "replicate":
        documents.replicate_from_exports(spark, args.export_root, args.replica_root).show(truncate=False)
    elif args.job == "replicate-changes":
        collections = documents.read_exports(spark, args.export_root)
        replication.apply_export(spark, collections, args.replica_root).show(truncate=False)
    elif args.job == "build-marts":
        marts.build_marts_job(spark, args.replica_root, args.marts_root).show(truncate=False)
    elif args.job == "consume":
        source = TopicSource(table=args.table)
        if args.resume:
            print("new messages", topics.consume_from_offsets(spark, args.topic, source, args.resume).count())
        elif args.out:
            topics.consume_job(spark, args.topic, source).write.parquet(args.out)
            print("messages", spark.read.parquet(args.out).count())
        else:
            topics.consume_job(spark, args.topic, source).show(args.show, truncate=False)
    elif args.job == "parse-events":
        print("events", topics.parse_event_messages_job(spark, TopicSource(table=args.table), args.quarantine_root).count())
    elif args.job == "stream-hourly-final":
        streaming.final_hourly_counts(spark, TopicSource(table=args.table), args.topic, args.folder).orderBy(
            "window_start", "event_type").show(truncate=False)
    elif args.job == "publish-messages":
        topics.publish_messages(spark, topics.messages(spark, args.n), args.topic, args.folder)
        print("published", args.n)
    elif args.job == "export-collections":
        documents.export_collections_job(spark, documents.read_collections(spark, args.tables_dir),
                                         args.export_root).show(truncate=False)
    elif args.job == "stream-ingest":
        out = streaming.ingest_topics(spark, TopicSource(table=args.table), args.sink_table, args.checkpoint)
        print("records", out.count())
    elif args.job == "stream-dedup":
        print("events", streaming.dedup_events(spark, TopicSource(table=args.table), args.folder).count())
    elif args.job == "stream-hourly":
        streaming.hourly_event_counts(spark, TopicSource(table=args.table), args.folder).orderBy(
            "window_start", "event_type").show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    _parser().parse_args(argv)  # usage errors and --help exit before Spark starts
    run(build_session(), argv)


if __name__ == "__main__":
    main()
