"""marthouse: PySpark ETL and reporting jobs.

The package turns raw exports, nested document collections and message topics
into clean tables and reporting marts. Every job is a composition of
DataFrame transformations that Catalyst plans; I/O lives at the edges.

Layout:
    functions/  column expressions (lenient parsing, durations, UTF-8 repair)
    sources/    readers for tables, CSV, JSON documents, snapshots and topics
    sinks/      writers, run-directory publishing, topic producers
    operators/  reusable DataFrame -> DataFrame steps (trimming, unnesting,
                upserts, quantiles, profiling, top-k)
    plans/      end-to-end jobs and the per-query entry points
    streaming/  Structured Streaming jobs over topics

The batch jobs also run from the command line: ``python -m marthouse --help``.
"""

__version__ = "0.1.0"
