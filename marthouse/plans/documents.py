"""Document collections to relational tables, and reports over them.

Five collections (sessions, site events, support tickets, recommendation
lists, reviews) are normalized into ten tables: each collection gives a
parent table of its scalar fields and, for each array, a child table keyed
by the parent with the element's 1-based position where order matters.
Required scalar fields are checked as rows are produced: a NULL stops the
job. Replication writes the ten tables into one run folder and publishes
them together.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.operators.nested import (
    child_id,
    explode_ordered,
    explode_structs,
    explode_values,
    flatten_struct,
    require,
    require_all,
)
from marthouse.functions.time import hour_start
from marthouse.operators.profiling import null_counts
from marthouse.sinks.files import write_json_collection
from marthouse.sinks.publish import new_run
from marthouse.session import work_path
from marthouse.sources.files import read_json_documents, read_table
from marthouse.sources.schemas import COLLECTIONS

REQUIRED = {
    "web_sessions": ["session_id", "user_id", "start_time", "end_time", "device"],
    "site_events": ["event_id", "timestamp", "event_type"],
    "ticket_docs": ["ticket_id", "user_id", "status", "issue_type", "created_at", "updated_at"],
    "recommendation_docs": ["user_id", "last_updated"],
    "review_docs": ["review_id", "user_id", "product_id", "review_text", "rating",
                    "moderation_status", "submitted_at"],
}


# ---------------------------------------------------------------- normalizers

def user_sessions(sessions: DataFrame) -> DataFrame:
    return require_all(sessions, REQUIRED["web_sessions"], "web_sessions").select(
        "session_id", "user_id", "start_time", "end_time", "device")


def session_pages(sessions: DataFrame) -> DataFrame:
    return explode_ordered(sessions.withColumn("session_id", require("session_id", "web_sessions.session_id")),
                           ["session_id"], "pages_visited", "page", "page_order")


def session_actions(sessions: DataFrame) -> DataFrame:
    return explode_ordered(sessions.withColumn("session_id", require("session_id", "web_sessions.session_id")),
                           ["session_id"], "actions", "action", "action_order")


def event_logs(events: DataFrame) -> DataFrame:
    checked = require_all(events, REQUIRED["site_events"], "site_events")
    return flatten_struct(checked, "details", ["page", "element"]).select(
        "event_id", F.col("timestamp").alias("event_time"), "event_type", "page", "element")


def support_tickets(tickets: DataFrame) -> DataFrame:
    return require_all(tickets, REQUIRED["ticket_docs"], "ticket_docs").select(
        "ticket_id", "user_id", "status", "issue_type", "created_at", "updated_at")


def support_ticket_messages(tickets: DataFrame) -> DataFrame:
    rows = explode_structs(
        tickets.withColumn("ticket_id", require("ticket_id", "ticket_docs.ticket_id")),
        ["ticket_id"], "messages")
    return rows.select("ticket_id", require("sender", "messages.sender").alias("sender"),
                       require("message", "messages.message").alias("message"),
                       require("timestamp", "messages.timestamp").alias("message_time"))


def user_recommendations(recs: DataFrame) -> DataFrame:
    return require_all(recs, REQUIRED["recommendation_docs"], "recommendation_docs").select(
        "user_id", "last_updated")


def recommended_products(recs: DataFrame) -> DataFrame:
    return explode_ordered(recs.withColumn("user_id", require("user_id", "recommendation_docs.user_id")),
                           ["user_id"], "recommended_products", "product_id", "product_order")


def moderation_queue(reviews: DataFrame) -> DataFrame:
    return require_all(reviews, REQUIRED["review_docs"], "review_docs").select(
        "review_id", "user_id", "product_id", "review_text", "rating", "moderation_status",
        "submitted_at")


def moderation_flags(reviews: DataFrame) -> DataFrame:
    return explode_values(reviews.withColumn("review_id", require("review_id", "review_docs.review_id")),
                          ["review_id"], "flags", "flag")


# relational table -> (source collection, normalizer)
RELATIONAL_TABLES = {
    "user_sessions": ("web_sessions", user_sessions),
    "session_pages": ("web_sessions", session_pages),
    "session_actions": ("web_sessions", session_actions),
    "event_logs": ("site_events", event_logs),
    "support_tickets": ("ticket_docs", support_tickets),
    "support_ticket_messages": ("ticket_docs", support_ticket_messages),
    "user_recommendations": ("recommendation_docs", user_recommendations),
    "recommended_products": ("recommendation_docs", recommended_products),
    "moderation_queue": ("review_docs", moderation_queue),
    "moderation_flags": ("review_docs", moderation_flags),
}


# Parent tables: one row per document, so they also count documents read.
PARENT_TABLES = {"user_sessions", "event_logs", "support_tickets", "user_recommendations", "moderation_queue"}

# Child tables that get a stable row identity when replicated.
CHILD_IDS = {"session_pages": ("session_id", "page_order"), "session_actions": ("session_id", "action_order")}

AUDIT_TABLE = "load_audit"


# ---------------------------------------------------------------- jobs

#: Times in the digests of the export audit, in full.
MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def relational_frames(collections: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The relational tables of the given collections."""
    frames = {}
    for table, (source, normalize) in RELATIONAL_TABLES.items():
        if source in collections:
            out = normalize(collections[source])
            frames[table] = out.withColumn("id", child_id(*CHILD_IDS[table])) if table in CHILD_IDS else out
    return frames


def replicate(spark: SparkSession, collections: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Normalize the given collections into their tables (all five give ten), all or nothing.

    Every table goes into one new run folder under ``target_root``; the run
    is published only after all are written, so a NULL required field
    anywhere leaves the previous set as the readable one. Documents read per
    collection are the row counts of the written parent tables (one row per
    document, counted from the Parquet footers), stored in the run as
    ``load_audit``. Returns the row count of each written table, read back
    from the run.
    """
    frames = relational_frames(collections)
    tables = list(frames)
    with new_run(spark, target_root) as run:
        run.write_many(frames)
        parents = [run.read(t).select(F.lit(RELATIONAL_TABLES[t][0]).alias("collection"))
                   for t in tables if t in PARENT_TABLES]
        stacked = parents[0]
        for p in parents[1:]:
            stacked = stacked.unionByName(p)
        run.write(AUDIT_TABLE, stacked.groupBy("collection").agg(F.count(F.lit(1)).alias("n_documents")))
    counts = [run.read(t).select(F.lit(t).alias("table_name")) for t in tables]
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    return stacked.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))


def read_exports(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """The collections from their JSON Lines exports, with their declared schemas; malformed documents stop the job."""
    return {name: read_json_documents(spark, f"{export_dir.rstrip('/')}/{name}", schema) for name, schema in COLLECTIONS.items()}


def replicate_from_exports(spark: SparkSession, export_dir: str, target_root: str) -> DataFrame:
    """Replication job over JSON Lines exports of the collections
    (``<export_dir>/<collection>``), read with their declared nested schemas;
    malformed documents stop the job. For exports made by
    ``export_collections_job`` pass ``latest_run(spark, export_root)``."""
    return replicate(spark, read_exports(spark, export_dir), target_root)


def export_collections_job(spark: SparkSession, collections: dict[str, DataFrame],
                           export_root: str) -> DataFrame:
    """Export each collection as nested JSON documents and audit the read-back.

    The collections are written into a new run folder under ``export_root``
    and published together, so the new export replaces the earlier ones for
    every reader while nothing is deleted (each collection starts empty).
    Per collection: documents read back, and how many read-back documents
    equal a source row field by field (a missing and a NULL array are equal).
    Equality is tested on a SHA-256 digest of each document's canonical JSON
    with a left join to the distinct source digests, so only digests are
    shuffled.
    """
    with new_run(spark, export_root) as run:
        paths = {name: run.table_path(name) for name in collections}
        with ThreadPoolExecutor(max_workers=len(paths) or 1) as pool:
            for f in [pool.submit(write_json_collection, df, paths[name]) for name, df in collections.items()]:
                f.result()
    audits = []
    for name, df in collections.items():
        back = read_json_documents(spark, paths[name], COLLECTIONS[name])
        digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), MICROSECONDS), 256).alias("d")
        src = df.select(digest).distinct()
        got = back.select(digest)
        # src holds each digest once, so the left join keeps every read-back
        # document exactly once and marks those equal to a source row.
        matched = got.join(src.withColumn("m", F.lit(1)), "d", "left")
        audits.append(matched.agg(F.count(F.lit(1)).alias("n_documents"), F.count("m").alias("n_equal"))
                      .select(F.lit(name).alias("collection"), "n_documents", "n_equal"))
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


# ---------------------------------------------------------------- queries

def _collection(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def read_collections(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _collection(spark, tables_dir, name) for name in COLLECTIONS}


def session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(_collection(spark, tables_dir, "web_sessions"))


def session_pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_pages(_collection(spark, tables_dir, "web_sessions"))


def session_actions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_actions(_collection(spark, tables_dir, "web_sessions"))


def event_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_logs(_collection(spark, tables_dir, "site_events"))


def ticket_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support_tickets(_collection(spark, tables_dir, "ticket_docs"))


def ticket_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support_ticket_messages(_collection(spark, tables_dir, "ticket_docs"))


def user_recommendation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_recommendations(_collection(spark, tables_dir, "recommendation_docs"))


def recommended_products_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommended_products(_collection(spark, tables_dir, "recommendation_docs"))


def moderation_queue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moderation_queue(_collection(spark, tables_dir, "review_docs"))


def moderation_flags_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moderation_flags(_collection(spark, tables_dir, "review_docs"))


def required_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every required field, one scan per collection."""
    parts = [null_counts(_collection(spark, tables_dir, t), t, fields) for t, fields in REQUIRED.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replicate_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the five collections into ten published tables; rows per table."""
    return replicate(spark, read_collections(spark, tables_dir), work_path(spark, "replica"))


def export_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the five collections as JSON documents and audit the read-back."""
    return export_collections_job(spark, read_collections(spark, tables_dir),
                                  work_path(spark, "exports"))


def event_type_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event documents per exact (event_type, page), NULL page as a group."""
    ev = _collection(spark, tables_dir, "site_events")
    return (ev.groupBy("event_type", F.col("details.page").alias("page"))
            .agg(F.count(F.lit(1)).alias("n_events")))


def moderation_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag elements and distinct reviews per (moderation_status, flag)."""
    rv = _collection(spark, tables_dir, "review_docs")
    flags = rv.select("review_id", "moderation_status", F.explode("flags").alias("flag"))
    return (flags.groupBy("moderation_status", "flag")
            .agg(F.count(F.lit(1)).alias("n_flags"), F.count_distinct("review_id").alias("n_reviews")))


def recommended_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users recommended each product, and list mentions of it."""
    rc = _collection(spark, tables_dir, "recommendation_docs")
    items = rc.select("user_id", F.explode("recommended_products").alias("product_id")).where(
        F.col("product_id").isNotNull())
    return (items.groupBy("product_id")
            .agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_mentions")))


def session_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct visiting sessions per page."""
    ws = _collection(spark, tables_dir, "web_sessions")
    visits = ws.select("session_id", F.explode("pages_visited").alias("page")).where(
        F.col("page").isNotNull())
    return (visits.groupBy("page")
            .agg(F.count(F.lit(1)).alias("n_visits"), F.count_distinct("session_id").alias("n_sessions")))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and distinct users per calendar day of session start."""
    ws = _collection(spark, tables_dir, "web_sessions")
    return (ws.groupBy(F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_sessions"), F.count_distinct("user_id").alias("n_users")))


def approx_distinct_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (1% relative error)."""
    ws = _collection(spark, tables_dir, "web_sessions")
    return (ws.groupBy(F.to_date("start_time").alias("day"))
            .agg(F.approx_count_distinct("user_id", 0.01).alias("approx_users")))


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and distinct event ids per hour and exact event type."""
    ev = _collection(spark, tables_dir, "site_events")
    return (ev.groupBy(hour_start("timestamp").alias("hour_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_id").alias("n_events")))


# ---------------------------------------------------------------- reference SQL

SESSION_TABLE_SQL = "SELECT session_id, user_id, start_time, end_time, device FROM web_sessions"

SESSION_PAGES_SQL = """
SELECT session_id, pages_visited[i] AS page, CAST(i AS INTEGER) AS page_order
FROM web_sessions, range(1, coalesce(len(pages_visited), 0) + 1) t(i)"""

SESSION_ACTIONS_SQL = """
SELECT session_id, actions[i] AS action, CAST(i AS INTEGER) AS action_order
FROM web_sessions, range(1, coalesce(len(actions), 0) + 1) t(i)"""

EVENT_LOG_TABLE_SQL = """
SELECT event_id, "timestamp" AS event_time, event_type, details.page AS page, details.element AS element
FROM site_events"""

TICKET_TABLE_SQL = """
SELECT ticket_id, user_id, status, issue_type, created_at, updated_at FROM ticket_docs"""

TICKET_MESSAGES_SQL = """
SELECT ticket_id, messages[i].sender AS sender, messages[i].message AS message,
       messages[i]."timestamp" AS message_time
FROM ticket_docs, range(1, coalesce(len(messages), 0) + 1) t(i)"""

USER_RECOMMENDATION_TABLE_SQL = "SELECT user_id, last_updated FROM recommendation_docs"

RECOMMENDED_PRODUCTS_SQL = """
SELECT user_id, recommended_products[i] AS product_id, CAST(i AS INTEGER) AS product_order
FROM recommendation_docs, range(1, coalesce(len(recommended_products), 0) + 1) t(i)"""

MODERATION_QUEUE_TABLE_SQL = """
SELECT review_id, user_id, product_id, review_text, rating, moderation_status, submitted_at
FROM review_docs"""

MODERATION_FLAGS_SQL = """
SELECT review_id, flags[i] AS flag
FROM review_docs, range(1, coalesce(len(flags), 0) + 1) t(i)"""

REQUIRED_FIELD_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f}' AS field, count(*) FILTER (WHERE \"{f}\" IS NULL) AS n_null FROM {t}"
    for t, fields in REQUIRED.items() for f in fields)

REPLICATE_COLLECTIONS_SQL = """
SELECT 'user_sessions' AS table_name, count(*) AS n_rows FROM web_sessions
UNION ALL SELECT 'session_pages', CAST(coalesce(sum(len(pages_visited)), 0) AS BIGINT) FROM web_sessions
UNION ALL SELECT 'session_actions', CAST(coalesce(sum(len(actions)), 0) AS BIGINT) FROM web_sessions
UNION ALL SELECT 'event_logs', count(*) FROM site_events
UNION ALL SELECT 'support_tickets', count(*) FROM ticket_docs
UNION ALL SELECT 'support_ticket_messages', CAST(coalesce(sum(len(messages)), 0) AS BIGINT) FROM ticket_docs
UNION ALL SELECT 'user_recommendations', count(*) FROM recommendation_docs
UNION ALL SELECT 'recommended_products', CAST(coalesce(sum(len(recommended_products)), 0) AS BIGINT) FROM recommendation_docs
UNION ALL SELECT 'moderation_queue', count(*) FROM review_docs
UNION ALL SELECT 'moderation_flags', CAST(coalesce(sum(len(flags)), 0) AS BIGINT) FROM review_docs"""

EXPORT_COLLECTIONS_SQL = """
SELECT 'web_sessions' AS collection, count(*) AS n_documents, count(*) AS n_equal FROM web_sessions
UNION ALL SELECT 'site_events', count(*), count(*) FROM site_events
UNION ALL SELECT 'ticket_docs', count(*), count(*) FROM ticket_docs
UNION ALL SELECT 'recommendation_docs', count(*), count(*) FROM recommendation_docs
UNION ALL SELECT 'review_docs', count(*), count(*) FROM review_docs"""

EVENT_TYPE_PAGE_COUNTS_SQL = """
SELECT event_type, details.page AS page, count(*) AS n_events FROM site_events GROUP BY ALL"""

MODERATION_FLAG_COUNTS_SQL = """
SELECT moderation_status, flag, count(*) AS n_flags, count(DISTINCT review_id) AS n_reviews
FROM (SELECT review_id, moderation_status, unnest(flags) AS flag FROM review_docs)
GROUP BY ALL"""

RECOMMENDED_PRODUCT_POPULARITY_SQL = """
SELECT product_id, count(DISTINCT user_id) AS n_users, count(*) AS n_mentions
FROM (SELECT user_id, unnest(recommended_products) AS product_id FROM recommendation_docs)
WHERE product_id IS NOT NULL GROUP BY product_id"""

SESSION_PAGE_COUNTS_SQL = """
SELECT page, count(*) AS n_visits, count(DISTINCT session_id) AS n_sessions
FROM (SELECT session_id, unnest(pages_visited) AS page FROM web_sessions)
WHERE page IS NOT NULL GROUP BY page"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(start_time AS DATE) AS day, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users
FROM web_sessions GROUP BY 1"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour_start, event_type,
       count(*) AS n_rows, count(DISTINCT event_id) AS n_events
FROM site_events GROUP BY ALL"""
