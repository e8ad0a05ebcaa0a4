"""Reporting marts over sessions and support tickets.

The user activity mart is defined by a query that left-joins sessions to
both child tables (pages and actions) before averaging, so a session's
duration is counted ``w = max(pages, 1) * max(actions, 1)`` times. Catalyst
does not push the aggregation below the joins, and the literal form shuffles
``w`` rows per session. Here the children are counted per session first
(one row per session), and the weighted mean is computed from the counts:
``sum(w * minutes) / sum(w)``. The plain per-session mean is offered as the
``session`` weighting. Durations are exact microsecond differences; sums
are exact decimals and are divided once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, duration_minutes, micros_between
from marthouse.operators.asof import latest_before
from marthouse.operators.nested import array_size
from marthouse.plans.documents import replicate
from marthouse.sinks.publish import latest_run, new_run
from marthouse.session import work_path
from marthouse.sources.files import read_table


def _exact_sum(c: Column) -> Column:
    return F.sum(c.cast("decimal(38,0)"))


def session_stats(sessions: DataFrame) -> DataFrame:
    """Per session: user, duration in microseconds and child counts, from the arrays."""
    return sessions.select(
        "session_id", "user_id",
        micros_between("start_time", "end_time").alias("micros"),
        array_size("pages_visited").alias("n_pages"),
        array_size("actions").alias("n_actions"))


def session_stats_from_tables(sessions: DataFrame, pages: DataFrame, actions: DataFrame) -> DataFrame:
    """The same per-session counts from the relational tables: children are
    counted per session (map-side combined), then left-joined once each."""
    p = pages.groupBy("session_id").agg(F.count(F.lit(1)).cast("int").alias("n_pages"))
    a = actions.groupBy("session_id").agg(F.count(F.lit(1)).cast("int").alias("n_actions"))
    return (sessions.select("session_id", "user_id",
                            micros_between("start_time", "end_time").alias("micros"))
            .join(p, "session_id", "left").join(a, "session_id", "left")
            .fillna(0, ["n_pages", "n_actions"]))


def activity_mart(stats: DataFrame, weighting: str = "fanout") -> DataFrame:
    """Per user: sessions, mean session minutes, page visits and actions.

    ``fanout`` weights each session by ``max(pages,1) * max(actions,1)``, the
    value of averaging over the double left join; ``session`` counts each
    session once.
    """
    if weighting == "fanout":
        w = F.greatest(F.col("n_pages"), F.lit(1)).cast("long") * F.greatest(F.col("n_actions"), F.lit(1))
    elif weighting == "session":
        w = F.lit(1).cast("long")
    else:
        raise ValueError(f"unknown weighting {weighting!r}")
    agg = stats.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions_count"),
        _exact_sum(w * F.col("micros")).alias("_wm"),
        _exact_sum(w).alias("_w"),
        F.sum("n_pages").cast("long").alias("total_pages_visited"),
        F.sum("n_actions").cast("long").alias("total_actions"))
    return agg.select(
        "user_id", "sessions_count",
        (F.col("_wm").cast("double") / (F.col("_w").cast("double") * F.lit(float(MICROS_PER_MINUTE))))
        .alias("avg_session_duration_minutes"),
        "total_pages_visited", "total_actions")


def efficiency_mart(tickets: DataFrame) -> DataFrame:
    """Tickets and mean resolution hours per exact (issue_type, status)."""
    agg = tickets.groupBy("issue_type", "status").agg(
        F.count("ticket_id").alias("tickets_count"),
        _exact_sum(micros_between("created_at", "updated_at")).alias("_m"),
        F.count(F.lit(1)).alias("_n"))
    return agg.select(
        "issue_type", "status", "tickets_count",
        (F.col("_m").cast("double") / (F.col("_n").cast("double") * F.lit(float(MICROS_PER_HOUR))))
        .alias("avg_resolution_hours"))


def build_marts_job(spark: SparkSession, replica_root: str, marts_root: str) -> DataFrame:
    """Rebuild both marts from the newest published replication, all or nothing.

    Returns the row count of each mart, read back from the published run.
    """
    replica = latest_run(spark, replica_root)  # one run, even if another is published meanwhile
    if replica is None:
        raise FileNotFoundError(f"no published run under {replica_root}")
    sessions, pages, actions, tickets = (spark.read.parquet(f"{replica}/{t}") for t in (
        "user_sessions", "session_pages", "session_actions", "support_tickets"))
    with new_run(spark, marts_root) as run:
        run.write_many({
            "user_activity_mart": activity_mart(session_stats_from_tables(sessions, pages, actions)),
            "support_efficiency_mart": efficiency_mart(tickets)})
    parts = [run.read(m).select(F.lit(m).alias("mart_name"))
             for m in ("user_activity_mart", "support_efficiency_mart")]
    return parts[0].unionByName(parts[1]).groupBy("mart_name").agg(F.count(F.lit(1)).alias("n_rows"))


def user_overview(sessions: DataFrame, tickets: DataFrame, reviews: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One row per user found in any source: documents of each kind, mean rating, products recommended, last activity.

    The sources are stacked and combined in one aggregation, so a user with very many documents is reduced
    before the only shuffle.
    """
    def part(source: DataFrame, kind: str, time: str | None = None, rating: str | None = None,
             listed: str | None = None) -> DataFrame:
        return source.select(
            "user_id", F.lit(kind).alias("kind"),
            (F.col(rating) if rating else F.lit(None)).cast("double").alias("rating"),
            (array_size(listed) if listed else F.lit(0)).cast("long").alias("listed"),
            (F.col(time) if time else F.lit(None)).cast("timestamp_ntz").alias("time"))

    stacked = (part(sessions, "session", "start_time")
               .unionByName(part(tickets, "ticket", "created_at"))
               .unionByName(part(reviews, "review", "submitted_at", rating="rating"))
               .unionByName(part(recommendations, "recommendation", listed="recommended_products")))
    return stacked.groupBy("user_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}s_count") for kind in ("session", "ticket", "review")],
        F.avg("rating").alias("avg_rating"), F.sum("listed").alias("recommended_count"),
        F.max("time").alias("last_activity"))


def purchase_funnel(sessions: DataFrame) -> DataFrame:
    """Per day: sessions, and those that viewed a product, then put one into the cart, then went to the checkout."""
    def after(actions: Column, action: str) -> Column:
        """The actions after the first ``action``; NULL without one."""
        at = F.array_position(actions, F.lit(action))
        return F.when(at > 0, F.slice(actions, (at + 1).cast("int"), F.size(actions)))

    return (sessions.select(F.col("start_time").cast("date").alias("day"), after(F.col("actions"), "view_product").alias("viewed"))
            .withColumn("carted", after(F.col("viewed"), "add_to_cart"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("n_sessions"), F.count("viewed").alias("n_viewed"), F.count("carted").alias("n_carted"),
                F.count_if(F.array_position("carted", F.lit("checkout")) > 0).alias("n_checked_out")))


# ---------------------------------------------------------------- queries

def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_sessions")


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: duration in minutes and numbers of page visits and actions."""
    s = session_stats(_sessions(spark, tables_dir))
    return s.select("session_id", "user_id",
                    (F.col("micros") / F.lit(float(MICROS_PER_MINUTE))).alias("duration_minutes"),
                    "n_pages", "n_actions")


def user_activity_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_mart(session_stats(_sessions(spark, tables_dir)), "fanout")


def user_activity_session_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_mart(session_stats(_sessions(spark, tables_dir)), "session")


def support_efficiency_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return efficiency_mart(read_table(spark, tables_dir, "ticket_docs"))


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate sessions and tickets, then rebuild both marts from that replica."""
    replica = work_path(spark, "marts_replica")
    replicate(spark, {t: read_table(spark, tables_dir, t) for t in ("web_sessions", "ticket_docs")}, replica)
    return build_marts_job(spark, replica, work_path(spark, "marts"))


def purchase_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions of each day went from viewing a product to the cart to the checkout."""
    return purchase_funnel(_sessions(spark, tables_dir))


def user_overview_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the user overview as a whole; its rows, read from the published table."""
    tables = [read_table(spark, tables_dir, t) for t in ("web_sessions", "ticket_docs", "review_docs", "recommendation_docs")]
    with new_run(spark, work_path(spark, "user_overview")) as run:
        run.write("user_overview_mart", user_overview(*tables))
    return run.read("user_overview_mart")


def device_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, users, mean minutes and page/action totals per device kind.

    Device text is normalized (outer spaces removed, lower case), so
    ``Mobile`` and ``mobile `` count as one kind. Users are counted exactly;
    the distinct count is combined per (device, user) before the final
    count, so a hot user does not load one task.
    """
    s = _sessions(spark, tables_dir).select(
        F.lower(F.trim("device")).alias("device"), "user_id",
        micros_between("start_time", "end_time").alias("micros"),
        array_size("pages_visited").alias("n_pages"), array_size("actions").alias("n_actions"))
    agg = s.groupBy("device").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_distinct("user_id").alias("n_users"),
        _exact_sum(F.col("micros")).alias("_m"),
        F.sum("n_pages").cast("long").alias("total_pages_visited"),
        F.sum("n_actions").cast("long").alias("total_actions"))
    return agg.select("device", "n_sessions", "n_users",
                      (F.col("_m").cast("double") / (F.col("n_sessions").cast("double")
                                                     * F.lit(float(MICROS_PER_MINUTE)))).alias("avg_session_minutes"),
                      "total_pages_visited", "total_actions")


def ticket_first_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket: minutes from creation to the first message sent by support.

    NULL when no message has sender exactly ``support`` (or none has a time).
    Computed inside each ticket's message array, so there is no explode and
    no shuffle.
    """
    tickets = read_table(spark, tables_dir, "ticket_docs")
    support_times = F.transform(F.filter("messages", lambda m: m["sender"] == F.lit("support")),
                                lambda m: m["timestamp"])
    first = F.array_min(support_times)
    return tickets.select("ticket_id", "issue_type", "status",
                          (micros_between(F.col("created_at"), first) / F.lit(float(MICROS_PER_MINUTE)))
                          .alias("first_response_minutes"))


def ticket_last_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user did last on the site before opening a ticket."""
    tickets = read_table(spark, tables_dir, "ticket_docs").select("ticket_id", "issue_type", "user_id", "created_at")
    pages = F.col("pages_visited")
    sessions = _sessions(spark, tables_dir).select("session_id", "user_id", "device", "start_time", F.get(pages, F.size(pages) - 1).alias("last_page"))
    found = latest_before(tickets, "created_at", sessions, "start_time", "user_id", "session_id", "session")
    return found.select("ticket_id", "issue_type", "session.session_id", "session.device",
                        duration_minutes("session.start_time", "created_at").alias("minutes_before"), "session.last_page")


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact device text: sessions and sketch-based median and p95 minutes."""
    s = _sessions(spark, tables_dir).select(
        "device", (micros_between("start_time", "end_time") / F.lit(float(MICROS_PER_MINUTE))).alias("m"))
    q = s.groupBy("device").agg(F.count(F.lit(1)).alias("n_sessions"),
                                F.percentile_approx("m", [0.5, 0.95], 10_000).alias("q"))
    return q.select("device", "n_sessions", F.col("q")[0].alias("median_minutes"),
                    F.col("q")[1].alias("p95_minutes"))


# ---------------------------------------------------------------- reference SQL

_SESSION_STATS_SQL = """
WITH s AS (
  SELECT session_id, user_id, date_diff('microsecond', start_time, end_time) AS us,
         coalesce(len(pages_visited), 0) AS p, coalesce(len(actions), 0) AS a
  FROM web_sessions
)"""

SESSION_DURATIONS_SQL = _SESSION_STATS_SQL + """
SELECT session_id, user_id, us / CAST(60000000 AS DOUBLE) AS duration_minutes,
       CAST(p AS INTEGER) AS n_pages, CAST(a AS INTEGER) AS n_actions FROM s"""

USER_ACTIVITY_MART_SQL = _SESSION_STATS_SQL + """
SELECT user_id, count(*) AS sessions_count,
       CAST(sum(CAST(greatest(p, 1) * greatest(a, 1) AS HUGEINT) * us) AS DOUBLE)
         / (CAST(sum(greatest(p, 1) * greatest(a, 1)) AS DOUBLE) * CAST(60000000 AS DOUBLE)) AS avg_session_duration_minutes,
       CAST(sum(p) AS BIGINT) AS total_pages_visited, CAST(sum(a) AS BIGINT) AS total_actions
FROM s GROUP BY user_id"""

USER_ACTIVITY_SESSION_WEIGHTED_SQL = _SESSION_STATS_SQL + """
SELECT user_id, count(*) AS sessions_count,
       CAST(sum(CAST(us AS HUGEINT)) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * CAST(60000000 AS DOUBLE))
         AS avg_session_duration_minutes,
       CAST(sum(p) AS BIGINT) AS total_pages_visited, CAST(sum(a) AS BIGINT) AS total_actions
FROM s GROUP BY user_id"""

SUPPORT_EFFICIENCY_MART_SQL = """
SELECT issue_type, status, count(ticket_id) AS tickets_count,
       CAST(sum(CAST(date_diff('microsecond', created_at, updated_at) AS HUGEINT)) AS DOUBLE)
         / (CAST(count(*) AS DOUBLE) * CAST(3600000000 AS DOUBLE)) AS avg_resolution_hours
FROM ticket_docs GROUP BY issue_type, status"""

DEVICE_USAGE_SQL = """
SELECT lower(trim(device)) AS device, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users,
       CAST(sum(CAST(date_diff('microsecond', start_time, end_time) AS HUGEINT)) AS DOUBLE)
         / (CAST(count(*) AS DOUBLE) * CAST(60000000 AS DOUBLE)) AS avg_session_minutes,
       CAST(sum(coalesce(len(pages_visited), 0)) AS BIGINT) AS total_pages_visited,
       CAST(sum(coalesce(len(actions), 0)) AS BIGINT) AS total_actions
FROM web_sessions GROUP BY 1"""

TICKET_FIRST_RESPONSE_SQL = """
SELECT ticket_id, issue_type, status,
       date_diff('microsecond', created_at,
                 list_min(list_transform(list_filter(messages, lambda m: m.sender = 'support'),
                                         lambda m: m."timestamp")))
         / CAST(60000000 AS DOUBLE) AS first_response_minutes
FROM ticket_docs"""

BUILD_MARTS_SQL = """
SELECT 'user_activity_mart' AS mart_name, count(DISTINCT user_id) AS n_rows FROM web_sessions
UNION ALL
SELECT 'support_efficiency_mart', count(*) FROM (SELECT DISTINCT issue_type, status FROM ticket_docs)"""

PURCHASE_FUNNEL_BY_DAY_SQL = """
WITH a AS (SELECT session_id, unnest(actions) AS action, generate_subscripts(actions, 1) AS i FROM web_sessions),
v AS (SELECT session_id, min(i) AS i FROM a WHERE action = 'view_product' GROUP BY session_id),
c AS (SELECT session_id, min(a.i) AS i FROM a JOIN v USING (session_id)
      WHERE action = 'add_to_cart' AND a.i > v.i GROUP BY session_id),
o AS (SELECT DISTINCT session_id FROM a JOIN c USING (session_id) WHERE action = 'checkout' AND a.i > c.i)
SELECT CAST(start_time AS DATE) AS day, count(*) AS n_sessions,
       count(*) FILTER (session_id IN (SELECT session_id FROM v)) AS n_viewed,
       count(*) FILTER (session_id IN (SELECT session_id FROM c)) AS n_carted,
       count(*) FILTER (session_id IN (SELECT session_id FROM o)) AS n_checked_out
FROM web_sessions GROUP BY day"""

TICKET_LAST_SESSION_SQL = """
SELECT ticket_id, issue_type, session_id, device,
       CAST(epoch_us(created_at) - epoch_us(start_time) AS DOUBLE) / 60000000 AS minutes_before, last_page
FROM (SELECT t.ticket_id, t.issue_type, t.created_at, s.session_id, s.device, s.start_time, s.pages_visited[-1] AS last_page,
             row_number() OVER (PARTITION BY t.ticket_id ORDER BY s.start_time DESC NULLS LAST, s.session_id DESC) AS n
      FROM ticket_docs t LEFT JOIN web_sessions s ON s.user_id = t.user_id AND s.start_time <= t.created_at)
WHERE n = 1"""

USER_OVERVIEW_MART_SQL = """
WITH s AS (SELECT user_id, count(*) AS n, max(start_time) AS t FROM web_sessions GROUP BY user_id),
k AS (SELECT user_id, count(*) AS n, max(created_at) AS t FROM ticket_docs GROUP BY user_id),
r AS (SELECT user_id, count(*) AS n, max(submitted_at) AS t, avg(rating) AS rating FROM review_docs GROUP BY user_id),
p AS (SELECT user_id, CAST(sum(coalesce(len(recommended_products), 0)) AS BIGINT) AS n FROM recommendation_docs GROUP BY user_id)
SELECT user_id, coalesce(s.n, 0) AS sessions_count, coalesce(k.n, 0) AS tickets_count, coalesce(r.n, 0) AS reviews_count,
       r.rating AS avg_rating, coalesce(p.n, 0) AS recommended_count, greatest(s.t, k.t, r.t) AS last_activity
FROM s FULL JOIN k USING (user_id) FULL JOIN r USING (user_id) FULL JOIN p USING (user_id)"""
