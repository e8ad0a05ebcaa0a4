"""Declared schemas of the raw inputs and the relational outputs.

Documents are read with these schemas instead of inferring them, so a
field that is absent from every document still has a column, and a value of
the wrong shape stops the job when reading in FAILFAST mode.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS = T.StringType(), T.TimestampNTZType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


RAW_READINGS = _fields(("reading_id", S), ("room_id", S), ("noted_date", S), ("temp", S), ("out_in", S))

WEB_SESSIONS = _fields(
    ("session_id", S), ("user_id", S), ("start_time", TS), ("end_time", TS),
    ("pages_visited", T.ArrayType(S)), ("device", S), ("actions", T.ArrayType(S)))

SITE_EVENTS = _fields(
    ("event_id", S), ("timestamp", TS), ("event_type", S),
    ("details", _fields(("page", S), ("element", S))))

TICKET_DOCS = _fields(
    ("ticket_id", S), ("user_id", S), ("status", S), ("issue_type", S),
    ("messages", T.ArrayType(_fields(("sender", S), ("message", S), ("timestamp", TS)))),
    ("created_at", TS), ("updated_at", TS))

RECOMMENDATION_DOCS = _fields(
    ("user_id", S), ("recommended_products", T.ArrayType(S)), ("last_updated", TS))

REVIEW_DOCS = _fields(
    ("review_id", S), ("user_id", S), ("product_id", S), ("review_text", S),
    ("rating", T.IntegerType()), ("moderation_status", S), ("flags", T.ArrayType(S)),
    ("submitted_at", TS))

PET = _fields(("name", S), ("species", S), ("favFoods", T.ArrayType(S)),
              ("birthYear", T.IntegerType()), ("photo", S))
PET_ENVELOPE = _fields(("envelope_id", S), ("pets", T.ArrayType(PET)))

PAYROLL_RECORD = _fields(("emp_code", S), ("full_name", S), ("department", S), ("salary", S))

DAILY = T.StructType([
    T.StructField("noted_date", T.DateType(), True),
    T.StructField("avg_temp", T.DoubleType(), True),
    T.StructField("cnt", T.LongType(), True),
])
DAILY_MART = T.StructType(DAILY.fields + [T.StructField("updated_at", TS, True)])

CLEAN_READINGS = T.StructType([
    T.StructField("id", S, True), T.StructField("room_id", S, True),
    T.StructField("noted_date", T.DateType(), True), T.StructField("temp", T.DoubleType(), True),
    T.StructField("in_out", S, True)])

TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType(), True), T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", S, True), T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True), T.StructField("timestamp", TS, True),
    T.StructField("timestampType", T.IntegerType(), True)])

COLLECTIONS = {
    "web_sessions": WEB_SESSIONS,
    "site_events": SITE_EVENTS,
    "ticket_docs": TICKET_DOCS,
    "recommendation_docs": RECOMMENDATION_DOCS,
    "review_docs": REVIEW_DOCS,
}
