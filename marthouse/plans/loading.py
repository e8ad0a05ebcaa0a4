"""Loading the daily temperature mart: full reloads and incremental upserts.

The mart (``iot_temp_daily``: ``noted_date, avg_temp, cnt, updated_at``) and
its two top-5 tables live under a root folder as versions (see
``marthouse.sinks.versions``). The mart is partitioned by month: an upsert reads and
writes only the months of its rows, computes both top-5 tables from the merged
mart, and publishes the three tables together. Loads may compete: each one is
applied to what the one before it left.

The load time ``now`` is one value per load. When it is not given, it is
the logical time of the load: midnight after the newest staged date. That
keeps reruns of the same batch idempotent.

The incremental window is anchored on the newest *staged* date (not today,
not the mart): rows with ``noted_date >= newest - days_back`` are applied,
so ``days_back = 7`` covers eight dates and older staged rows are ignored
even when the mart lacks them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.operators.merge import check_unique, last_n_days, ntz_literal, stamp, upsert
from marthouse.operators.ranking import coldest_days, hottest_days
from marthouse.plans import readings
from marthouse.sinks.publish import new_run
from marthouse.sinks.versions import Load, load_tables, read_version
from marthouse.session import new_run_id, work_path
from marthouse.sources.files import read_csv_strict, read_table
from marthouse.sources.schemas import CLEAN_READINGS, DAILY, DAILY_MART

MART = "iot_temp_daily"
HOTTEST = "top5_hottest_days"
COLDEST = "top5_coldest_days"
STAGING = "iot_temp_daily_src"
CLEAN = "iot_temp_clean"
HISTORY = "iot_temp_daily_history"
KEYS = ["noted_date"]


def logical_load_time(batch: DataFrame, col: str = "noted_date") -> Column:
    """Midnight after the newest date of the batch, as ``timestamp_ntz``."""
    return F.date_add(batch.agg(F.max(col)).scalar(), 1).cast("timestamp_ntz")


def _now(batch: DataFrame, now: datetime | None) -> datetime | Column:
    return now if now is not None else logical_load_time(batch)


def month_of_day() -> Column:
    """Partition of a daily row."""
    return F.substring(F.col("noted_date").cast("string"), 1, 7)


def _refresh_top_days(load: Load) -> None:
    """Recompute both top-5 tables from the whole mart as the load leaves it."""
    mart = load.read(MART)
    load.write(HOTTEST, hottest_days(mart, nulls_first=True))
    load.write(COLDEST, coldest_days(mart))


def _publish_mart(spark: SparkSession, target_root: str, mart: DataFrame) -> DataFrame:
    """Replace the whole mart and its top-5 tables; returns the published mart."""
    def change(load: Load) -> None:
        load.write(MART, mart.select(*DAILY_MART.fieldNames()), month_of_day())
        _refresh_top_days(load)

    return read_version(spark, target_root, MART, load_tables(spark, target_root, change))


def upsert_mart(spark: SparkSession, rows: DataFrame, target_root: str, now: datetime | Column,
                initial_mart: DataFrame | None = None) -> DataFrame:
    """Upsert daily rows into the mart, rewriting only their months; returns the published mart.

    The current mart is the newest version under ``target_root`` or, before the first load, ``initial_mart``.
    """
    months = [r.month for r in rows.select(month_of_day().alias("month")).distinct().collect()]  # one row per month

    def change(load: Load) -> None:
        if MART not in load:
            first = spark.createDataFrame([], DAILY_MART) if initial_mart is None else initial_mart
            load.write(MART, first.select(*DAILY_MART.fieldNames()), month_of_day())
        if months:
            load.write(MART, upsert(load.read(MART, months), rows, KEYS, now), month_of_day(), instead_of=months)
        _refresh_top_days(load)

    return read_version(spark, target_root, MART, load_tables(spark, target_root, change))


def full_load(spark: SparkSession, batch: DataFrame, target_root: str,
              now: datetime | None = None) -> DataFrame:
    """Replace the mart with the batch, stamped with the load time.

    A repeated or NULL date fails the load and leaves the previous run as
    the readable one. Returns the published mart.
    """
    mart = stamp(check_unique(batch.select(*DAILY.fieldNames()), KEYS, "staged batch"),
                 _now(batch, now))
    return _publish_mart(spark, target_root, mart)


def incremental_load(spark: SparkSession, batch: DataFrame, target_root: str,
                     initial_mart: DataFrame | None = None, days_back: int = 7,
                     now: datetime | None = None,
                     staging_root: str | None = None) -> DataFrame:
    """Upsert the last ``days_back`` days of the batch into the mart.

    The batch is first staged (a published run under ``staging_root`` that
    replaces earlier staging contents) and the window is taken from the
    staged copy. Returns the published merged mart.
    """
    if staging_root is not None:
        with new_run(spark, staging_root) as run:
            run.write(STAGING, batch.select(*DAILY.fieldNames()))
        batch = run.read(STAGING)
    return upsert_mart(spark, last_n_days(batch, "noted_date", days_back), target_root, _now(batch, now), initial_mart)


def load_history(spark: SparkSession, batch: DataFrame, target_root: str, initial_mart: DataFrame | None = None,
                 days_back: int = 7, now: datetime | None = None) -> DataFrame:
    """Apply the last ``days_back`` days of the batch to the history of the mart; returns all its versions of rows.

    Each version of a daily row was in the mart from ``valid_from`` (NULL: since ever) until ``valid_to`` (NULL: it still is). An
    applied row ends the version of its date and adds its own, even if no value changed. Only the
    months of the applied rows are rewritten. Before the first load the history is ``initial_mart``.
    """
    rows, time = last_n_days(batch.select(*DAILY.fieldNames()), "noted_date", days_back), _now(batch, now)
    months = [r.month for r in rows.select(month_of_day().alias("month")).distinct().collect()]  # one row per month
    no_time = F.lit(None).cast("timestamp_ntz")

    def change(load: Load) -> None:
        if HISTORY not in load:
            first = spark.createDataFrame([], DAILY_MART) if initial_mart is None else initial_mart
            load.write(HISTORY, first.select(*DAILY.fieldNames(), F.col("updated_at").alias("valid_from"),
                                             no_time.alias("valid_to")), month_of_day())
        if months:
            new = stamp(check_unique(rows, KEYS, "staged batch"), time, "valid_from").withColumn("valid_to", no_time)
            old = load.read(HISTORY, months).join(new.select(*KEYS, F.col("valid_from").alias("ended")), KEYS, "left")
            ended = old.withColumn("valid_to", F.coalesce("valid_to", "ended")).drop("ended")
            load.write(HISTORY, ended.unionByName(new), month_of_day(), instead_of=months)

    return read_version(spark, target_root, HISTORY, load_tables(spark, target_root, change))


def mart_as_of(history: DataFrame, time: datetime) -> DataFrame:
    """The mart as it stood at a time, loads of that very moment included."""
    at = ntz_literal(time)
    return (history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select(*DAILY.fieldNames(), F.col("valid_from").alias("updated_at")))


def read_staged_csv(spark: SparkSession, path: str) -> DataFrame:
    """The staged daily batch from CSV with its declared types; bad values fail."""
    return read_csv_strict(spark, path, DAILY)


def load_incremental_job(spark: SparkSession, staged_csv: str, target_root: str,
                         staging_root: str, days_back: int = 7, now: datetime | None = None,
                         initial_mart: DataFrame | None = None) -> DataFrame:
    """Incremental load from the staged CSV export: typed read, staging, upsert
    of the last ``days_back`` days, top-5 refresh, one publication."""
    return incremental_load(spark, read_staged_csv(spark, staged_csv), target_root, initial_mart,
                            days_back, now, staging_root)


def reload_outputs(spark: SparkSession, csv_dir: str, target_root: str,
                   now: datetime | None = None) -> dict[str, DataFrame]:
    """Full reload of the four outputs of the readings transform from their CSVs.

    The clean rows, the daily table (stamped with the load time) and both
    top-5 lists (copied as they are) are read with their declared types,
    failing on a bad value, and replace the previous four tables together.
    """
    base = csv_dir.rstrip("/")
    clean = read_csv_strict(spark, f"{base}/{CLEAN}", CLEAN_READINGS)
    daily = read_csv_strict(spark, f"{base}/{MART}", DAILY)
    mart = stamp(check_unique(daily, KEYS, "daily table"), _now(daily, now))

    def change(load: Load) -> None:
        load.write(CLEAN, clean)
        load.write(MART, mart.select(*DAILY_MART.fieldNames()), month_of_day())
        for name in (HOTTEST, COLDEST):
            load.write(name, read_csv_strict(spark, f"{base}/{name}", DAILY))

    number = load_tables(spark, target_root, change)
    return {name: read_version(spark, target_root, name, number) for name in (CLEAN, MART, HOTTEST, COLDEST)}


# ---------------------------------------------------------------- queries

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temp_daily_staged")


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temp_daily_mart")


def recent_staged_days(spark: SparkSession, tables_dir: str, days_back: int = 7) -> DataFrame:
    """Staged rows inside the look-back window anchored on the newest staged date."""
    return last_n_days(_staged(spark, tables_dir), "noted_date", days_back).select(*DAILY.fieldNames())


def merged_mart(spark: SparkSession, tables_dir: str, days_back: int = 7,
                now: datetime | None = None) -> DataFrame:
    """The mart after the incremental load, computed without writing."""
    batch = _staged(spark, tables_dir)
    return upsert(_mart(spark, tables_dir), last_n_days(batch, "noted_date", days_back),
                  KEYS, _now(batch, now))


def load_readings_full(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Full reload of the daily mart from the staged batch; the published mart."""
    return full_load(spark, _staged(spark, tables_dir), work_path(spark, "daily_full"), now)


def load_readings_incremental(spark: SparkSession, tables_dir: str, days_back: int = 7,
                              now: datetime | None = None) -> DataFrame:
    """Stage the batch, upsert its last days into a fresh copy of the mart, publish."""
    root = work_path(spark, "daily_incremental", _fresh())
    return incremental_load(spark, _staged(spark, tables_dir), root, _mart(spark, tables_dir),
                            days_back, now, staging_root=f"{root}/staging")


def upsert_all_staged_days(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Every staged row upserted into the mart, published as a new version."""
    batch = _staged(spark, tables_dir)
    return upsert_mart(spark, batch, work_path(spark, "daily_upsert_all", _fresh()), _now(batch, now), _mart(spark, tables_dir))


def daily_mart_history(spark: SparkSession, tables_dir: str, days_back: int = 7,
                       now: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Every version of the mart's rows before and after the last staged days are loaded."""
    history = load_history(spark, _staged(spark, tables_dir), work_path(spark, "daily_history", _fresh()),
                           _mart(spark, tables_dir), days_back, now)
    return history.withColumn("is_current", F.col("valid_to").isNull())


def mart_hottest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five days of the merged mart, a NULL mean ranking highest."""
    return hottest_days(merged_mart(spark, tables_dir), nulls_first=True)


def mart_coldest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom five days of the merged mart, NULL means last."""
    return coldest_days(merged_mart(spark, tables_dir))


def readings_to_mart_incremental(spark: SparkSession, tables_dir: str, days_back: int = 7,
                                 now: datetime | None = None) -> DataFrame:
    """Raw readings -> daily means -> upsert of the last days into the mart."""
    batch = readings.transform_readings(spark, tables_dir)
    root = work_path(spark, "readings_incremental", _fresh())
    return incremental_load(spark, batch, root, _mart(spark, tables_dir), days_back, now,
                            staging_root=f"{root}/staging")


def readings_to_mart_full(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Raw readings -> daily means -> full reload of the mart."""
    batch = readings.transform_readings(spark, tables_dir)
    return full_load(spark, batch, work_path(spark, "readings_full"), now)


def _fresh() -> str:
    """A new mart root per query run, so the given mart is the one loaded into."""
    return new_run_id()


# ---------------------------------------------------------------- reference SQL

_WINDOW_SQL = """
WITH m AS (SELECT max(noted_date) AS newest FROM temp_daily_staged),
win AS (SELECT s.* FROM temp_daily_staged s, m WHERE s.noted_date >= m.newest - INTERVAL 7 DAY),
t AS (SELECT CAST(newest + INTERVAL 1 DAY AS TIMESTAMP) AS now FROM m),
merged AS (
  SELECT noted_date, avg_temp, cnt, updated_at FROM temp_daily_mart
  WHERE noted_date NOT IN (SELECT noted_date FROM win)
  UNION ALL
  SELECT w.noted_date, w.avg_temp, w.cnt, t.now FROM win w, t
)"""

RECENT_STAGED_DAYS_SQL = _WINDOW_SQL + " SELECT noted_date, avg_temp, cnt FROM win"

LOAD_READINGS_INCREMENTAL_SQL = _WINDOW_SQL + " SELECT * FROM merged"

DAILY_MART_HISTORY_SQL = """
WITH win AS (SELECT * FROM temp_daily_staged
             WHERE noted_date >= (SELECT max(noted_date) FROM temp_daily_staged) - INTERVAL 7 DAY),
versions AS (
  SELECT noted_date, avg_temp, cnt, updated_at AS valid_from,
         CASE WHEN noted_date IN (SELECT noted_date FROM win) THEN TIMESTAMP '2025-01-01' END AS valid_to
  FROM temp_daily_mart
  UNION ALL
  SELECT noted_date, avg_temp, cnt, TIMESTAMP '2025-01-01', NULL FROM win)
SELECT *, valid_to IS NULL AS is_current FROM versions"""

MART_HOTTEST_DAYS_SQL = _WINDOW_SQL + """
SELECT noted_date, avg_temp, cnt FROM merged ORDER BY avg_temp DESC NULLS FIRST, noted_date LIMIT 5"""

MART_COLDEST_DAYS_SQL = _WINDOW_SQL + """
SELECT noted_date, avg_temp, cnt FROM merged ORDER BY avg_temp ASC NULLS LAST, noted_date LIMIT 5"""

LOAD_READINGS_FULL_SQL = """
SELECT noted_date, avg_temp, cnt,
       CAST((SELECT max(noted_date) FROM temp_daily_staged) + INTERVAL 1 DAY AS TIMESTAMP) AS updated_at
FROM temp_daily_staged"""

UPSERT_ALL_STAGED_DAYS_SQL = """
WITH t AS (SELECT CAST(max(noted_date) + INTERVAL 1 DAY AS TIMESTAMP) AS now FROM temp_daily_staged)
SELECT noted_date, avg_temp, cnt, updated_at FROM temp_daily_mart
WHERE noted_date NOT IN (SELECT noted_date FROM temp_daily_staged)
UNION ALL
SELECT s.noted_date, s.avg_temp, s.cnt, t.now FROM temp_daily_staged s, t"""

_READINGS_BATCH_SQL = readings.VALID_READINGS_SQL + """,
m AS (SELECT max(noted_date) AS newest FROM daily),
t AS (SELECT CAST(newest + INTERVAL 1 DAY AS TIMESTAMP) AS now FROM m)"""

READINGS_TO_MART_FULL_SQL = "WITH" + _READINGS_BATCH_SQL + """
SELECT d.noted_date, d.avg_temp, d.cnt, t.now AS updated_at FROM daily d, t"""

READINGS_TO_MART_INCREMENTAL_SQL = "WITH" + _READINGS_BATCH_SQL + """,
win AS (SELECT d.* FROM daily d, m WHERE d.noted_date >= m.newest - INTERVAL 7 DAY)
SELECT noted_date, avg_temp, cnt, updated_at FROM temp_daily_mart
WHERE noted_date NOT IN (SELECT noted_date FROM win)
UNION ALL
SELECT w.noted_date, w.avg_temp, w.cnt, t.now FROM win w, t"""
