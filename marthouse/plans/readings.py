"""Sensor readings: profile the raw export, clean it, trim outliers, roll up by day.

The raw export has five text columns (``reading_id, room_id, noted_date,
temp, out_in``; the CSV header calls the last one ``out/in``). A reading is
valid when it is indoor (``out_in`` exactly ``In``), its time parses as
``d-M-yyyy H:m`` and its temperature is a finite decimal. Valid readings
outside the global 5th-95th percentile band are dropped, and the rest are
averaged per day.

Means, counts and bounds come from one scan: the valid readings are counted
by day and temperature, and that small table is kept in the shared folder.
Only the kept rows themselves need a second scan, which the one-row bounds
reach as a scalar subquery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.operators.cleaning import (
    bounds_value,
    count_temperatures,
    daily_means,
    mean_temperatures,
    parse_readings,
    temperature_bounds,
    trim_to_bounds,
)
from marthouse.operators.profiling import frequent_values, shape_and_time_profile, value_counts
from marthouse.operators.ranking import coldest_days as _coldest, first_rows, hottest_days as _hottest
from marthouse.functions.parsing import parse_day_first_timestamp, parse_decimal_text
from marthouse.sinks.files import write_csv
from marthouse.sinks.publish import work_table
from marthouse.sources.files import read_csv_text, read_table
from marthouse.sources.schemas import RAW_READINGS

READINGS_TABLE = "temp_readings"


# ---------------------------------------------------------------- operators

def clean(raw: DataFrame, exact: bool = True) -> DataFrame:
    """Valid indoor readings inside the 5th-95th percentile band.

    Columns: ``id, room_id, noted_date, temp, in_out`` plus ``temp_text``
    (the source text, kept for exact daily sums).
    """
    valid = parse_readings(raw)
    kept = trim_to_bounds(valid, temperature_bounds(valid, exact=exact))
    return kept.select("id", "room_id", "noted_date", "temp", "in_out", "temp_text")


def daily(raw: DataFrame) -> DataFrame:
    """Mean temperature and kept-row count per day of the cleaned readings."""
    return means_by(raw, ["noted_date"])


def means_by(raw: DataFrame, by: list[str]) -> DataFrame:
    """Mean temperature and kept-row count of the cleaned readings by ``by``; the bounds are those of all readings."""
    counted = count_temperatures(parse_readings(raw), by).checkpoint()
    return mean_temperatures(trim_to_bounds(counted, temperature_bounds(counted, count="cnt")), by)


def report(raw: DataFrame) -> DataFrame:
    """One row: the bounds, valid rows and kept rows around the trim."""
    return report_valid(parse_readings(raw))


def report_valid(valid: DataFrame) -> DataFrame:
    """The cleaning report over already parsed valid readings."""
    counted = valid.groupBy("temp").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    b = bounds_value(temperature_bounds(counted, count="cnt"))
    kept = F.col("temp").between(b.getField("p5"), b.getField("p95"))
    return counted.agg(
        F.first(b.getField("p5")).alias("p5"),
        F.first(b.getField("p95")).alias("p95"),
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("rows_valid"),
        F.coalesce(F.sum(F.when(kept, F.col("cnt"))), F.lit(0)).alias("rows_kept"))


# ---------------------------------------------------------------- jobs

@dataclass
class TransformResult:
    p5: float | None
    p95: float | None
    rows_valid: int
    rows_kept: int
    outputs: dict[str, str]


def transform_readings_job(spark: SparkSession, raw_csv: str, out_dir: str) -> TransformResult:
    """From the raw CSV export to four CSV outputs and a cleaning report.

    Writes ``iot_temp_clean`` (kept rows), ``iot_temp_daily`` (in date
    order), ``top5_hottest_days`` and ``top5_coldest_days`` below ``out_dir``,
    each a folder of CSV parts with a header. The CSV is parsed once: the
    valid rows are written as a Parquet work table in the shared folder, and
    the bounds, counts and outputs are computed from it (column-pruned
    scans instead of re-reading and re-parsing text). The work table is
    removed when the job ends. The four output folders must not exist yet:
    each run writes to its own ``out_dir``.
    """
    raw = read_csv_text(spark, raw_csv, RAW_READINGS)
    outputs = {name: f"{out_dir.rstrip('/')}/{name}" for name in
               ("iot_temp_clean", "iot_temp_daily", "top5_hottest_days", "top5_coldest_days")}
    with work_table(spark, "readings_valid") as valid_path:
        parse_readings(raw).write.parquet(valid_path)
        valid = spark.read.parquet(valid_path)
        summary = report_valid(valid).first()
        kept = valid.where(F.col("temp").between(F.lit(summary["p5"]), F.lit(summary["p95"])))
        write_csv(kept.select("id", "room_id", "noted_date", "temp", "in_out"), outputs["iot_temp_clean"])
        write_csv(daily_means(kept).select("noted_date", "avg_temp", "cnt").orderBy("noted_date"),
                  outputs["iot_temp_daily"])
    day_back = read_csv_text(spark, outputs["iot_temp_daily"]).select(
        F.col("noted_date").cast("date").alias("noted_date"),
        F.col("avg_temp").cast("double").alias("avg_temp"), F.col("cnt").cast("long").alias("cnt"))
    write_csv(_hottest(day_back), outputs["top5_hottest_days"])
    write_csv(_coldest(day_back), outputs["top5_coldest_days"])
    return TransformResult(summary["p5"], summary["p95"], summary["rows_valid"],
                           summary["rows_kept"], outputs)


@dataclass
class Profile:
    summary: DataFrame
    preview: DataFrame
    categories: DataFrame


def profile_readings_job(spark: SparkSession, raw_csv: str) -> Profile:
    """Profile of the raw CSV: shape and time range, a ten-row preview and
    category counts. Nothing is written."""
    raw = read_csv_text(spark, raw_csv, RAW_READINGS)
    return Profile(shape_and_time_profile(raw), first_rows(raw, ["reading_id"], 10),
                   value_counts(raw, "out_in"))


# ---------------------------------------------------------------- queries

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READINGS_TABLE)


def transform_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature and row count of the cleaned, trimmed readings."""
    return daily(_raw(spark, tables_dir)).select("noted_date", "avg_temp", "cnt")


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept reading rows, one per kept input row."""
    return clean(_raw(spark, tables_dir)).drop("temp_text")


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile bounds and row counts around the trim."""
    return report(_raw(spark, tables_dir))


def hottest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five days with the highest mean after cleaning."""
    return _hottest(daily(_raw(spark, tables_dir)))


def coldest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five days with the lowest mean after cleaning."""
    return _coldest(daily(_raw(spark, tables_dir)))


def room_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room and day: mean temperature and count of the cleaned readings.

    Cleaning and the percentile band are those of the daily table (bounds
    over all rooms). A room holding a large share of readings is combined
    map-side before the shuffle, so it does not load one task.
    """
    return means_by(_raw(spark, tables_dir), ["room_id", "noted_date"])


def reading_quality_by_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room: raw rows and why rows fail cleaning, to find faulty sensors.

    ``n_rows`` counts raw rows; ``n_indoor`` rows whose category is exactly
    ``In``; ``n_bad_time`` rows whose time is NULL or does not parse;
    ``n_bad_temp`` rows whose temperature is not a finite decimal; ``n_valid``
    indoor rows with both a time and a temperature. One pass, combined
    map-side, so a room with a large share of rows does not load one task.
    """
    raw = _raw(spark, tables_dir)
    ts = parse_day_first_timestamp("noted_date")
    temp = parse_decimal_text("temp")
    indoor = F.col("out_in") == F.lit("In")
    return raw.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(indoor).alias("n_indoor"),
        F.count_if(ts.isNull()).alias("n_bad_time"),
        F.count_if(temp.isNull()).alias("n_bad_temp"),
        F.count_if(indoor & ts.isNotNull() & temp.isNotNull()).alias("n_valid"))


def approx_temperature_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 5th and 95th percentiles of valid readings (rank error 0.01%)."""
    return temperature_bounds(parse_readings(_raw(spark, tables_dir)), exact=False)


def profile_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, column names and reading-time range of the raw table."""
    return shape_and_time_profile(_raw(spark, tables_dir))


def silent_periods(raw: DataFrame) -> DataFrame:
    """Per room, the runs of days on which others reported readings and it did not.

    A room is a list of the days it reported on, numbered among all days with readings; gaps between their numbers are outages.
    """
    days = raw.select("room_id", F.to_date(parse_day_first_timestamp("noted_date")).alias("day")).distinct().checkpoint()
    calendar = days.agg(F.sort_array(F.collect_set("day")).alias("days"))  # one entry per day
    known = (days.crossJoin(F.broadcast(calendar)).groupBy("room_id").agg(
        F.first("days").alias("days"), F.collect_set(F.array_position("days", F.col("day")).cast("int")).alias("own")))
    bounds = F.sort_array(F.concat(F.array(F.lit(0)), "own", F.array(F.size("days") + 1)))
    gaps = F.transform(F.sequence(F.lit(1), F.size("bounds") - 1), lambda i: F.struct(
        (F.get("bounds", i - 1) + 1).alias("first"), (F.get("bounds", i) - 1).alias("last")))
    return (known.withColumn("bounds", bounds).select("room_id", "days", F.explode(gaps).alias("gap")).where("gap.first <= gap.last")
            .select("room_id", F.get("days", F.col("gap.first") - 1).alias("first_day"), F.get("days", F.col("gap.last") - 1).alias("last_day"),
                    (F.col("gap.last") - F.col("gap.first") + 1).cast("long").alias("n_days")))


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each room's sensor was silent while others reported."""
    return silent_periods(_raw(spark, tables_dir))


def frequent_reading_values(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Values that fill at least ``share`` of a column of the raw export, to find placeholders and dominant rooms."""
    return frequent_values(_raw(spark, tables_dir), share)


def reading_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact ``out_in`` value, NULL included, largest first."""
    return value_counts(_raw(spark, tables_dir), "out_in")


def readings_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten raw rows by ``reading_id``."""
    return first_rows(_raw(spark, tables_dir), ["reading_id"], 10)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables, used by the tests as independent
# statements of what the queries return.

VALID_READINGS_SQL = r"""
valid AS (
  SELECT reading_id AS id, room_id,
         CAST(try_strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) AS noted_date,
         TRY_CAST(temp AS DOUBLE) AS temp,
         TRY_CAST(temp AS DECIMAL(38,6)) AS temp_dec,
         out_in AS in_out
  FROM temp_readings
  WHERE out_in = 'In'
    AND regexp_full_match(noted_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
    AND try_strptime(noted_date, '%d-%m-%Y %H:%M') IS NOT NULL
    AND regexp_full_match(temp, '[+-]?[0-9]+(\.[0-9]+)?')
),
ranked AS (
  SELECT temp, row_number() OVER (ORDER BY temp) - 1 AS k, count(*) OVER () AS n FROM valid
),
picks AS (
  SELECT max(n) AS n,
    max(CASE WHEN k = floor(CAST(0.05 AS DOUBLE) * (n - 1)) THEN temp END) AS a5,
    max(CASE WHEN k = least(floor(CAST(0.05 AS DOUBLE) * (n - 1)) + 1, n - 1) THEN temp END) AS b5,
    max(CASE WHEN k = floor(CAST(0.95 AS DOUBLE) * (n - 1)) THEN temp END) AS a95,
    max(CASE WHEN k = least(floor(CAST(0.95 AS DOUBLE) * (n - 1)) + 1, n - 1) THEN temp END) AS b95
  FROM ranked
),
bounds AS (
  SELECT a5 + (b5 - a5) * (CAST(0.05 AS DOUBLE) * (n - 1) - floor(CAST(0.05 AS DOUBLE) * (n - 1))) AS p5,
         a95 + (b95 - a95) * (CAST(0.95 AS DOUBLE) * (n - 1) - floor(CAST(0.95 AS DOUBLE) * (n - 1))) AS p95
  FROM picks
),
kept AS (
  SELECT v.* FROM valid v, bounds b WHERE v.temp BETWEEN b.p5 AND b.p95
),
daily AS (
  SELECT noted_date, CAST(SUM(temp_dec) AS DOUBLE) / COUNT(*) AS avg_temp, COUNT(*) AS cnt
  FROM kept GROUP BY noted_date
)
"""

TRANSFORM_READINGS_SQL = "WITH" + VALID_READINGS_SQL + "SELECT noted_date, avg_temp, cnt FROM daily"

CLEAN_READINGS_SQL = "WITH" + VALID_READINGS_SQL + "SELECT id, room_id, noted_date, temp, in_out FROM kept"

CLEANING_REPORT_SQL = "WITH" + VALID_READINGS_SQL + """
SELECT b.p5, b.p95,
       (SELECT count(*) FROM valid) AS rows_valid,
       (SELECT count(*) FROM kept) AS rows_kept
FROM bounds b"""

SENSOR_OUTAGES_SQL = r"""
WITH parsed AS (
  SELECT room_id, CASE WHEN regexp_full_match(noted_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
                       THEN CAST(try_strptime(noted_date, '%d-%m-%Y %H:%M') AS DATE) END AS day FROM temp_readings),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM parsed WHERE day IS NOT NULL)),
silent AS (
  SELECT r.room_id, d.day, d.n - row_number() OVER (PARTITION BY r.room_id ORDER BY d.n) AS run
  FROM (SELECT DISTINCT room_id FROM parsed) r, days d
  WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.room_id = r.room_id AND p.day = d.day))
SELECT room_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days FROM silent GROUP BY room_id, run"""

HOTTEST_DAYS_SQL = "WITH" + VALID_READINGS_SQL + """
SELECT noted_date, avg_temp, cnt FROM daily ORDER BY avg_temp DESC, noted_date LIMIT 5"""

COLDEST_DAYS_SQL = "WITH" + VALID_READINGS_SQL + """
SELECT noted_date, avg_temp, cnt FROM daily ORDER BY avg_temp ASC, noted_date LIMIT 5"""

ROOM_DAILY_TEMPERATURE_SQL = "WITH" + VALID_READINGS_SQL + """
SELECT room_id, noted_date, CAST(SUM(temp_dec) AS DOUBLE) / COUNT(*) AS avg_temp, COUNT(*) AS cnt
FROM kept GROUP BY room_id, noted_date"""

READING_QUALITY_BY_ROOM_SQL = r"""
WITH p AS (
  SELECT room_id, out_in,
         CASE WHEN regexp_full_match(noted_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts,
         CASE WHEN regexp_full_match(temp, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(temp AS DOUBLE) END AS t
  FROM temp_readings
)
SELECT room_id, count(*) AS n_rows,
       count(*) FILTER (WHERE out_in = 'In') AS n_indoor,
       count(*) FILTER (WHERE ts IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE t IS NULL) AS n_bad_temp,
       count(*) FILTER (WHERE out_in = 'In' AND ts IS NOT NULL AND t IS NOT NULL) AS n_valid
FROM p GROUP BY room_id"""

PROFILE_RAW_READINGS_SQL = r"""
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(noted_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts
  FROM temp_readings
)
SELECT count(*) AS n_rows, CAST(5 AS INTEGER) AS n_cols,
       ['reading_id', 'room_id', 'noted_date', 'temp', 'out_in'] AS columns,
       count(*) FILTER (WHERE ts IS NULL) AS n_unparsed_dates,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM parsed"""

READING_CATEGORY_COUNTS_SQL = """
SELECT out_in, count(*) AS n FROM temp_readings GROUP BY out_in ORDER BY n DESC"""

READINGS_PREVIEW_SQL = """
SELECT reading_id, room_id, noted_date, temp, out_in FROM temp_readings
ORDER BY reading_id LIMIT 10"""
