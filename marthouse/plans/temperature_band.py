"""The exact 5th to 95th percentile band of the readings, kept up to date as days arrive.

Two tables are stored with a partition for each day: how often each temperature occurs, in the order of the
temperatures, and a histogram of them. New days are counted on their own. The histograms of all
days then show in which narrow ranges the bounds lie, and only the temperatures in these ranges are read again, so
that neither the raw readings nor most of the stored temperatures are scanned for new bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.operators.cleaning import parse_readings
from marthouse.operators.quantiles import narrowed_quantiles, value_range
from marthouse.plans.readings import VALID_READINGS_SQL
from marthouse.session import new_run_id, work_path
from marthouse.sinks.versions import Load, load_tables, read_version
from marthouse.sources.files import read_table

TEMPERATURES = "temperatures"
HISTOGRAM = "temperature_histogram"


def count_days(raw: DataFrame) -> DataFrame:
    """How often each temperature ``v`` occurs among the valid readings of each day, with the range it lies in."""
    return (parse_readings(raw).groupBy(F.col("noted_date").alias("day"), F.col("temp").alias("v")).agg(F.count("*").alias("c"))
            .withColumn("range", value_range(F.col("v"))).checkpoint())


def store_days(spark: SparkSession, counted: DataFrame, root: str) -> int:
    """Store the counts of whole days; returns the number of the version that has them.

    A day that is stored already is replaced, so a day with late readings is handed over again as a whole.
    """
    by_range = counted.groupBy("day", "range").agg(F.sum("c").alias("c")).checkpoint()
    days = [str(r.day) for r in by_range.select("day").distinct().collect()]  # one row per day

    def change(load: Load) -> None:
        for table, frame in ((TEMPERATURES, counted), (HISTOGRAM, by_range)):
            if days or table not in load:
                load.write(table, frame, F.col("day").cast("string"), days if table in load else None, order=["range"])

    return load_tables(spark, root, change)


def temperature_band(spark: SparkSession, root: str, number: int | None = None) -> DataFrame:
    """One row ``p5, p95`` over all stored days, of the newest version or the one given."""
    return narrowed_quantiles(read_version(spark, root, HISTOGRAM, number), read_version(spark, root, TEMPERATURES, number),
                              [0.05, 0.95], ["p5", "p95"])


def temperature_band_shift(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """The band before and after the newest days are loaded, to see how far they move it.

    ``through`` is the last day that counts. A part without readings has no row.
    """
    counted, root = count_days(read_table(spark, tables_dir, "temp_readings")), work_path(spark, "temperature_band", new_run_id())
    newest = F.date_sub(counted.select(F.max("day")).scalar(), days)
    bands = []
    for part in (counted.where(F.col("day") <= newest), counted.where(F.col("day") > newest)):
        number = store_days(spark, part, root)
        last = read_version(spark, root, HISTOGRAM, number).agg(F.max("day").alias("through"), F.sum("c").alias("rows_valid"))
        bands.append(last.where("through is not null").crossJoin(temperature_band(spark, root, number)))  # single rows
    return bands[0].unionByName(bands[1]).select("through", "p5", "p95", "rows_valid")


# ---------------------------------------------------------------- reference SQL

TEMPERATURE_BAND_SHIFT_SQL = "WITH" + VALID_READINGS_SQL + """,
ends AS (SELECT max(noted_date) AS through FROM valid
         UNION SELECT max(noted_date) FROM valid WHERE noted_date <= (SELECT max(noted_date) FROM valid) - INTERVAL 7 DAY)
SELECT through, quantile_cont(temp, 0.05) AS p5, quantile_cont(temp, 0.95) AS p95, count(*) AS rows_valid
FROM ends JOIN valid ON noted_date <= through GROUP BY through"""
