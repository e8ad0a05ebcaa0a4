"""Payroll snapshots: salary statistics and snapshot export.

A snapshot is one headerless CSV object (``emp_code, full_name,
department, salary`` by position) copied to an object store; object keys
sort in time order. The ``payroll_snapshots`` table holds the records of
every object with its ``object_key``. A blank record (all four fields
NULL) counts as a line but not as a record. A record's salary must be
integer text; anything else, NULL included, stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.functions.parsing import strict_long
from marthouse.functions.rounding import half_even_quotient
from marthouse.session import new_run_id, work_path
from marthouse.sinks.files import CSV_WRITE, export_snapshot
from marthouse.sources.files import CSV_READ, first_object, read_headerless_csv, read_snapshot_files, read_table

FIELDS = ["emp_code", "full_name", "department", "salary"]


def _blank() -> Column:
    return (F.col("emp_code").isNull() & F.col("full_name").isNull()
            & F.col("department").isNull() & F.col("salary").isNull())


def salary_stats(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Head count (lines, blank ones included), rounded mean, max and min salary.

    The mean is an exact integer division rounded half to even. A group with
    no records fails the job.
    """
    salary = F.when(_blank(), F.lit(None).cast("long")).otherwise(strict_long("salary", "salary"))
    by = by or []
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum(salary.cast("decimal(38,0)")).alias("_sum"),
        F.count(salary).alias("_records"),
        F.max(salary).alias("max_salary"),
        F.min(salary).alias("min_salary"))
    checked = F.when(F.col("_records") == 0, F.raise_error(F.lit("no payroll records"))).otherwise(
        half_even_quotient(F.col("_sum"), F.col("_records")))
    return agg.select(*by, "employees", checked.alias("avg_salary"), "max_salary", "min_salary")


def employee_report_job(spark: SparkSession, prefix: str, which: str = "first") -> DataFrame:
    """Salary statistics of one snapshot object under an object-store prefix.

    Reads headerless UTF-8 CSV; ``which`` is ``first`` (the smallest key, as
    the original report does), ``latest`` or ``all``. Location and
    credentials come from the Hadoop configuration of the session.
    """
    return salary_stats(read_snapshot_files(spark, prefix, FIELDS, which))


def export_latest_snapshot(spark: SparkSession, snapshots: DataFrame, prefix: str,
                           snapshot_id: str) -> DataFrame:
    """Copy the newest snapshot's records to ``prefix/snapshot=<id>`` and read them back."""
    latest = first_object(snapshots, "object_key", "last").where(~_blank()).select(*FIELDS)
    path = export_snapshot(latest, prefix, snapshot_id)
    return read_headerless_csv(spark, path, FIELDS)


def transfer_snapshots(snapshots: DataFrame, prefix: str, transfer_id: str) -> DataFrame:
    """Store every snapshot as headerless CSV below ``prefix/transfer=<id>``; salary statistics of what was stored.

    Each snapshot is a folder named for its object key. A transfer never touches the files of an earlier one.
    The folder may be any Hadoop file system URI; credentials come from the session's configuration.
    """
    path = f"{prefix.rstrip('/')}/transfer={transfer_id}"
    # Rebalancing gathers a snapshot into few files and still splits a large one.
    (snapshots.where(~_blank()).select("object_key", *FIELDS).hint("rebalance", "object_key")
     .write.partitionBy("object_key").options(**CSV_WRITE).csv(path))
    schema = ", ".join(f"{name} string" for name in [*FIELDS, "object_key"])
    stored = snapshots.sparkSession.read.options(**CSV_READ, multiLine=True, mode="FAILFAST").schema(schema).csv(path)
    return salary_stats(stored, ["object_key"])


def staff_changes(snapshots: DataFrame) -> DataFrame:
    """Employees whose records differ between a snapshot and the one before it.

    Each record is put on the new side of its own snapshot and on the old side of the next one. Records found on
    one side only make a change, so sets of records are compared without gathering them.
    """
    in_time = Window.orderBy("object_key")  # over one row for each snapshot
    keys = snapshots.select("object_key").distinct().select(
        "object_key", F.lag("object_key").over(in_time).alias("earlier"), F.lead("object_key").over(in_time).alias("later"))
    sides = F.array(F.struct(F.when(F.col("earlier").isNotNull(), F.col("object_key")).alias("at"), F.lit(True).alias("new")),
                    F.struct(F.col("later").alias("at"), F.lit(False).alias("new")))
    records = (snapshots.where(F.col("emp_code").isNotNull()).join(keys, "object_key")
               .select(*FIELDS, F.inline(sides)).where(F.col("at").isNotNull())
               .groupBy("at", *FIELDS).agg(F.bool_or("new").alias("new"), F.bool_or(~F.col("new")).alias("old")))

    def only(side: str, field: str) -> Column:
        return F.when(F.count_if(side) == 1, F.max(F.when(F.col(side), F.col(field)))).alias(f"{side}_{field}")

    return (records.groupBy(F.col("at").alias("object_key"), "emp_code").agg(
        F.when(~F.bool_or("old"), "joined").when(~F.bool_or("new"), "left").otherwise("changed").alias("change"),
        only("old", "department"), only("new", "department"), only("old", "salary"), only("new", "salary"),
        F.bool_and(F.col("old") & F.col("new")).alias("same")).where(~F.col("same")).drop("same"))


# ---------------------------------------------------------------- queries

def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payroll_snapshots")


def employee_salary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics of the first snapshot object."""
    return salary_stats(first_object(_snapshots(spark, tables_dir), "object_key", "first"))


def salary_report_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics of every snapshot object."""
    return salary_stats(_snapshots(spark, tables_dir), ["object_key"])


def export_payroll_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the newest snapshot as a new headerless CSV snapshot; the rows read back."""
    return export_latest_snapshot(spark, _snapshots(spark, tables_dir),
                                  work_path(spark, "payroll_exports"), new_run_id())


def payroll_transfer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer all snapshots to the folder that ``spark.marthouse.payroll.location`` names; their salary statistics."""
    prefix = spark.conf.get("spark.marthouse.payroll.location", None) or work_path(spark, "payroll_transfers")
    return transfer_snapshots(_snapshots(spark, tables_dir), prefix, new_run_id())


def payroll_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who joined, left or changed between successive snapshots."""
    return staff_changes(_snapshots(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_SALARY_SQL = """
SELECT {key} count(*) AS employees,
       CAST(round_even(avg(CAST(salary AS BIGINT)), 0) AS BIGINT) AS avg_salary,
       max(CAST(salary AS BIGINT)) AS max_salary, min(CAST(salary AS BIGINT)) AS min_salary
FROM payroll_snapshots {where} {group}"""

EMPLOYEE_SALARY_REPORT_SQL = _SALARY_SQL.format(
    key="", where="WHERE object_key = (SELECT min(object_key) FROM payroll_snapshots)", group="")

SALARY_REPORT_BY_SNAPSHOT_SQL = _SALARY_SQL.format(
    key="object_key,", where="", group="GROUP BY object_key")

EXPORT_PAYROLL_SNAPSHOT_SQL = """
SELECT emp_code, full_name, department, salary FROM payroll_snapshots
WHERE object_key = (SELECT max(object_key) FROM payroll_snapshots)
  AND NOT (emp_code IS NULL AND full_name IS NULL AND department IS NULL AND salary IS NULL)"""

PAYROLL_TRANSFER_REPORT_SQL = _SALARY_SQL.format(
    key="object_key,", where="WHERE coalesce(emp_code, full_name, department, salary) IS NOT NULL",
    group="GROUP BY object_key")

PAYROLL_CHANGES_SQL = """
WITH k AS (SELECT object_key, lag(object_key) OVER (ORDER BY object_key) AS earlier
           FROM (SELECT DISTINCT object_key FROM payroll_snapshots)),
s AS (SELECT object_key, emp_code, list_sort(list(DISTINCT {'n': full_name, 'd': department, 's': salary})) AS r
      FROM payroll_snapshots WHERE emp_code IS NOT NULL GROUP BY object_key, emp_code),
n AS (SELECT k.object_key, emp_code, r FROM k JOIN s ON s.object_key = k.object_key WHERE earlier IS NOT NULL),
o AS (SELECT k.object_key, emp_code, r FROM k JOIN s ON s.object_key = k.earlier)
SELECT object_key, emp_code,
       CASE WHEN o.r IS NULL THEN 'joined' WHEN n.r IS NULL THEN 'left' ELSE 'changed' END AS change,
       CASE WHEN len(o.r) = 1 THEN o.r[1].d END AS old_department, CASE WHEN len(n.r) = 1 THEN n.r[1].d END AS new_department,
       CASE WHEN len(o.r) = 1 THEN o.r[1].s END AS old_salary, CASE WHEN len(n.r) = 1 THEN n.r[1].s END AS new_salary
FROM n FULL JOIN o USING (object_key, emp_code) WHERE n.r IS DISTINCT FROM o.r"""
