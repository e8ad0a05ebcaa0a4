"""Distinct users over any period, from one stored summary per day.

A summary is a theta sketch of a day's user ids: at most ``2 ** SIZE`` hashes, however many users there were. Summaries can be
united and intersected, so the users of a week, a month, or of two weeks alike are
estimated from the stored days without reading the sessions again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.session import new_run_id, work_path
from marthouse.sinks.versions import Load, load_tables, read_version
from marthouse.sources.files import read_table

SUMMARIES = "daily_users"
#: 16,384 hashes: a standard error below one percent of the users of all periods that are compared.
SIZE = 14


def add_days(spark: SparkSession, sessions: DataFrame, root: str) -> DataFrame:
    """Summarize the days of ``sessions`` that have no summary yet, and leave the others; returns all summaries.

    Hand over whole days: sessions of a day that is known already are ignored.
    """
    days = sessions.select(F.to_date("start_time").alias("day"), F.concat(F.lit("u"), "user_id").alias("user"))  # '' is a user, too

    def change(load: Load) -> None:
        known = [r.day for r in load.read(SUMMARIES).select("day").collect()] if SUMMARIES in load else []  # one row per day
        new = days.where(~F.col("day").isin(known)) if known else days
        new = new.groupBy("day").agg(F.theta_sketch_agg("user", SIZE).alias("users")).checkpoint()
        if not known or not new.isEmpty():
            load.append(SUMMARIES, new)

    return read_version(spark, root, SUMMARIES, load_tables(spark, root, change))


def users_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row: about how many users were active from ``first`` to ``last``, both included."""
    period = summaries.where(F.col("day").between(first, last))
    return period.agg(F.coalesce(F.theta_sketch_estimate(F.theta_union_agg("users", SIZE)), F.lit(0)).alias("approx_users"))


def returning_users(summaries: DataFrame) -> DataFrame:
    """Per week with sessions, from Monday: about how many users it had and how many of them were back the week after."""
    weeks = summaries.groupBy(F.trunc("day", "week").alias("week_start")).agg(F.theta_union_agg("users", SIZE).alias("users"))
    after = weeks.select(F.date_sub("week_start", 7).alias("week_start"), F.col("users").alias("later"))
    both = F.theta_sketch_estimate(F.theta_intersection("users", "later"))
    return weeks.join(after, "week_start", "left").select(
        "week_start", F.theta_sketch_estimate("users").alias("approx_users"), F.coalesce(both, F.lit(0)).alias("approx_returning"))


def approx_returning_users_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each week and how many of them come back the week after, from fresh daily summaries."""
    summaries = add_days(spark, read_table(spark, tables_dir, "web_sessions"), work_path(spark, "audience", new_run_id()))
    return returning_users(summaries)
