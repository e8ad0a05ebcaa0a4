"""All-or-nothing replacement of a set of tables by run folders.

Plain Parquet folders cannot replace several tables in one transaction, and
overwriting a folder that the same plan reads deletes the data before the
read. Instead every load writes its tables into a new run folder
``<root>/runs/<run id>/<table>`` and, only when every table is written,
drops a ``_PUBLISHED`` marker into the run folder. Readers take the newest
published run, so a load that fails part-way leaves the previous set
readable, and a rerun never reads what it is writing. Markers rather than
renames publish the run, because renames are not atomic on object stores.
One writer per root is assumed. Old runs are kept (they are the history of
the tables); prune them with the storage's own retention rules.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession

from marthouse.session import new_run_id, work_path

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """Published run folders under ``root``, oldest first.

    One glob over the markers, so the cost is a single listing however many
    runs there are (object stores charge per call).
    """
    runs = f"{root.rstrip('/')}/runs"
    fs, _ = _fs(spark, runs)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{runs}/*/{MARKER}"))
    names = sorted(st.getPath().getParent().getName() for st in (found or []))
    return [f"{runs}/{n}" for n in names]


def latest_run(spark: SparkSession, root: str) -> str | None:
    runs = published_runs(spark, root)
    return runs[-1] if runs else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the newest published run under ``root``."""
    run = latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no published run under {root}")
    return spark.read.parquet(f"{run}/{table}")


class Run:
    """A run folder being written; tables become visible when it is published."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.path = f"{self.root}/runs/{self.run_id}"
        self.tables: list[str] = []

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))
        self.tables.append(name)

    def write_many(self, frames: dict[str, DataFrame], parallel: int = 4) -> None:
        """Write independent tables as concurrent Spark jobs.

        Each table is its own job; running them side by side keeps the
        cluster busy when single tables are small. The first failure is
        raised after the others finish, and the run is then discarded.
        """
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(self._write_one, name, df) for name, df in frames.items()]
            errors = [f.exception() for f in futures if f.exception() is not None]
        self.tables.extend(frames)
        if errors:
            raise errors[0]

    def _write_one(self, name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(self.table_path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def publish(self) -> None:
        fs, p = _fs(self.spark, f"{self.path}/{MARKER}")
        fs.create(p, False).close()

    def discard(self) -> None:
        """Remove this run's own folder after a failure; it was never published."""
        fs, p = _fs(self.spark, self.path)
        if fs.exists(p):
            fs.delete(p, True)


@contextmanager
def new_run(spark: SparkSession, root: str, run_id: str | None = None) -> Iterator[Run]:
    """Write tables into a new run folder; publish on success, discard on failure."""
    run = Run(spark, root, run_id)
    try:
        yield run
    except BaseException:
        run.discard()
        raise
    run.publish()


@contextmanager
def work_table(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder below the shared folder for a job's intermediate table.

    The job writes and reads it inside the ``with`` block (cutting the
    lineage of a long plan); the folder, made here, is removed afterwards.
    """
    path = work_path(spark, "work", f"{name}-{new_run_id()}")
    try:
        yield path
    finally:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            fs.delete(p, True)
