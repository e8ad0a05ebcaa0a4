"""Tables whose versions share the partitions that did not change.

A version is a small file ``<root>/versions/<number>`` that names, for each table, the
folder of every partition. A load writes only the partitions it touches, into folders of its own,
and then creates the file of the next version, which names them beside the
old folders of all other partitions. Readers take the newest version (or any older
one), so they see all tables as one load left them.

The file of a version can be created only once. Of several loads that started from the same version one
succeeds; the others start again from what it left, so no load undoes another.
Folders of old versions stay, as older versions name them; prune both by the storage's own rules.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from marthouse.session import new_run_id
from marthouse.sinks.publish import _fs

WHOLE = ""
PART = "_part"


class LoadConflict(RuntimeError):
    """Other loads were faster every time."""


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its full contents, unless there is one already."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(f"{target.getParent()}/.draft-{new_run_id()}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":  # a local rename may replace a file that appears just before it
            paths = [jvm.java.nio.file.Paths.get(p.toUri().getPath(), spark.sparkContext._gateway.new_array(jvm.String, 0))
                     for p in (target, draft)]
            jvm.java.nio.file.Files.createLink(*paths)
        else:
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), fs.getConf()).rename(draft, target, options)
    except Exception:
        if not fs.exists(target):
            raise
        return False
    finally:
        fs.delete(draft, False)
    return True


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all versions, oldest first."""
    fs, folder = _fs(spark, f"{root.rstrip('/')}/versions")
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/[0-9]*"))
    return sorted(int(s.getPath().getName()) for s in (found or []))


def _tables(spark: SparkSession, root: str, number: int) -> dict[str, dict]:
    """Schema and partition folders of each table of a version."""
    if not number:
        return {}
    fs, path = _fs(spark, f"{root.rstrip('/')}/versions/{number:012d}")
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def _read(spark: SparkSession, root: str, table: dict, parts: Iterable[str] | None = None) -> DataFrame:
    schema = StructType.fromJson(table["schema"])
    folders = [f"{root}/{folder}" for part, folder in table["parts"].items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, root: str, table: str, number: int | None = None) -> DataFrame:
    """A table as the newest version has it, or the version of the given number."""
    root = root.rstrip("/")
    number = number or max(version_numbers(spark, root), default=0)
    tables = _tables(spark, root, number)
    if table not in tables:
        raise FileNotFoundError(f"no table {table} in version {number} of {root}")
    return _read(spark, root, tables[table])


class Load:
    """The tables of a version while a load changes them; what it reads includes its own changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.number = max(version_numbers(spark, self.root), default=0) + 1
        self.tables = _tables(spark, self.root, self.number - 1)
        self.folder, self.numbers, self.changed = f"data/{new_run_id()}", count(1), False

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def parts(self, table: str) -> list[str]:
        return list(self.tables[table]["parts"])

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The table, or some of its partitions."""
        return _read(self.spark, self.root, self.tables[table], parts)

    def write(self, table: str, frame: DataFrame, part: Column | None = None, instead_of: Iterable[str] | None = None,
              order: Iterable[str] = ()) -> None:
        """Put ``frame`` in the place of some partitions, or of the whole table.

        ``part`` gives the partition of each row as plain text; without it the table has one partition.
        The files of partitions are sorted by ``order``, so that scans can skip parts of them.
        """
        self.changed = True
        folder = f"{self.folder}/{next(self.numbers)}-{table}"  # tables may be written side by side
        if part is None:
            frame.write.parquet(f"{self.root}/{folder}")
            parts = {WHOLE: folder}
        else:
            # Small partitions get one file each; large ones are split.
            (frame.withColumn(PART, part).hint("rebalance", PART).sortWithinPartitions(PART, *order).write.partitionBy(PART).parquet(f"{self.root}/{folder}"))
            fs, path = _fs(self.spark, f"{self.root}/{folder}")
            names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
            parts = {name.partition("=")[2]: f"{folder}/{name}" for name in names}
        if instead_of is not None:
            if wrong := set(parts) - set(instead_of):
                raise ValueError(f"{table}: rows of partitions that are not to be replaced: {sorted(wrong)}")
            kept = {p: f for p, f in self.tables[table]["parts"].items() if p not in instead_of}
            parts = kept | parts
        self.tables[table] = {"schema": frame.schema.jsonValue(), "parts": parts}

    def append(self, table: str, frame: DataFrame) -> None:
        """Add rows as a partition of their own, named after the version."""
        before = self.tables.get(table, {"parts": {}})["parts"]
        self.write(table, frame)
        self.tables[table]["parts"] = before | {str(self.number): self.tables[table]["parts"][WHOLE]}

    def publish(self) -> bool:
        """Make this the next version; False if another load did so first."""
        return create_once(self.spark, f"{self.root}/versions/{self.number:012d}", json.dumps(self.tables))

    def discard(self) -> None:
        """Remove the folders that this load wrote."""
        fs, path = _fs(self.spark, f"{self.root}/{self.folder}")
        fs.delete(path, True)


def load_tables(spark: SparkSession, root: str, change: Callable[[Load], None], attempts: int = 10) -> int:
    """Run ``change`` on the newest version and publish what it leaves; returns the new version's number.

    If another load publishes first, ``change`` runs again on that load's tables.
    If it fails, its folders are removed and the newest version stays. A ``change`` that writes nothing makes no version.
    """
    for _ in range(attempts):
        load, published = Load(spark, root), False
        try:
            change(load)
            if not load.changed:
                return load.number - 1
            published = load.publish()
        finally:
            if not published:
                load.discard()
        if published:
            return load.number
    raise LoadConflict(f"{root}: {attempts} attempts lost to other loads")
