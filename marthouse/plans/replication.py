"""Bringing the replicated tables up to date from a newer export of the collections.

The replica keeps a digest of every document. An export is compared with these digests, and
only documents that are new or changed are normalized and written, as
additional files of the ten tables. Rows of changed and deleted documents are not rewritten:
a marker says which of a document's rows no longer count, and readers leave them
out. All of this becomes visible at once, as a new version of the tables (see ``marthouse.sinks.versions``).
``compact_replica`` drops the marked rows for good when they have become many.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.plans.documents import MICROSECONDS, RELATIONAL_TABLES, relational_frames
from marthouse.sinks.versions import Load, load_tables, read_version

#: Number of the load that wrote a row.
LOADED = "_loaded"
STATES = ("new", "changed", "deleted", "unchanged")


def _digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of all its documents, whatever their order; repeated ones count."""
    # As text, since the hash functions skip NULLs wherever they stand.
    text = F.to_json(F.struct("*"), {**MICROSECONDS, "ignoreNullFields": "false"})
    sums = [F.sum(F.xxhash64(F.lit(seed), text).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return documents.groupBy(F.col(documents.columns[0]).alias("doc_id")).agg(
        F.concat_ws(":", F.count(F.lit(1)).cast("string"), *sums).alias("digest"))


def _live(rows: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """Rows whose document was not changed or deleted by a later load."""
    later = (F.col(f"rows.{key}") == F.col("removed.removed_id")) & (F.col(f"rows.{LOADED}") < F.col("removed.removed_in"))
    return rows.alias("rows").join(removed.alias("removed"), later, "left_anti")


def _key(table: str, columns: list[str]) -> str:
    return "doc_id" if table.startswith("digests_") else next(c for c in columns if c != LOADED)


def _tables_of(collection: str) -> list[str]:
    return [f"digests_{collection}", *(t for t, (source, _) in RELATIONAL_TABLES.items() if source == collection)]


def _read(load: Load, collection: str, table: str) -> DataFrame:
    rows = load.read(table)
    return _live(rows, load.read(f"removed_{collection}"), _key(table, rows.columns))


def apply_export(spark: SparkSession, collections: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Make the replica equal to a full replication of ``collections`` by writing only what differs.

    A document's id is the first column of its collection. Returns a row per collection with the numbers of ids that were
    new, changed, deleted and unchanged. A required field that is missing fails the load and leaves the tables as they were;
    an export without changes writes nothing.
    """
    found: dict[str, dict[str, int]] = {}

    def compare(load: Load, name: str, documents: DataFrame) -> None:
        known = f"digests_{name}"
        before = _read(load, name, known).select("doc_id", F.col("digest").alias("old")) if known in load else (
            spark.createDataFrame([], "doc_id string, old string"))
        state: Column = (F.when(F.col("old").isNull(), "new").when(F.col("digest").isNull(), "deleted")
                         .when(F.col("old") != F.col("digest"), "changed").otherwise("unchanged"))
        states = _digests(documents).join(before, "doc_id", "full_outer").select("doc_id", "digest", state.alias("state")).checkpoint()
        found[name] = {r.state: r["count"] for r in states.groupBy("state").count().collect()}  # four rows
        if not set(found[name]) - {"unchanged"} and known in load:
            return
        gone = states.where("state in ('changed', 'deleted')").select(F.col("doc_id").alias("removed_id"), F.lit(load.number).alias("removed_in"))
        fresh = states.where("state in ('new', 'changed')").select("doc_id", "digest")
        changed = documents.join(fresh.select(F.col("doc_id").alias(documents.columns[0])), documents.columns[0], "left_semi")
        load.append(f"removed_{name}", gone)
        load.append(known, fresh.withColumn(LOADED, F.lit(load.number)))
        for table, frame in relational_frames({name: changed}).items():
            load.append(table, frame.withColumn(LOADED, F.lit(load.number)))

    def change(load: Load) -> None:
        with ThreadPoolExecutor(len(collections)) as pool:  # a few small jobs each
            for done in [pool.submit(compare, load, name, documents) for name, documents in collections.items()]:
                done.result()

    load_tables(spark, target_root, change)
    return spark.createDataFrame([(name, *(counts.get(s, 0) for s in STATES)) for name, counts in found.items()],
                                 "table_name string, " + ", ".join(f"n_{s} long" for s in STATES))


def read_replica(spark: SparkSession, target_root: str, table: str, number: int | None = None) -> DataFrame:
    """A relational table as a full replication of the last applied export would have it."""
    rows = read_version(spark, target_root, table, number)
    removed = read_version(spark, target_root, f"removed_{RELATIONAL_TABLES[table][0]}", number)
    return _live(rows, removed, _key(table, rows.columns)).drop(LOADED)


def compact_replica(spark: SparkSession, target_root: str) -> None:
    """Rewrite the replica without rows that no longer count, in as few files as they need."""
    def change(load: Load) -> None:
        for collection in {source for source, _ in RELATIONAL_TABLES.values()}:
            if f"removed_{collection}" in load:
                for table in _tables_of(collection):
                    load.write(table, _read(load, collection, table))
                load.write(f"removed_{collection}", load.read(f"removed_{collection}").where(F.lit(False)))

    load_tables(spark, target_root, change)
