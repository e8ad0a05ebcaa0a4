"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that the
next one works on; the last returns the packed pieces. :func:`run` stores the result of
each stage in the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm import lsh_forest, mixing, packing, secrets, site_quality
from marthouse.llm.batches import documents
from marthouse.session import new_run_id, work_path


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key``: ids may repeat, so it has a hash of the content as well."""
    content = F.xxhash64(*[c for name in ("text", "source", "lang") for c in (F.col(name).isNull(), F.col(name))])
    return docs.withColumn("row_key", F.struct("doc_id", content.alias("content")))


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    labels, rows = spark.read.parquet(f"{tables_dir}/labels.parquet"), keyed(docs)
    judged = site_quality.classify(rows, labels, F.col("source"), F.col("lang"), key_col="row_key")
    return rows.join(judged.where("not kept").select("row_key"), "row_key", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    rows = keyed(docs)
    others = (lsh_forest.near_duplicates(rows, "row_key").groupBy("row_key", "class_id").agg(F.count("*").alias("n"))
              .where("n > 1 or row_key <> class_id").checkpoint())
    kept, repeated = rows.join(others, "row_key", "left_anti"), others.where("row_key = class_id")
    if not repeated.isEmpty():  # the first of a class, more than once
        kept = kept.unionByName(rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return kept.select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked and their lengths updated."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return packing.packing_of(docs)


STAGES = [
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = work_path(spark, "pipeline", new_run_id())
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
