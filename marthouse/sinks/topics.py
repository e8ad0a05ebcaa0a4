"""Producing records to a message topic in one batch.

To Kafka the DataFrame's ``key`` and ``value`` columns are written with
``write.format("kafka")`` (connection from ``spark.marthouse.kafka.*``);
every record carries a ``batch`` header with the batch id, so the batch
can be found again among other producers' records.
To a Parquet topic folder each batch is appended as its own ``batch=<id>``
partition holding ``key, value, topic, timestamp``; the broker-assigned
partition and offset exist only on a real cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.sources.topics import kafka_options

BATCH_HEADER = "batch"


def write_topic(spark: SparkSession, records: DataFrame, topic: str, folder: str | None = None,
                batch_id: str | None = None) -> None:
    """Write ``key`` (may be NULL) and ``value`` records to ``topic``."""
    kv = records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if folder is None:
        headers = F.array(F.struct(F.lit(BATCH_HEADER).alias("key"),
                                   F.lit(batch_id or "").cast("binary").alias("value")))
        (kv.withColumn("headers", headers).write.format("kafka").options(**kafka_options(spark))
         .option("topic", topic).option("includeHeaders", "true").save())
        return
    (kv.withColumn("topic", F.lit(topic)).withColumn("timestamp", F.localtimestamp())
     .write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/batch={batch_id}"))
