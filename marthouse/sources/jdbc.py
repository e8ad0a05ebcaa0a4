"""Relational tables over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric, date or
timestamp column, so a large table is read in parallel instead of through
one connection. Writes go in batches; ``overwrite`` with ``truncate`` keeps
the table definition (indexes, grants) and only replaces the rows.
Connection URL and credentials are arguments (take them from configuration,
never from code). The database's JDBC driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A table (or ``(subquery) alias``) read in parallel range slices."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", truncate: bool = True, batch_size: int = 10_000) -> None:
    """Write rows in batches; ``overwrite`` truncates instead of dropping the table."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("truncate", "true" if truncate else "false")
              .option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
