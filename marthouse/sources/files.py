"""File readers: Parquet tables, raw and typed CSV, JSON documents, snapshots.

CSV options are fixed to one dialect so that what the writers produce reads
back unchanged: ``"`` quotes and escapes, outer spaces are data, an empty
unquoted field is NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Reading: an unquoted empty field is NULL and a quoted one ("") is the empty
# string. The parser reports an unquoted empty field as the null marker and
# Spark turns fields equal to the marker into NULL, so the marker must differ
# from "" (else both forms would read as NULL); NUL does not occur in text.
CSV_READ = {**CSV_DIALECT, "nullValue": "\u0000"}


def table_path(tables_dir, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables (a path or URI)."""
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored Parquet table; projections and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  rename: dict[str, str] | None = None, infer: bool = False,
                  multi_line: bool = False) -> DataFrame:
    """Read a CSV with a header, every field as text; bad values stay for the parsers.

    With a schema of string fields the header is checked against nothing
    and columns bind by position, so ``out/in`` can arrive as ``out_in``.
    ``infer`` guesses column types instead (an extra pass over the file).
    ``multi_line`` allows line breaks inside quoted fields; such a file cannot
    be split, so leave it off for large exports without free text.
    """
    reader = spark.read.options(**CSV_READ, multiLine=multi_line).option("header", "true")
    if infer and schema is None:
        reader = reader.option("inferSchema", "true")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    df = reader.csv(path)
    if rename:
        df = df.withColumnsRenamed(rename)
    return df


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed bulk read: skip the header, bind by position, fail on a bad value."""
    return (spark.read.options(**CSV_READ).schema(schema)
            .option("header", "true").option("enforceSchema", "true")
            .option("mode", "FAILFAST").csv(path))


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType,
                        multi_line: bool = False) -> DataFrame:
    """JSON documents under a declared schema; malformed input fails the job.

    ``multi_line`` reads whole files as one document each (landed envelopes);
    otherwise each line is a document (collection exports), which splits.
    """
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("multiLine", "true" if multi_line else "false")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType,
                      array_field: str) -> DataFrame:
    """One row per element of ``array_field`` of multi-line JSON envelopes.

    Envelopes without the array (or with an empty one) give no rows;
    malformed JSON fails the job. A multi-line file cannot be split, so the
    read scales with the number of files.
    """
    envelopes = read_json_documents(spark, path, schema, multi_line=True)
    return envelopes.select(F.inline(array_field))


def read_collection(spark: SparkSession, location: str, schema: T.StructType,
                    fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """A full scan of a document collection under its declared schema.

    ``json`` reads a JSON Lines export (malformed documents fail the job);
    any other format name (for example a document-store connector) is read
    with the given options and the same schema.
    """
    if fmt == "json":
        return read_json_documents(spark, location, schema)
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(location)


def read_headerless_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless UTF-8 CSV, positions named in order, every field as text.

    Quoted fields may hold line breaks, as names in staff exports do.
    """
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (spark.read.options(**CSV_READ, multiLine=True).schema(schema).option("header", "false")
            .option("mode", "FAILFAST").csv(path))


def first_object(df: DataFrame, key: str = "object_key", which: str = "first") -> DataFrame:
    """Rows of the snapshot object whose key sorts first (or last) in byte order.

    The key is found by a scalar subquery, so the filter reaches the scan of
    the rows and only the chosen object is read.
    """
    agg = F.min(key) if which == "first" else F.max(key)
    chosen = df.agg(agg).scalar()
    return df.where(F.col(key) == chosen)


def snapshot_objects(spark: SparkSession, prefix: str) -> list[str]:
    """Paths of the snapshots right under ``prefix``, in the order of their names.

    A snapshot is a file or a folder of part files. Only the prefix is listed.
    """
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(prefix)
    found = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(top)
    paths = {entry.getPath().getName(): entry.getPath().toString() for entry in found}
    return [paths[name] for name in sorted(paths) if not name.startswith(("_", "."))]


def read_snapshot_files(spark: SparkSession, prefix: str, names: list[str],
                        which: str = "first") -> DataFrame:
    """Read whole snapshots under a prefix as headerless CSV.

    ``first`` reads the snapshot whose name sorts first, ``latest`` the last,
    ``all`` every one; others are not opened. The snapshot's path is kept as
    ``object_key``. The prefix may be any Hadoop file system URI
    (``s3a://`` needs only its jar and credentials in the Spark conf).
    """
    found = snapshot_objects(spark, prefix)
    if not found:
        raise FileNotFoundError(f"no snapshot under {prefix}")
    chosen = {"first": found[:1], "latest": found[-1:], "all": found}[which]
    parts = [read_headerless_csv(spark, path, names).withColumn("object_key", F.lit(path)) for path in chosen]
    return reduce(DataFrame.unionByName, parts)
