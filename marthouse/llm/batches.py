"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: the space and the control characters 9 to 13.
WORD_SPACE = " \t\n\x0b\x0c\r"
WORD_SPLIT = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts have none."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_SPACE))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, WORD_SPLIT))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column as Python strings, NULL as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]
