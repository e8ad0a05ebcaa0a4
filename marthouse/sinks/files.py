"""File writers: CSV reports, JSON document collections, CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marthouse.sources.files import CSV_DIALECT

CSV_WRITE = {
    **{k: v for k, v in CSV_DIALECT.items() if k != "multiLine"},
    "emptyValue": '""',
    "nullValue": "",
    "quoteAll": "false",
}


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists",
              empty_as_blank: bool = False) -> None:
    """CSV in the column order of ``df``; commas, quotes, line breaks and outer
    spaces are quoted so they survive a round trip; NULL is an empty field
    and the empty string is ``""``. With ``empty_as_blank`` the empty string
    is an empty field too (as spreadsheet exports write it), so it reads
    back as NULL.

    By default an existing folder is an error: outputs go to a new folder
    per run, and nothing already there is replaced.
    """
    (df.write.mode(mode).options(**CSV_WRITE)
     .option("emptyValue", "" if empty_as_blank else '""')
     .option("header", "true" if header else "false").csv(path))


def write_json_collection(df: DataFrame, path: str) -> None:
    """Write a new collection folder with one JSON document per row.

    Arrays and structs are kept nested; times are written with microseconds.
    A NULL field is left out of its document. The folder must not exist.
    """
    (df.write.mode("errorifexists")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("ignoreNullFields", "true")
     .json(path))


def export_snapshot(df: DataFrame, prefix: str, snapshot_id: str) -> str:
    """Add a headerless CSV snapshot under ``prefix/snapshot=<id>``.

    Fails if that snapshot already exists, so older snapshots are never
    replaced; a new id adds a snapshot next to them.
    """
    path = f"{prefix.rstrip('/')}/snapshot={snapshot_id}"
    write_csv(df, path, header=False, mode="errorifexists")
    return path
