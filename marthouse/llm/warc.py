"""WARC archives of web pages, written and read in chunks.

Pages are written as WARC/1.1 records, one gzip member each. Of the pages with
equal payloads the one with the smallest id is a ``response`` with the payload;
the others are ``revisit`` records that name it. Archives are read back as a
chunked record table: one row for each chunk of a payload, with the record's
key, the number of the chunk, and the size and SHA-1 digest of the payload up
to there. Payloads are compressed, digested and read piece by piece, so the
reader never holds more than a chunk of a record, however large.

Every task writes one archive under a name of its own attempt and moves it to
its final name when complete, so a lost executor leaves no partial archive. The
folder is a path or URI that ``pyarrow.fs`` can open on all executors.

A NULL payload is an empty one. A NULL id comes after all others; among rows with
equal id and payload one is the response. An empty table gives empty archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.batches import slices
from marthouse.session import new_run_id, work_path

CHUNK_BYTES = 1 << 20
VERSION = b"WARC/1.1"
#: Fields of our own: the page's key, the key it refers to, the size of the full payload.
KEY, REFERS_TO, SIZE = "X-Page-Key", "X-Refers-To-Page-Key", "X-Payload-Length"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, chunk long, page_key string, url string, record_type string, refers_to string, "
          "data binary, payload_bytes long, payload_digest string, last boolean")


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _digest(sha: hashlib._Hash) -> str:
    return base64.b32encode(sha.digest()).decode()


def _record_id(key: int | str | None, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}:{copy}')}>"


def write_record(out, key, copy: int, url: str | None, payload: bytes, refers_to: tuple | None) -> None:
    """Write one record as a gzip member; ``refers_to``: None for a response, else the response's key in a tuple."""
    view, sha = memoryview(payload), hashlib.sha1()
    for at in range(0, len(view), CHUNK_BYTES):
        sha.update(view[at:at + CHUNK_BYTES])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(view)}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": _record_id(key, copy),
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
              "WARC-Payload-Digest": f"sha1:{_digest(sha)}", SIZE: len(view), KEY: "" if key is None else key}
    if refers_to:
        first = refers_to[0]
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": _record_id(first, 0), REFERS_TO: "" if first is None else first}
        view = view[:0]
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(view)}
    head = VERSION + b"\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    out.write(pack.compress(head))
    for at in range(0, len(view), CHUNK_BYTES):
        out.write(pack.compress(view[at:at + CHUNK_BYTES]))
    out.write(pack.compress(b"\r\n\r\n") + pack.flush())


def _fields(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {k.strip(): v.strip() for k, _, v in (line.decode("utf-8").partition(":") for line in lines)}


def read_records(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Rows of the chunked record table for an uncompressed WARC stream, in order.

    Raises ValueError where a payload doesn't match its digest.
    """
    while version := stream.readline():
        if version.rstrip() != VERSION:
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _fields(stream)
        stream.readline()  # status line
        http = _fields(stream)
        revisit = head["WARC-Type"] == "revisit"
        left, done, sha, stated = int(http["Content-Length"]), 0, hashlib.sha1(), head["WARC-Payload-Digest"].partition(":")[2]
        row = {"record_id": head["WARC-Record-ID"], "page_key": head[KEY] or None, "url": head["WARC-Target-URI"],
               "record_type": head["WARC-Type"], "refers_to": head.get(REFERS_TO) or None}
        if revisit:
            yield row | {"chunk": 0, "data": b"", "payload_bytes": int(head[SIZE]), "payload_digest": stated, "last": True}
        else:
            for chunk in range(max(1, -(-left // chunk_bytes))):
                data = stream.read(min(left, chunk_bytes))
                sha.update(data)
                done, left = done + len(data), left - len(data)
                yield row | {"chunk": chunk, "data": data, "payload_bytes": done, "payload_digest": _digest(sha), "last": not left}
            if left or _digest(sha) != stated:
                raise ValueError(f"payload of {row['record_id']} is damaged")
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {row['record_id']} has no end")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_from: int = 0) -> DataFrame:
    """Write a record for each page; returns the stored list of archives (``path``, ``records``).

    Payloads of fewer than ``revisit_from`` bytes are always responses. Pages are shuffled once,
    by id and payload digest. What a page refers to is found from ids and digests alone and
    travels to its page as a row of its own, so that a payload shared by very many pages
    gathers nowhere.
    """
    body = F.coalesce(pages[payload_col].cast("string"), F.lit(""))
    keyed = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"), F.sha1(body).alias("digest"),
                         body.cast("binary").alias("payload"))
    ids = keyed.where(F.octet_length("payload") >= revisit_from).select("id", "digest")
    firsts = ids.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    notes = (ids.distinct().join(firsts, "digest")
             .select("id", F.lit(None).cast("string").alias("url"), "digest", F.lit(None).cast("binary").alias("payload"),
                     F.lit(True).alias("note"), "first"))
    rows = keyed.select("*", F.lit(False).alias("note"), F.lit(None).cast(keyed.schema["id"].dataType).alias("first"))
    placed = rows.unionByName(notes).repartition("id", "digest").sortWithinPartitions("id", "digest", F.desc("note"))

    def write(batches):
        store, base = _filesystem(folder)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():05d}.warc.gz"
        store.create_dir(f"{base}/_attempts", recursive=True)
        attempt = f"{base}/_attempts/{task.taskAttemptId()}-{name}"
        records, page, first, copies = 0, None, None, 0
        with store.open_output_stream(attempt, compression=None) as out:
            for batch in slices(batches, 16):
                for row in batch.to_pylist():
                    if (row["id"], row["digest"]) != page:
                        page, first, copies = (row["id"], row["digest"]), None, 0
                    if row["note"]:
                        first = (row["first"],)
                        continue
                    response = first is None or (first[0] == row["id"] and not copies)
                    write_record(out, row["id"], copies, row["url"], row["payload"], None if response else first)
                    copies += 1
                    records += 1
        store.move(attempt, f"{base}/{name}")
        yield pa.RecordBatch.from_pydict({"path": [name], "records": [records]})

    return placed.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of the archives listed in ``archives``."""

    def read(batches):
        store, base = _filesystem(folder)
        schema = pa.schema([("record_id", pa.string()), ("chunk", pa.int64()), ("page_key", pa.string()), ("url", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.string()), ("data", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])
        for batch in batches:
            for name in batch.column("path").to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as file:
                    rows, size = [], 0
                    for row in read_records(io.BufferedReader(gzip.GzipFile(fileobj=file)), chunk_bytes):
                        rows.append(row)
                        size += len(row["data"])
                        if size >= 4 * chunk_bytes or len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.mapInArrow(read, CHUNKS)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report size, digest and kind of each record."""
    folder = work_path(spark, "archives", new_run_id())
    archives = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).where("last").select(
        F.col("page_key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url", (F.col("chunk") + 1).alias("chunks"))
