"""Secret scan with structural confirmation.

Credentials are found in two ways. Plain patterns report assignments such as
``password=...``, cloud access key ids and long hexadecimal tokens. Encoded
material is reported only after it has been decoded and parsed:

* ``key``: base64 or hexadecimal text that decodes to a private key, either
  DER (the nested lengths must add up and the fields must be those of an RSA,
  DSA, EC, PKCS#8 or encrypted PKCS#8 key) or the OpenSSH container;
* ``jwt``: a signed token whose header is a JSON object that names an algorithm
  and whose claims are a JSON object.

Text that merely looks encoded fails to parse and is left alone. A NULL text
is an empty one: it has no spans. Repeated rows and NULL ids are kept as they
are, one output row for each input row.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.batches import documents, slices, texts

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "jwt")
PATTERN_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

#: DER structures start with byte 0x30 ("M" and A to P in base64), OpenSSH keys with their name.
KEY_START = re.compile(r"(?:M[A-P]|b3BlbnNz)[A-Za-z0-9+/]{20,}")
#: Keys start where no other letters stand before them, or after a written-out line break.
LINE_KEY = re.compile(rf"(?:(?<![A-Za-z0-9+/])|(?<=\\n)){KEY_START.pattern}")
#: Either may be wrapped into lines, also by written-out line breaks as in JSON.
BASE64_LINES = re.compile(r"[A-Za-z0-9+/]+(?:(?:[ \t\r]*\n[ \t]*|(?:\\r)?\\n)[A-Za-z0-9+/]+)*")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{40,}")
BASE64_GAP = re.compile(r"(?:\\r|\\n|\s)+")
JWT = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: The first place in a run of token letters where one may start; if none does there, none does later in the run.
JWT_START = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]*?eyJ")
OPENSSH = b"openssh-key-v1\0"

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _element(data: bytes | memoryview, at: int, end: int) -> tuple[int, int, int]:
    """Tag, start and end of the contents of the DER element at ``at``; ValueError if it doesn't fit."""
    if at + 2 > end:
        raise ValueError("no room for an element")
    size, body = data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or body + width > end:
            raise ValueError("no definite length")
        size, body = int.from_bytes(data[body:body + width], "big"), body + width
    if body + size > end:
        raise ValueError("longer than what holds it")
    return data[at], body, body + size


def der_key_size(data: bytes | memoryview) -> int:
    """Bytes of the private key that ``data`` starts with, 0 if there is none."""
    try:
        tag, at, end = _element(data, 0, len(data))
        if tag != 0x30:
            return 0
        fields, start = [], at
        while start < end:
            kind, body, stop = _element(data, start, end)
            fields.append((kind, body, stop))
            start = stop
        tags = [f[0] for f in fields]
        algorithm = next((f for f in fields[:2] if f[0] == 0x30), None)
        named = algorithm is not None and _element(data, algorithm[1], algorithm[2])[0] == 0x06
        version = int.from_bytes(data[fields[0][1]:fields[0][2]], "big") if tags[:1] == [0x02] else None
        numbers = set(tags) == {0x02} and len(tags) in (6, 9) and version == 0
        pkcs8 = tags[:3] == [0x02, 0x30, 0x04] and named and version in (0, 1)
        encrypted = tags == [0x30, 0x04] and named
        curve = tags[:2] == [0x02, 0x04] and version == 1
        return end if numbers or pkcs8 or encrypted or curve else 0
    except ValueError:
        return 0


def openssh_key_size(data: bytes | memoryview) -> int:
    """Bytes of the OpenSSH private key that ``data`` starts with, 0 if there is none."""
    if data[:len(OPENSSH)] != OPENSSH:
        return 0

    def skip(at: int) -> int:
        if at + 4 > len(data):
            raise ValueError("no room for a length")
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        if at > len(data):
            raise ValueError("longer than the data")
        return at

    try:
        at = skip(skip(skip(len(OPENSSH))))
        keys = int.from_bytes(data[at:at + 4], "big")
        at += 4
        if not 1 <= keys <= 16:
            return 0
        for _ in range(keys + 1):
            at = skip(at)
        return at
    except ValueError:
        return 0


class _Letters:
    """The base64 letters of successive lines, to be decoded from any of them on."""

    def __init__(self, text: str, start: int):
        self.end = BASE64_LINES.match(text, start).end()
        self.places, self.counts, parts, count = [], [], [], 0  # where each line starts, and the letters before it
        for gap in (*BASE64_GAP.finditer(text, start, self.end), None):
            stop = gap.start() if gap else self.end
            self.places.append(start)
            self.counts.append(count)
            parts.append(text[start:stop])
            count += stop - start
            start = gap.end() if gap else stop
        self.packed, self.decoded = "".join(parts), {}

    def number(self, place: int) -> int:
        """The number of the letter at a place of the text."""
        line = bisect_right(self.places, place) - 1
        return self.counts[line] + place - self.places[line]

    def place(self, number: int) -> int:
        line = bisect_right(self.counts, number) - 1
        return self.places[line] + number - self.counts[line]

    def data(self, number: int) -> memoryview:
        """The bytes from a letter on. All letters are decoded once for each of the four ways to group them."""
        skipped, shift = divmod(number, 4)
        if shift not in self.decoded:
            packed = self.packed[shift:]
            if len(packed) % 4 == 1:  # no bytes end there: the last letter belongs to what follows
                packed = packed[:-1]
            self.decoded[shift] = memoryview(base64.b64decode(packed + "=" * (-len(packed) % 4)))
        return self.decoded[shift][3 * skipped:]


def _key_spans(text: str) -> Iterator[tuple[int, int]]:
    letters = None
    found = LINE_KEY.search(text) if "M" in text or "b3BlbnNz" in text else None
    while found:
        start, end = found.span()
        if letters is None or start >= letters.end:
            letters = _Letters(text, start)
        first = letters.number(start)
        data = letters.data(first)
        size = der_key_size(data) or openssh_key_size(data)
        if size:
            end = letters.place(first - (-size * 4 // 3) - 1) + 1  # after the letter that holds the key's last bits
            while text[end:end + 1] == "=":
                end += 1
            yield start, end
        # The next key may follow at once; where there was none, it can start at the next line.
        found = size and KEY_START.match(text, end) or LINE_KEY.search(text, end)
    for found in HEX_KEY.finditer(text):
        digits = found.group()
        if size := der_key_size(binascii.unhexlify(digits[:len(digits) // 2 * 2])):
            yield found.start(), found.start() + 2 * size


def _is_token(token: str) -> bool:
    header, claims, _ = token.split(".")
    try:
        parts = [json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4))) for p in (header, claims)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def _token_spans(text: str) -> Iterator[tuple[int, int]]:
    found = JWT_START.search(text) if "eyJ" in text else None
    while found:
        token = JWT.match(text, found.end() - 3)
        if token and _is_token(token.group()):
            yield token.span()
        found = JWT_START.search(text, (token or found).end())


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every secret, by start and kind."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m.group()) >= MIN_ACCESS]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("key", *span) for span in _key_spans(text)]
    spans += [("jwt", *span) for span in _token_spans(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end) of each document; other columns are not read."""

    def scan(batches):
        for batch in slices(batches):
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPAN_TYPE)], names=["id", "spans"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_col)


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with each run of overlapping secrets in the text replaced by ``mask``.

    Texts without secrets, NULLs included, are unchanged, as are all other columns.
    """

    def masked(text: str) -> str:
        out, at = [], 0
        for _, start, end in secret_spans(text):
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def scan(batches):
        for batch in slices(batches):
            column = batch.schema.get_field_index(text_col)
            clean = pa.array([t and masked(t) for t in batch.column(column).to_pylist()], batch.schema.types[column])
            yield batch.set_column(column, batch.schema.field(column), clean)

    return docs.mapInArrow(scan, docs.schema)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: numbers of spans of each plain pattern, a digest of those spans, and all spans as text."""
    found = find_secrets(documents(spark, tables_dir))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def count(kind):
        return F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERN_KINDS),
                        F.sha2(joined(of_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("key"), count("jwt"))
