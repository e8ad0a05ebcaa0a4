"""Packing documents into training sequences of fixed length.

Texts are tokenized and closed by an end token. Documents longer than a
sequence are cut at multiples of its length; the pieces are then dealt at
random into groups, and each group is packed on its own by first-fit
decreasing: the longest piece first, each into the first sequence that has
room. A tournament tree over the free room of the sequences finds that one in
logarithmic time. Groups are small enough for one task's memory whatever the
documents' lengths, as their number follows from the total size of the texts.

A NULL text is empty: a piece with the end token only. Rows that share an id
(or have none) are documents of their own, and an empty table gives no pieces.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.batches import documents, slices, texts

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
GROUP_PIECES = 2048
SEED = 29
#: Characters of new words after which a worker forgets the words that did not come up since it last did so.
REMEMBERED_CHARS = 2_500_000


class Encoder:
    """Token ids of texts, as packed little-endian numbers.

    A tokenizer that drops white space treats every word alike wherever it stands, so each
    distinct word is tokenized once and its ids are remembered. If it also ignores case, ASCII
    letters are folded first, and if it parts letters from punctuation, a word with a full stop
    or comma is put together from both. Each of these is tried out on the tokenizer; one that
    does not drop white space gets whole texts.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        one, two, stop, both, line, upper, ends = self._ids(["one", "two", ".", "one two", "one\n two", "ONE", "one."])
        self.by_word = both == line == one + two
        self.folds_case = upper == one
        self.parts_stops = ends == one + stop
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a run of letters
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(e.ids, self.type).tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        stems = {w: w[:-1] for w in words if w[-1:] in (".", ",") and w[:-1].isalpha()} if self.parts_stops else {}
        letters, others = [], []
        for word in {stems.get(w, w) for w in words} | ({".", ","} if stems else set()):
            if word not in self.known:
                (letters if word.isalpha() else others).append(word)
        # Words of letters are encoded as one text, which is cut where a token ends a word.
        found = np.frombuffer(self._ids([" ".join(letters)])[0], self.type)
        ends = ((np.flatnonzero(self.closes[found]) + 1) * self.type.itemsize).tolist()
        if len(ends) == len(letters):
            data = found.tobytes()
            self.known.update(zip(letters, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        else:
            others += letters
        self.known.update(zip(others, self._ids(others), strict=True))
        self.known.update((w, self.known[stem] + self.known[w[-1]]) for w, stem in stems.items())

    def encode(self, batch: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._ids(batch)
        if self.folds_case:
            batch = [t.encode().lower().decode() for t in batch]
        split = [t.replace("\n", " ").split(" ") for t in batch]
        if self.size > REMEMBERED_CHARS:
            self.known, self.before, self.size = {}, self.known, 0
        if new := {w for w in set().union(*split) if w not in self.known}:
            again = {w: self.before[w] for w in new if w in self.before}
            self.known.update(again)
            self.size += sum(map(len, new))
            self._learn(new - again.keys())
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=1)
def _encoder(model: str) -> Encoder:
    return Encoder(model)


def first_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item; items are placed longest first, each in the first bin with room.

    ``room`` is a tournament tree: leaves hold the free room of the bins, inner nodes the larger
    of their two children, so the first bin with enough room is found from the root down.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, length: int, end: int) -> DataFrame:
    """One row per piece: id, start, length, doc_tokens and ids, packed as narrow as the vocabulary allows."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def cut(batches):
        encoder = _encoder(model.value)
        width = encoder.type.itemsize
        close = np.array([end], encoder.type).tobytes()
        for batch in slices(batches, 128):
            rows, starts, ids, totals = [], [], [], []
            for row, data in enumerate(encoder.encode(texts(batch))):
                data += close
                for start in range(0, len(data), length * width):
                    rows.append(row)
                    starts.append(start // width)
                    ids.append(data[start:start + length * width])
                    totals.append(len(data) // width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(starts, pa.int64()),
                 pa.array([len(i) // width for i in ids], pa.int64()), pa.array(totals, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array([width] * len(ids), pa.int32())],
                names=["id", "start", "length", "doc_tokens", "ids", "width"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {kind}, start long, length long, doc_tokens long, ids binary, width int")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_TOKENS, end: int = END_TOKEN, seed: int = SEED) -> DataFrame:
    """Pieces of all documents with their place: ``sequence_id`` and ``offset`` in it.

    Columns: ``id_col``, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit numbers), ``sequence_id``, ``offset``.
    """
    total = docs.agg(F.count("*").alias("n"), F.sum(F.octet_length(docs[text_col].cast("string"))).alias("size")).first()
    # A token takes at least a byte of text, so there are no more pieces than this.
    groups = max(1, -(-(total.n + (total.size or 0) // length) // GROUP_PIECES))
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, length, end).withColumn(
        "group", F.pmod(F.xxhash64(F.lit(seed), "id", "start", "ids"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        bins, offsets = first_fit_decreasing(table["length"].to_pylist(), length)
        first = table["group"][0].as_py() << 32
        narrow = np.dtype(f"<u{table['width'][0].as_py()}")
        ids = [np.frombuffer(i, narrow).astype("<u4").tobytes() for i in table["ids"].to_pylist()]
        return pa.table([table["id"], table["start"], table["length"], table["doc_tokens"], pa.array(ids, pa.binary()),
                         pa.array([first + b for b in bins], pa.int64()), pa.array(offsets, pa.int64())],
                        names=["id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

    kind = pieces.schema["id"].dataType.simpleString()
    return pieces.groupBy("group").applyInArrow(
        pack, f"id {kind}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long",
    ).withColumnRenamed("id", id_col)


def packing_of(docs: DataFrame) -> DataFrame:
    """Where each piece of ``docs`` lies in the packed sequences, with a checksum of its token ids."""
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens."""
    return packing_of(documents(spark, tables_dir))
