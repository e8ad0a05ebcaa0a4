"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE and a piece model each tokenize the whole text. Where a token of both
ends before a token that is marked with a space, the text is cut into windows, mostly
single words. The same windows come again and again, so each one is aligned once and
remembered by its token ids. Inside a window every byte range between two neighbouring
token ends is a link of one token of each side, and ends that both sides share bound
the groups.

How many documents link a pair of tokens is counted over the whole corpus. Documents
are dealt into blocks of bounded text; a block hands on each of its pairs once, with
its number of documents, and gets the corpus-wide numbers back the same way, so the
shuffles carry pairs of blocks rather than of words.

A text that is NULL or empty, or that one of the tokenizers does not give back
byte by byte, has no tokens. Rows that share an id (or have none) are documents of
their own, and an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.llm.batches import documents, slices, texts
from marthouse.llm.shingles import mixed

#: How the byte-level vocabulary parts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4 << 20
#: Links of remembered windows after which a worker starts anew.
REMEMBERED_LINKS = 1_000_000
ID = np.dtype("<u4")


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + count`` of all parts, one part after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


class Side:
    """What the tokens of one tokenizer stand for."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.spaced = np.array([t[:1] == b" " for t in tokens])
        self.random = mixed(np.arange(1, len(tokens) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def hashes(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the ids of each part."""
        starts = np.append(0, ends[:-1])
        place = np.arange(len(ids)) - np.repeat(starts, ends - starts)
        return np.add.reduceat(mixed(self.random[ids] + place.astype(np.uint64)), starts)

    def gives_back(self, ids: np.ndarray, data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == data


class Aligner:
    """Two tokenizers and the windows that were aligned so far."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.a = Side(sorted(known, key=known.get))
        self.b = Side([bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode()
                       for i, n in enumerate(names)])
        #: Each id as text, inside a group and at the end of its side.
        self.names = [b"%d" % i + mark for side, last in ((self.a, b"|"), (self.b, b";")) for i in range(len(side.tokens))
                      for mark in (b",", last)]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[bytes] = []
        self.n_groups, self.starts, self.counts, self.links = (np.zeros(0, np.int64) for _ in range(4))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers, or none if they don't stand for the text."""
        data = (" " + text).encode()
        a = self.bpe.encode_to_numpy(" " + text, disallowed_special=()).astype(ID)
        b = np.array(self.pieces.encode(text, num_threads=1), ID)
        # Byte-level tokens are parts of the text, in order, so theirs need only be as long.
        whole = text and self.a.sizes[a].sum() == len(data) and self.b.gives_back(b, data)
        return (a, b) if whole else (a[:0], b[:0])

    def _ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Byte ends of the tokens of both sides, and which of them the other side shares."""
        end_a, end_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        at = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
        at[0, end_a], at[1, end_b] = True, True
        return end_a, end_b, at[1, end_a], at[0, end_b]

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the windows of some texts' tokens, and the byte end of each window."""
        end_a, _, shared_a, shared_b = self._ends(a, b)
        cut_a = np.flatnonzero(shared_a & np.append(self.a.spaced[a[1:]], [True] * bool(len(a)))) + 1
        cut_b = np.flatnonzero(shared_b & np.append(self.b.spaced[b[1:]], [True] * bool(len(b)))) + 1
        if not len(cut_a):
            return cut_a, cut_a
        # Equal windows are brought together by hashes, so that each is looked up once.
        _, first, same = np.unique(self.a.hashes(a, cut_a) + mixed(self.b.hashes(b, cut_b)), return_index=True, return_inverse=True)
        data_a, data_b = a.tobytes(), b.tobytes()
        bounds = [side[first] * ID.itemsize for cut in (cut_a, cut_b) for side in (np.append(0, cut), cut)]
        keys = [(data_a[i:j], data_b[k:m]) for i, j, k, m in zip(*(x.tolist() for x in bounds), strict=True)]
        self._align([k for k in keys if k not in self.numbers])
        return np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))[same], end_a[cut_a - 1]

    def _align(self, new: list[tuple[bytes, bytes]]) -> None:
        """Align windows all at once and remember them."""
        if not new:
            return
        a, b = (np.frombuffer(b"".join(k[side] for k in new), ID) for side in (0, 1))
        last = np.cumsum([len(k[0]) // ID.itemsize for k in new]) - 1
        end_a, end_b, shared_a, shared_b = self._ends(a, b)
        ends = np.union1d(end_a, end_b)
        links = (a[np.searchsorted(end_a, ends)].astype(np.int64) << 32) | b[np.searchsorted(end_b, ends)]
        until = np.searchsorted(ends, end_a[last], side="right")
        counts = np.diff(until, prepend=0)
        in_a, in_b = np.cumsum(shared_a) - shared_a, np.cumsum(shared_b) - shared_b  # group of each token
        order = np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")
        names = np.concatenate([2 * a + shared_a, 2 * (b + len(self.a.tokens)) + shared_b])[order]
        words = list(map(self.names.__getitem__, names.tolist()))
        until_word = (last + 1 + np.searchsorted(end_b, end_a[last], side="right")).tolist()
        group_ends = np.cumsum(shared_a)[last]
        self.numbers.update(zip(new, range(len(self.groups), len(self.groups) + len(new)), strict=True))
        self.groups += [b"".join(words[i:j])[:-1] for i, j in zip([0, *until_word], until_word, strict=False)]
        self.n_groups = np.concatenate([self.n_groups, np.diff(group_ends, prepend=0)])
        self.starts = np.concatenate([self.starts, until - counts + len(self.links)])
        self.counts = np.concatenate([self.counts, counts])
        self.links = np.concatenate([self.links, links])


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


class Block:
    """Documents whose pairs are counted together."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.size = aligner, 0
        self.ids: list[pa.Array] = []
        self.rows: list[tuple[int, int, int, int, bytes]] = []
        self.windows: list[np.ndarray] = []

    def add(self, ids: pa.Array, batch: list[str]) -> None:
        found = [self.aligner.tokens(t) for t in batch]
        a, b = (np.concatenate([f[side] for f in found]) for side in (0, 1))
        windows, ends = self.aligner.windows(a, b)
        until = np.searchsorted(ends, np.cumsum([int(self.aligner.a.sizes[f[0]].sum()) for f in found]), side="right").tolist()
        for (one, two), i, j in zip(found, [0, *until], until, strict=False):
            own = windows[i:j]
            self.rows.append((len(one), len(two), int(self.aligner.n_groups[own].sum()), int(self.aligner.counts[own].sum()),
                              b";".join(map(self.aligner.groups.__getitem__, own.tolist()))))
            self.windows.append(own.astype(np.int32))
        self.ids.append(ids)
        self.size += sum(map(len, batch))

    def closed(self, number: int) -> pa.RecordBatch:
        """A row for each document, and one with the pairs of the block and the windows that hold them."""
        windows, starts = np.concatenate(self.windows), self.aligner.starts
        used = np.zeros(len(starts), bool)
        used[windows] = True
        place = np.cumsum(used) - 1
        counts = self.aligner.counts[used]
        pairs, links = np.unique(self.aligner.links[ragged(starts[used], counts)], return_inverse=True)
        begin, in_docs, own = np.cumsum(counts) - counts, np.zeros(len(pairs), np.int64), []
        width = np.dtype("<u2" if len(counts) <= 1 << 16 else "<u4")
        for w in self.windows:
            w = place[w]
            in_docs[np.unique(links[ragged(begin[w], counts[w])])] += 1
            own.append(w.astype(width).tobytes())
        n = len(own)
        ids = pa.concat_arrays([*self.ids, pa.nulls(1, self.ids[0].type)])
        columns = [pa.array([*(r[k] for r in self.rows), None], pa.int64()) for k in range(4)]
        one = lambda value, kind: pa.array([None] * n + [value], kind)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([number] * (n + 1), pa.int64()), *columns,
             pa.array([*(r[4].decode() for r in self.rows), None], pa.string()), pa.array([*own, None], pa.binary()),
             pa.array([width.itemsize] * (n + 1), pa.int32()), one(counts.astype(ID).tobytes(), pa.binary()),
             one(links.astype(ID).tobytes(), pa.binary()), one(pairs, pa.list_(pa.int64())), one(in_docs, pa.list_(pa.int64()))],
            names=["id", "block", "n_a", "n_b", "n_groups", "n_links", "groups", "windows", "width", "counts", "links",
                   "pairs", "in_docs"])


def _weighed(docs: pa.Table, numbers: pa.Table) -> pa.Table:
    """The documents of a block with the corpus-wide numbers of their links."""
    whole = pc.is_valid(docs["counts"])
    block, docs = docs.filter(whole), docs.filter(pc.invert(whole))
    counts, links = (np.frombuffer(block[c][0].as_py(), ID).astype(np.int64) for c in ("counts", "links"))
    of_pair = np.zeros((2, len(block["pairs"][0])), np.int64)
    of_pair[:, numbers["place"].to_numpy()] = [numbers["n_docs"].to_numpy(), numbers["best"].to_numpy()]
    total = np.concatenate([[[0], [0]], np.cumsum(of_pair[:, links], axis=1)], axis=1)
    until = np.cumsum(counts)
    of_window = total[:, until] - total[:, until - counts]
    width = f"<u{block['width'][0].as_py()}"
    sums = np.array([of_window[:, np.frombuffer(w, width)].sum(axis=1) for w in docs["windows"].to_pylist()], np.int64)
    kept = docs.select(["id", "n_a", "n_b", "n_groups", "n_links"])
    return (kept.append_column("n_best", pa.array(sums[:, 1])).append_column("count_sum", pa.array(sums[:, 0]))
            .append_column("groups", docs["groups"]))


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 groups: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    ``ranks_file`` holds a byte-level BPE vocabulary, applied to the text after a space; ``model_file`` a piece
    model, which adds the space itself. Columns: ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is in as many documents as any pair of their first token), ``count_sum`` (documents
    that link the pair, summed over the links) and ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``. These texts are longer
    than the documents; ``groups`` may make something shorter of them before they are stored.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (ranks_file, model_file):
        with open(path, "rb") as f:
            files.append(context.broadcast(f.read()))  # one vocabulary file each
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def scan(batches):
        aligner = _aligner(*(f.value for f in files))
        number, block = TaskContext.get().partitionId() << 32, Block(aligner)
        for batch in slices(batches, 128):
            block.add(batch.column(0), texts(batch))
            if block.size >= BLOCK_BYTES:
                yield block.closed(number)
                if len(aligner.links) > REMEMBERED_LINKS:
                    aligner.forget()
                number, block = number + 1, Block(aligner)
        if block.rows:
            yield block.closed(number)

    kind = source.schema["id"].dataType.simpleString()
    stored = source.mapInArrow(scan, (
        f"id {kind}, block long, n_a long, n_b long, n_groups long, n_links long, groups string, windows binary, width int, "
        "counts binary, links binary, pairs array<long>, in_docs array<long>")).withColumn(
            "groups", groups(F.col("groups"))).checkpoint()
    pairs = (stored.where("pairs is not null")
             .select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("pairs", "in_docs")).alias("place", "pair"))
             .select("of_block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.in_docs").alias("in_docs")))
    counted = pairs.groupBy("pair").agg(F.sum("in_docs").alias("n_docs"))
    of_token = Window.partitionBy(F.shiftright("pair", 32))  # as many rows as the other vocabulary at most
    counted = counted.withColumn("best", (F.col("n_docs") == F.max("n_docs").over(of_token)).cast("long"))
    numbers = pairs.join(counted, "pair").select("of_block", "place", "n_docs", "best")
    out = stored.schema["groups"].dataType.simpleString()
    return (stored.groupBy("block").cogroup(numbers.groupBy("of_block")).applyInArrow(
        _weighed, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups {out}")
        .withColumnRenamed("id", id_col))


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both tokenizers correspond in every document, the groups as a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    digest = lambda c: F.when(c == "", "").otherwise(F.sha2(c, 256))
    aligned = align_tokens(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                           os.path.join(folder, "piece_bpe_32k.model"), groups=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
