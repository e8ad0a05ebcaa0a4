"""Removal of byte strings that occur earlier in the corpus.

Every byte covered by a string of at least ``MIN_BYTES`` that also starts earlier
(in a document with a smaller id, or before in the same one) is removed. Windows
of that length are compared where they can be equal only:

1. Each window has an anchor, its k-gram with the least hash, and windows with a common
   anchor form a context of up to two windows. Equal windows have equal anchors.
2. Contexts whose anchor occurs once are dropped. Of equal contexts, told by their hashes,
   all but the first are repeats as a whole, so copies are settled without their texts. Copies among
   neighbouring documents are told before contexts are gathered by anchor, so a passage that very many documents
   share sends few of its contexts to the task of its anchor.
3. Where an anchor has different contexts, these are cut from the texts and joined to one, whose suffixes are sorted. A breadth-first backward extension on its Burrows-Wheeler transform finds
   common prefixes by increasing length and stops at ``MIN_BYTES``: suffixes not parted by then
   begin with equal windows, and all but the earliest of those are repeats.

The different contexts of one anchor are held by one task. NULL texts are empty. Rows with equal ids are told
apart by their texts, in the order of a hash; equal rows count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.llm.batches import documents, slices
from marthouse.llm.shingles import mixed

MIN_BYTES = 100
GRAM = 32
#: Bytes of text whose anchors are found at a time (positions take 24 bits).
PIECE_BYTES = 1 << 22
#: Bytes of short texts that are hashed in one go.
BLOCK_BYTES = 1 << 18
#: Bytes of contexts whose suffixes are sorted at a time, unless one anchor has more.
SORT_BYTES = 1 << 20
#: Offsets of an anchor that are looked at together.
SLACK = 16
#: Stands for a missing id, which comes last.
NO_ID = (1 << 63) - 1
#: A byte that UTF-8 never has.
END = 0xFF


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at each place."""
    grams, done = mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while done < GRAM:  # hashes of 2, 4, 8 ... bytes
        grams, done = mixed(grams[:-done] * np.uint64(31) + grams[done:]), 2 * done
    return grams


def known_copies(contexts: list[np.ndarray]) -> np.ndarray:
    """Marks the contexts that equal an earlier one among those given, by anchor, content, id, version and start."""
    order = np.lexsort(contexts[::-1])
    anchor, content, *place = (c[order] for c in contexts)
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])))
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    copied = np.zeros(len(order), bool)
    copied[order] = np.any([c != c[first] for c in place], axis=0)
    return copied


def together(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with up to ``BLOCK_BYTES`` in all; a longer text is alone."""
    begin = held = 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and held + size > BLOCK_BYTES:
            yield begin, i
            begin, held = i, 0
        held += size
    if begin < len(sizes):
        yield begin, len(sizes)


def anchors(texts: list[bytes], length: int = MIN_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, content hash, text number, start and size of the contexts, which together hold all windows.

    The texts are hashed in one go; windows that cross from one to the next are left out.
    """
    text = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    for base in range(0, max(0, len(text) - length + 1), PIECE_BYTES):
        data = np.frombuffer(text, np.uint8)[base:base + PIECE_BYTES + length - 1]
        grams = gram_hashes(data)
        placed = (grams >> np.uint64(24) << np.uint64(24)) | np.arange(len(grams), dtype=np.uint64)
        at = (_least(placed, length - GRAM + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
        inside = np.ones(len(at), bool)
        for end in (begins[1:] - base).tolist():
            inside[max(0, end - length + 1):max(0, end)] = False
        windows = np.flatnonzero(inside)
        if not len(windows):
            continue
        at = at[windows]
        turn = np.flatnonzero(at[1:] != at[:-1])
        first, end = windows[np.concatenate(([0], turn + 1))], windows[np.append(turn, len(at) - 1)] + length
        content = (end - first).astype(np.uint64)
        for part in range(-(-(2 * length - GRAM) // (2 * GRAM))):  # k-grams from both ends cover the longest context
            for gram in (np.minimum(first + part * GRAM, end - GRAM), np.maximum(end - (part + 1) * GRAM, first)):
                content = mixed(content * np.uint64(31) + grams[gram])
        owner = np.searchsorted(begins, first + base, side="right") - 1
        anchor = grams[at[np.concatenate(([0], turn + 1))]]
        yield anchor.view(np.int64), content.view(np.int64), owner, first + base - begins[owner], end - first


def sorted_suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes, in the order of their first ``length`` bytes or more."""
    padded = np.concatenate((text, np.zeros(7, np.uint8))).astype(np.uint64)
    rank, done = np.zeros(len(text), np.uint64), 8
    for k in range(done):  # eight bytes fit into one number
        rank = (rank << np.uint64(8)) | padded[k:k + len(text)]
    rank = np.unique(rank, return_inverse=True)[1] + 1
    while True:
        following = np.concatenate((rank[done:], np.zeros(min(done, len(rank)), np.int64)))
        keys = rank * (int(rank.max()) + 1) + following
        done *= 2
        if done >= length:
            return np.argsort(keys, kind="stable")
        rank = np.unique(keys, return_inverse=True)[1] + 1


def shared_windows(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in order, and a number for each: equal where the first ``length`` bytes are equal.

    ``parted[i]`` tells that suffixes i - 1 and i differ within the bytes looked at so far. The transform leads
    from each suffix to the one that begins a byte later. Neighbours with a common first byte are parted as
    soon as there is a border between the suffixes that follow them; each round so extends all common
    prefixes backward by a byte, and settles the pairs whose prefix ends there.
    """
    order = sorted_suffixes(text, length)
    transform = text[order - 1]
    following = np.argsort(transform, kind="stable").astype(np.int32)
    begins = text[order]
    parted = np.concatenate(([True], begins[1:] != begins[:-1]))
    pairs = np.flatnonzero(~parted)
    low, high = following[pairs - 1], following[pairs]
    for _ in range(1, length):
        borders = np.cumsum(parted, dtype=np.int32)
        split = borders[high] > borders[low]
        if not split.any():
            break
        parted[pairs[split]] = True
        pairs, low, high = pairs[~split], low[~split], high[~split]
    return order, np.cumsum(parted)


def shared_parts(contexts: list[tuple], length: int) -> list[tuple]:
    """The contexts cut down to what can hold a window that another context has too.

    Equal windows have their anchor at equal offsets. Offsets are taken ``SLACK`` at a time: all windows of
    such a range have ``length - SLACK + 1`` bytes in common, at a fixed distance from the anchor. Where no other
    context has the same bytes there, no window of the range is shared.
    """
    sizes = np.array([len(c[1]) for c in contexts])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    grams = gram_hashes(np.frombuffer(b"".join(c[1] for c in contexts), np.uint8))
    wanted = np.array([c[0] for c in contexts], np.int64).view(np.uint64)
    at = np.flatnonzero(grams == np.repeat(wanted, sizes)[:len(grams)])
    owner = np.searchsorted(starts, at, side="right") - 1
    common = length - SLACK + 1
    keys, places, owners = [], [], []
    for distance in range(0, length - GRAM + 1, SLACK):
        begin = at - distance
        inside = (begin >= starts[owner]) & (begin + common <= ends[owner])
        begin, which = begin[inside], owner[inside]
        key = mixed(wanted[which] + np.uint64(distance))
        for part in range(-(-common // GRAM)):
            key = mixed(key * np.uint64(31) + grams[begin + min(part * GRAM, common - GRAM)])
        keys.append(key)
        places.append(begin)
        owners.append(which)
    key, begin, which = (np.concatenate(c) for c in (keys, places, owners))
    _, group, times = np.unique(key, return_inverse=True, return_counts=True)
    shared = times[group] > 1
    begin, which = begin[shared], which[shared]
    low, high = ends.copy(), starts.copy()
    np.minimum.at(low, which, np.maximum(begin - SLACK + 1, starts[which]))
    np.maximum.at(high, which, np.minimum(begin + length, ends[which]))
    return [(c[0], c[1][a:b], c[2], c[3], c[4] + a)
            for c, a, b in zip(contexts, (low - starts).tolist(), (high - starts).tolist(), strict=True) if b - a >= length]


def later_windows(contexts: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """Context number and window range (first, last) of the windows that occur earlier in another context or place.

    A context is (anchor, bytes, id, version, start).
    """
    sizes = np.array([len(c[1]) for c in contexts])
    text = np.frombuffer(b"".join(c[1] + bytes([END]) for c in contexts), np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    order, group = shared_windows(text, length)
    owner = np.searchsorted(starts, order, side="right") - 1
    offset = order - starts[owner]
    whole = offset + length <= sizes[owner]
    owner, offset, group = owner[whole], offset[whole], group[whole]
    ranked = np.empty(len(contexts), np.int64)  # documents in order
    documents_ = sorted(range(len(contexts)), key=lambda i: contexts[i][2:4])
    for number, i in enumerate(documents_):
        same = number and contexts[i][2:4] == contexts[documents_[number - 1]][2:4]
        ranked[i] = ranked[documents_[number - 1]] if same else number
    place = np.array([c[4] for c in contexts])[owner] + offset
    by = np.lexsort((place, ranked[owner], group))
    owner, offset, group, place = owner[by], offset[by], group[by], place[by]
    same = np.concatenate(([False], group[1:] == group[:-1]))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(group))))
    later = same & ((ranked[owner] != ranked[owner[first]]) | (place != place[first]))
    owner, offset = owner[later], offset[later]
    by = np.lexsort((offset, owner))
    owner, offset = owner[by], offset[by]
    cut = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)))) if len(owner) else []
    for a, b in zip(cut, [*cut[1:], len(owner)], strict=True):
        yield int(owner[a]), int(offset[a]), int(offset[b - 1])


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[int, int, int, int]]:
    """Id, version, start and end of repeated strings, from different contexts sorted by anchor."""
    held, size, last = [], 0, None

    def flush():
        parts = shared_parts(held, length) if held else []
        for i, first, final in later_windows(parts, length) if parts else ():
            _, _, key, version, start = parts[i]
            yield key, version, start + first, start + final + length

    for batch in slices(batches, 4096):
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= SORT_BYTES and row[0] != last:
                yield from flush()
                held, size = [], 0
            held.append(row)
            size += len(row[1])
            last = row[0]
    yield from flush()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 8192) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MIN_BYTES) -> DataFrame:
    """Per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("key"), F.xxhash64(text).alias("version"),
                       text.cast("binary").alias("text"))

    def find(batches):
        for batch in slices(batches, 1024):
            keys, versions = (batch.column(c).to_numpy() for c in ("key", "version"))
            bodies = batch.column("text")
            for begin, end in together(pc.binary_length(bodies).to_numpy()):
                for hashes, contents, owner, starts, sizes in anchors(bodies[begin:end].to_pylist(), length):
                    places = [keys[begin + owner], versions[begin + owner], starts]
                    copied = known_copies([hashes, contents, *places])
                    spread = mixed(places[0].astype(np.uint64) ^ mixed(starts.astype(np.uint64))).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (np.where(copied, spread, hashes), contents, *places, sizes.astype(np.int32), copied)],
                        names=["anchor", "content", "key", "version", "start", "size", "copied"])

    def cut(batches):
        def contexts():
            for batch in slices(batches, 64):
                for key, version, body, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    for c in found:
                        yield c["anchor"], body[c["start"]:c["start"] + c["size"]], key, version, c["start"]

        yield from _batches(contexts(), pa.schema([("anchor", pa.int64()), ("context", pa.binary()), ("key", pa.int64()),
                                                   ("version", pa.int64()), ("start", pa.int64())]))

    def repeats(batches):
        yield from _batches(_repeats(batches, length), pa.schema([(c, pa.int64()) for c in ("key", "version", "start", "end")]))

    def remove(batches):
        def results():
            for batch in slices(batches, 64):
                for key, body, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    kept, at, removed, runs = [], 0, 0, 0
                    for s in sorted(spans or (), key=lambda s: s["start"]):
                        if s["start"] > at or not runs:
                            kept.append(body[at:s["start"]])
                            runs += 1
                            at = s["start"]
                        removed += max(0, s["end"] - at)
                        at = max(at, s["end"])
                    yield None if key == NO_ID else key, len(body), removed, runs, b"".join([*kept, body[at:]])

        yield from _batches(results(), pa.schema([("id", pa.int64()), *[(c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")],
                                                  ("kept", pa.binary())]), 256)

    found = rows.mapInArrow(find, "anchor long, content long, key long, version long, start long, size int, copied boolean").repartition("anchor")
    place = F.struct("key", "version", "start")
    by_anchor = Window.partitionBy("anchor").orderBy("content", "key", "version", "start")
    compared = found.select(
        "*", F.lag("content").over(by_anchor).alias("before"),
        F.first(place).over(Window.partitionBy("anchor", "content").orderBy("key", "version", "start")).alias("origin"))
    copies = compared.where(F.col("copied") | (place != F.col("origin"))).select("key", "version", "start", (F.col("start") + F.col("size")).alias("end"))
    firsts = compared.where(~F.col("copied") & (F.col("before").isNull() | (F.col("before") != F.col("content"))))
    several = F.count("*").over(Window.partitionBy("anchor")) > 1
    edges = (firsts.select("anchor", "key", "version", "start", "size", several.alias("several")).where("several")
             .groupBy("key", "version").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("found")))
    placed = (rows.join(edges, ["key", "version"]).select("key", "version", "text", "found")
              .mapInArrow(cut, "anchor long, context binary, key long, version long, start long")
              .repartition("anchor").sortWithinPartitions("anchor"))
    spans = (placed.mapInArrow(repeats, "key long, version long, start long, end long").unionByName(copies)
             .groupBy("key", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (rows.join(spans, ["key", "version"], "left").select("key", "text", "spans")
            .mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col))


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, the bytes and runs removed as repeats, and a digest of what remains."""
    return without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
