"""Near-duplicate join: documents whose word shingles have a Jaccard likeness of at least a threshold.

Candidates come from a MinHash LSH forest. Each of its tries sorts the
documents by a sequence of MinHash values; documents with a common prefix are
candidates. Prefixes start at full depth and are shortened until the forest is
expected to find the target share of pairs at the threshold. That depth follows from
the parameters alone, and prefixes cut there find all that longer ones find, so only
a hash of each cut prefix is kept. Documents linked by candidates form a family; inside a family all pairs are compared exactly, by
their whole shingle sets.

Copies (equal shingle sets) are one node of the graph, so a text that
occurs very often costs as much as one that occurs once. Families larger than a block
are compared block by block in separate tasks. Pairs are counted where they are compared and
never leave the task: what is stored is a row for each set.

Documents without words are copies of each other. A NULL text is an empty one; rows that
share an id count as documents of their own. Sets are told apart by 64-bit hashes and shingles
within a comparison by 32-bit hashes, so that chance agreements are far below one in a
million comparisons.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.batches import documents, slices, texts
from marthouse.llm.components import components
from marthouse.llm.shingles import min_hashes, mixed, shingle_sets

WORDS = 5
THRESHOLD = 0.8
TRIES = 16
DEEPEST = 10
RECALL = 0.995
BLOCK_SETS = 1024
#: Shingles that a comparison handles at a time.
STRIP = 4096


def prefix_depth(threshold: float = THRESHOLD, recall: float = RECALL, tries: int = TRIES, deepest: int = DEEPEST) -> int:
    """The longest prefix at which ``tries`` tries find a pair at the threshold with probability ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold ** depth) ** tries < recall:
        depth -= 1
    return depth


def shingled(docs: DataFrame, id_col: str, text_col: str, depth: int, words: int, tries: int) -> DataFrame:
    """Per document: ``id``, ``set_id``, ``shingles`` (packed) and ``prefixes``, a number for each trie."""
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def scan(batches):
        for batch in slices(batches):
            values, ends = shingle_sets(texts(batch), words)
            starts = np.concatenate(([0], ends[:-1]))
            full = np.flatnonzero(ends > starts)
            prefixes = np.zeros((batch.num_rows, tries), np.uint64)
            if len(full):
                least = min_hashes(values, starts[full], tries * depth).astype(np.uint64).reshape(tries, depth, -1)
                label = np.arange(tries, dtype=np.uint64)[:, None] + np.zeros(len(full), np.uint64)
                for level in range(depth):  # down the trie
                    label = mixed(label * np.uint64(0x100000001B3) + least[:, level])
                prefixes[full] = label.T
            packed = [values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
            sets = np.array([xxhash.xxh3_64_intdigest(p) for p in packed], np.uint64).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * tries, pa.int32()),
                                             pa.array(prefixes.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets), pa.array(packed, pa.binary()), lists],
                                             names=["id", "set_id", "shingles", "prefixes"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, set_id long, shingles binary, prefixes array<long>")


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets in ``left`` with all in ``right``."""
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    shared = np.bincount(column, minlength=len(values)) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row, total = column[order], row[order], np.zeros((len(left), len(right)))
    for start in range(0, int(shared.sum()), STRIP):
        part = slice(*np.searchsorted(column, (start, start + STRIP)))
        grid = np.zeros((len(left) + len(right), STRIP), np.float32)
        grid[row[part], column[part] - start] = 1
        total += grid[:len(left)] @ grid[len(left):].T
    return total


def compare_blocks(sets: list[np.ndarray], copies: np.ndarray, second: np.ndarray, threshold: float):
    """Links of each set, weighed by copies, and its local root (a position in ``sets``).

    ``second`` marks the sets of the second block; without any, all pairs of the first are compared.
    """
    a, b = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else [np.arange(len(sets))] * 2
    size = np.array([len(s) for s in sets])
    common = common_counts([sets[i] for i in a], [sets[i] for i in b])
    alike = common / (size[a][:, None] + size[b] - common) >= threshold  # exact for equal fractions: both are rounded alike
    if not second.any():
        np.fill_diagonal(alike, False)
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
    links[a] += alike @ copies[b]
    if second.any():
        links[b] += alike.T @ copies[a]
    while True:  # the least root among neighbours, until nothing changes
        new = root.copy()
        new[a] = np.minimum(new[a], np.where(alike, root[b], len(sets)).min(axis=1, initial=len(sets)))
        new[b] = np.minimum(new[b], np.where(alike.T, new[a], len(sets)).min(axis=1, initial=len(sets)))
        if (new == root).all():
            return links, root
        root = new


def _verified(members: DataFrame, threshold: float) -> DataFrame:
    """``set_id``, ``root`` and ``links`` from each comparison of blocks that the set takes part in."""

    def compare(batches):
        def rows():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        for _, group in groupby(rows(), key=lambda r: r[:3]):
            group = list(group)  # two blocks at most
            ids = np.array([r[4] for r in group])
            links, root = compare_blocks([np.frombuffer(r[6], np.uint32) for r in group], np.array([r[5] for r in group]),
                                         np.array([r[1] != r[2] and r[3] == r[2] for r in group]), threshold)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(links)], names=["set_id", "root", "links"])

    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = (members.withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set_id",
                     "copies", "shingles"))
    return (pairs.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
            .mapInArrow(compare, "set_id long, root long, links long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    threshold: float = THRESHOLD, recall: float = RECALL, tries: int = TRIES) -> DataFrame:
    """Per document: ``id_col``, ``class_id`` (the smallest id of its class) and ``n_links``.

    A class holds what chains of links connect. ``n_links`` counts the other documents with a likeness
    of at least ``threshold``, copies included.
    """
    depth = prefix_depth(threshold, recall, tries)
    stored = shingled(docs, id_col, text_col, depth, words, tries).checkpoint()
    sets = stored.groupBy("set_id").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    placed = stored.where(F.octet_length("shingles") > 0).select("set_id", F.explode("prefixes").alias("prefix")).distinct()
    heads = placed.groupBy("prefix").agg(F.min("set_id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    family = components(placed.join(heads, "prefix").select(F.col("set_id").alias("a"), F.col("head").alias("b")))
    family = family.unionByName(family.select(F.col("root").alias("node"), "root").distinct())
    sizes = family.groupBy("root").agg(F.count("*").alias("n"))
    members = (family.join(sizes, "root").select(F.col("node").alias("set_id"), F.col("root").alias("family"), "n")
               .join(sets, "set_id"))
    shingles = stored.select("set_id", "id", "shingles").join(
        members, "set_id").where(F.col("id").eqNullSafe(F.col("first_id"))).dropDuplicates(["set_id"])
    found = _verified(shingles, threshold).checkpoint()
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    classed = (sets.join(links, "set_id", "left").join(roots, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    names = classed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = classed.join(names, "root").select("set_id", "class_id", "n_links")
    return stored.select(F.col("id").alias(id_col), "set_id").join(known, "set_id").select(id_col, "class_id", "n_links")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicates(documents(spark, tables_dir))
