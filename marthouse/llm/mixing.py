"""Mixing sources to target weights by Sainte-Lague apportionment.

Each source gets a target number of words from its weight. The mix is dealt
out in blocks of equal size: the source with the highest quotient
``target / (2 * blocks so far + 1)`` gets the next block, which gives whole
block quotas whose sum is exact; the quota of a source is then dealt to its
shards in the same way. Blocks are no larger than the smallest target, so that
the smallest source has its part in the mix. Inside a
shard the documents are laid end to end in a seeded order and cut into blocks,
and the quota is taken as whole passes over the shard plus a run of blocks from
a seeded start, so that no more than a few documents of a shard are taken in
part and none is taken more than twice.

Large sources have many shards, so a source with most of the words is spread
over the cluster. The driver holds one row for each source and shard: at most
``MAX_SHARDS`` for each source of the mix. The same documents and seed always
give the same mix. A NULL text has no words, a NULL source is a source of its
own that comes last, and repeated rows count as documents of their own.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.llm.batches import WORD_SPACE, documents, slices, words

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
#: Words of a block, unless a source has a smaller target.
BLOCK_WORDS = 64
SHARD_WORDS = 2_000_000
MAX_SHARDS = 4096
SEED = 17


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, most: float = MOST) -> list[float]:
    """Share ``share`` times the sum of ``sizes`` by weight, none getting more than ``most`` times its size."""
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    open_ = set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def apportion(claims: Sequence[float], seats: int) -> list[int]:
    """Whole seats for each claim by highest quotients ``claim / (2 * seats so far + 1)``; ties go to the first."""
    total = sum(claims)
    if total <= 0 or seats <= 0:
        return [0] * len(claims)
    # A seat goes to each quotient above some level; bisection finds the level with all but the last few seats.
    low, high = 0.0, float(max(claims))

    def won(level):
        return [math.ceil((c / level - 1) / 2) if c > level else 0 for c in claims]

    for _ in range(100):
        middle = (low + high) / 2
        if middle <= 0 or sum(won(middle)) > seats:
            low = middle
        else:
            high = middle
    given = won(high)
    queue = [(-c / (2 * g + 1), i) for i, (c, g) in enumerate(zip(claims, given, strict=True)) if c > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        _, i = queue[0]
        given[i] += 1
        heapq.heapreplace(queue, (-claims[i] / (2 * given[i] + 1), i))
    return given


def _shard_quotas(spark: SparkSession, sized: DataFrame, seed: int, weights, share, most, block_words) -> DataFrame:
    """One row per source and shard: sizes, target and the words to take."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    cycle = [weights[i % len(weights)] for i in range(len(rows))]
    targets = target_sizes([r.n for r in rows], cycle, share, most)
    # At most block_words words a block, and as few as the smallest source is to give.
    block = max(1, min([block_words, *(int(t) for t in targets if t > 0)]))
    counts = apportion(targets, round(sum(targets) / block))
    shards = [(r.source, min(MAX_SHARDS, max(1, -(-r.n // SHARD_WORDS)))) for r in rows]
    shape = spark.createDataFrame(shards, "_source string, _shards int")
    dealt = (sized.join(F.broadcast(shape), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_key", "size"), F.col("_shards")).cast("int"))
             .drop("_source", "_shards"))
    parts = defaultdict(list)
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("n")).orderBy("shard").collect():
        parts[r.source].append((r.shard, r.n))
    quotas = []
    for row, target, quota in zip(rows, targets, counts, strict=True):
        own = parts[row.source]
        for (shard, n), q in zip(own, apportion([n for _, n in own], quota), strict=True):
            quotas.append((row.source, shard, row.n, target, n, min(q * block, int(most * n)), block))
    schema = "_source string, _shard int, source_size long, target double, shard_size long, quota long, block int"
    return dealt.join(F.broadcast(spark.createDataFrame(quotas, schema)),
                      F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST,
        block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """Per document: ``id_col``, ``size``, ``source``, ``source_size``, ``target`` and ``taken``.

    ``taken`` is the number of words that the mix takes from the document, repeats counted.
    ``weights`` are dealt to the sources in code point order, again and again. Sizes are stored
    once in the checkpoint folder, so texts are read only once.
    """
    spark = docs.sparkSession
    sized = docs.select(docs[id_col].alias("doc_key"), docs[source_col].cast("string").alias("source"),
                        F.size(words(docs[text_col].cast("string"))).cast("long").alias("size")).checkpoint()
    placed = _shard_quotas(spark, sized, seed, weights, share, most, block_words)
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_key"), "doc_key", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    passes = F.coalesce(F.floor(F.try_divide("quota", "shard_size")), F.lit(0))
    n_blocks = F.ceil(F.col("shard_size") / F.col("block"))
    first = F.coalesce(F.expr("try_mod(h, b)"), F.lit(0)) * F.col("block")

    def overlap(start, stop):
        return F.greatest(F.lit(0), F.least("end", stop) - F.greatest(F.col("end") - F.col("size"), start))

    return (placed.withColumn("end", end).withColumn("passes", passes)
            .withColumn("rest", F.col("quota") - F.col("passes") * F.col("shard_size"))
            .withColumn("h", F.shiftrightunsigned(F.xxhash64(F.lit(seed + 2), "source", "shard"), 1))
            .withColumn("b", n_blocks).withColumn("first", first)
            .withColumn("taken", F.col("passes") * F.col("size")
                        + overlap(F.col("first"), F.least(F.col("first") + F.col("rest"), F.col("shard_size")))
                        + overlap(F.lit(0), F.col("first") + F.col("rest") - F.col("shard_size")))
            .select(F.col("doc_key").alias(id_col), "size", "source", "source_size", "target",
                    F.col("taken").cast("long").alias("taken")))


def first_words(text: str, count: int) -> str:
    """The text up to the end of its word number ``count``."""
    at, found = 0, 0
    while found < count and at < len(text):
        while at < len(text) and text[at] in WORD_SPACE:
            at += 1
        while at < len(text) and text[at] not in WORD_SPACE:
            at += 1
        found += 1
    return text[:at]


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time perhaps only its first words.

    Columns are those of ``docs``. Rows that share an id and a number of words take equal parts of what
    the mix takes from them together.
    """
    taken = (mix(docs, id_col, text_col, **options).groupBy(F.col(id_col).alias("_id"), F.col("size").alias("_size"))
             .agg(F.round(F.avg("taken")).cast("long").alias("_taken")).where("_taken > 0")
             .withColumn("_pass", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(_taken - 1) div _size"))))
             .withColumn("_take", F.least("_size", F.col("_taken") - F.col("_pass") * F.col("_size"))))
    sized = docs.withColumn("_words", F.size(words(docs[text_col].cast("string"))).cast("long"))
    joined = sized.join(taken, sized[id_col].eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size")))

    def cut(batches):
        for batch in slices(batches):
            column = batch.schema.get_field_index(text_col)
            rows = zip(batch.column(column).to_pylist(), batch.column("_take").to_pylist(),
                       batch.column("_size").to_pylist(), strict=True)
            out = [t if take == size else first_words(t, take) for t, take, size in rows]
            kept = batch.set_column(column, batch.schema.field(column), pa.array(out, batch.schema.types[column]))
            yield kept.select(docs_columns)

    docs_columns = docs.columns
    return joined.mapInArrow(cut, docs.schema)


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    return mix(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", "source")
