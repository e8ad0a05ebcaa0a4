"""Ranked search of many queries over a corpus, one term at a time.

Scores are BM25 in whole numbers, so they are the same whatever the order of the work.
A first pass over the documents counts how many hold each query term. In the second,
every task keeps postings of the query terms for a block of its documents and works
off each query term by term, the rarest first. A document gets an accumulator
when one of its terms comes up. Once the terms that are left can't lift a new document to the
score of the k-th best so far, no more accumulators are made; those that exist are updated to
the end, so their scores are exact. The best documents of a task set the mark for its next
blocks. Only the k best per query and task leave it, and are then ranked in two steps.

Queries are worked off in batches of bounded text, each with its own two passes, so their number is not
limited by a task's memory. Query rows that share an id (or have none) are queries of their own,
as are documents. A text that is NULL or has no terms finds nothing and is found by nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.llm.batches import documents, slices, texts

BEST = 20
#: Characters of query texts that tasks hold at a time.
QUERY_CHARS = 2 << 20
#: Documents, and query terms found in them, that a task indexes at a time.
BLOCK_DOCUMENTS = 1 << 15
BLOCK_POSTINGS = 4_000_000
#: Parts in which the best documents of the tasks are ranked before the last ranking.
PARTS = 64
#: Letters, digits and all that is not ASCII belong to terms; A to Z are lower-cased.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


class Postings:
    """How often each query term occurs in some documents."""

    def __init__(self, numbers: dict[bytes, int]):
        self.numbers = numbers
        self.found: list[np.ndarray] = []
        self.sizes: list[int] = []
        self.n_found = 0

    def add(self, text: str) -> None:
        words = terms(text)
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        found = found[found >= 0]
        self.found.append(found)
        self.sizes.append(len(words))
        self.n_found += len(found)

    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term, document and number of occurrences, by term and document."""
        n = max(len(self.found), 1)
        owner = np.repeat(np.arange(len(self.found)), [len(f) for f in self.found])
        keys, times = np.unique(np.concatenate([*self.found, np.zeros(0, np.int64)]) * n + owner, return_counts=True)
        return keys // n, keys % n, times


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest positive scores, the smallest id first among equals."""
    kept = np.flatnonzero(scores > 0)
    if len(kept) > k:
        kept = kept[scores[kept] >= np.partition(scores[kept], -k)[-k]]
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def search_block(query: list[tuple[int, int]], gains: dict[int, tuple[np.ndarray, np.ndarray]], n_docs: int, k: int,
                 mark: int) -> np.ndarray:
    """Scores of a block's documents for one query; 0 for those that can't be among the ``k`` best.

    ``query`` has the terms with their repeats, the rarest first; ``gains`` their documents and what they add to
    the score of each. ``mark`` is a score that ``k`` other documents have already.
    """
    query = [(term, times) for term, times in query if term in gains]
    left = sum(int(gains[term][1].max()) * times for term, times in query)
    scores, open_to_all = np.zeros(n_docs, np.int64), True
    for term, times in query:
        docs, gain = gains[term]
        if open_to_all and left < mark:
            open_to_all = False
        if not open_to_all:
            held = scores[docs] > 0
            docs, gain = docs[held], gain[held]
        scores[docs] += gain * times
        left -= int(gains[term][1].max()) * times
        if open_to_all and np.count_nonzero(scores) >= k:
            mark = max(mark, int(np.partition(scores, -k)[-k]))
    return scores


def _query_batches(queries: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[list[tuple[int, list[bytes], object]]]:
    """Number, terms and id of the queries, in batches of bounded text."""
    held, size = [], 0
    for number, row in enumerate(queries.select(queries[id_col].alias("id"), queries[text_col].cast("string").alias("text"))
                                 .toLocalIterator()):
        if found := terms(row.text or ""):
            held.append((number, found, row.id))
            size += len(row.text)
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def _statistics(source: DataFrame, numbers) -> DataFrame:
    """``term`` and ``n``: documents that hold it; term -1 counts documents with terms, -2 all their terms."""

    def count(batches):
        in_docs, n_docs, n_terms = np.zeros(len(numbers.value), np.int64), 0, 0
        for batch in slices(batches):
            postings = Postings(numbers.value)
            for text in texts(batch):
                postings.add(text)
            in_docs += np.bincount(postings.listed()[0], minlength=len(in_docs))
            n_docs += sum(s > 0 for s in postings.sizes)
            n_terms += sum(postings.sizes)
        held = np.flatnonzero(in_docs)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *held.tolist()], pa.int64()),
                                          pa.array([n_docs, n_terms, *in_docs[held].tolist()], pa.int64())], names=["term", "n"])

    return source.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _search(source: DataFrame, batch: list[tuple[int, list[bytes], object]], k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query of a batch."""
    context = source.sparkSession.sparkContext
    numbers = context.broadcast({t: i for i, t in enumerate(sorted({t for _, found, _ in batch for t in found}))})
    counts = {r.term: r.n for r in _statistics(source, numbers).collect()}  # one row per query term
    n, total = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1)))
                        for t in range(len(numbers.value))], np.int64)
    queries = context.broadcast([
        (number, sorted(((numbers.value[t], times) for t, times in Counter(found).items()), key=lambda q: (counts.get(q[0], 0), q)))
        for number, found, _ in batch])

    def search(batches):
        best: dict[int, tuple[np.ndarray, pa.Array]] = {}
        postings, ids = Postings(numbers.value), []

        def close():
            term, doc, times = postings.listed()
            length = 75 + (25 * np.array(postings.sizes, np.int64) * n) // max(total, 1)
            gain = weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * length[doc]))
            known = pa.concat_arrays(ids)
            place = np.empty(len(known), np.int64)
            place[pc.sort_indices(known, null_placement="at_end").to_numpy()] = np.arange(len(known))
            cuts = np.flatnonzero(np.diff(term, prepend=-1))
            ends = np.append(cuts[1:], len(term))
            gains = {int(term[i]): (doc[i:j], gain[i:j]) for i, j in zip(cuts, ends, strict=True)}
            for number, query in queries.value:
                old = best.get(number)
                mark = int(old[0][-1]) if old is not None and len(old[0]) == k else 0
                scores = search_block(query, gains, len(known), k, mark)
                top = best_of(scores, place, k)
                if len(top):
                    scores, found = scores[top], known.take(pa.array(top))
                    if old is not None:
                        scores, found = np.concatenate([old[0], scores]), pa.concat_arrays([old[1], found])
                        ranked = pa.table({"s": -scores, "d": found}).sort_by([("s", "ascending"), ("d", "ascending")])[:k]
                        scores, found = -ranked["s"].to_numpy(), ranked["d"].combine_chunks()
                    best[number] = scores, found

        for part in slices(batches):
            ids.append(part.column(0))
            for text in texts(part, "text"):
                postings.add(text)
            if len(postings.sizes) >= BLOCK_DOCUMENTS or postings.n_found >= BLOCK_POSTINGS:
                close()
                postings, ids = Postings(numbers.value), []
        if ids:
            close()
        for number, (scores, found) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(scores), pa.int64()), found, pa.array(scores)],
                                             names=["query", "id", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(search, f"query long, id {kind}, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text", k: int = BEST) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``query_id_col``, ``rank``, ``id_col`` and ``score``.

    Documents without a common term are never found, so a query may have fewer. Equal scores are ranked by ascending document id,
    missing ids last.
    """
    spark = docs.sparkSession
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kinds = f"query long, query_id {queries.schema[query_id_col].dataType.simpleString()}"
    found = [_search(source, batch, k).join(F.broadcast(spark.createDataFrame([(q, i) for q, _, i in batch], kinds)), "query")
             for batch in _query_batches(queries, query_id_col, query_text_col, QUERY_CHARS)]
    if not found:
        found = [source.select(F.lit(0).cast("long").alias("query"), "id", F.lit(0).cast("long").alias("score"),
                               F.lit(None).cast(queries.schema[query_id_col].dataType).alias("query_id")).where(F.lit(False))]
    order = [F.desc("score"), F.asc_nulls_last("id")]
    parted = reduce(DataFrame.unionByName, found).withColumn("part", F.pmod(F.xxhash64("id", "score"), F.lit(PARTS)))
    near = parted.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= k)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for the text of every benchmark item."""
    return ranked_search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
