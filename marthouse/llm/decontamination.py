"""Passages of benchmark items in a corpus.

An item is looked for by windows of successive words; one that has fewer words is a window as a
whole. A document can only hold a window if it holds each of the window's shingles (three successive words, or all
of a shorter window), so the rarest one is enough to find candidates. How rare a shingle is, is
counted over all documents first. A candidate's place follows from the shingle's place in the
window; if the window fits into the document there, it is compared word by word.

Everything is done in built-in functions. Each of the two passes explodes the words of a document and meets the
benchmark in a broadcast join inside the same stage, so no text is shuffled. Tables that are
broadcast hold ``BROADCAST_ROWS`` rows at most; a larger benchmark is worked off in parts.

Words are runs of letters, digits and characters beyond ASCII; A to Z count as lower case. A text that is NULL has
no words. Documents that share an id (or have none) are documents of their own; items that share an id
are one, and those without are one named ''.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.batches import documents

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BROADCAST_ROWS = 200_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded_words(text: Column) -> Column:
    """The words of a text, lower-cased, as an array; NULL has none."""
    folded = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def _shingle(words: Column, start: Column, size: int) -> Column:
    """A hash of ``size`` words from position ``start`` (from 0)."""
    return F.xxhash64(F.lit(size), *[F.get(words, start + k) for k in range(size)])


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``item`` (its id as text), ``window`` (its words) and ``window_id`` for all windows of the items."""
    worded = items.select(F.coalesce(items[id_col].cast("string"), F.lit("")).alias("item"), folded_words(items[text_col]).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return (worded.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), F.lit(size)).alias("window")).distinct()
            .withColumn("window_id", F.xxhash64("window")))


def _shingled(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """A row for each word and shingle size: the columns of ``docs``, ``place`` (NULL without words) and ``shingle``."""
    # The outer form keeps the optimizer from splitting each text twice to find out whether it has words.
    placed = docs.select("*", F.posexplode_outer("words").alias("place", "word"))
    hashes = [_shingle(F.col("words"), F.col("place"), size) for size in sizes]
    return placed.withColumn("shingle", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes)))


def _parts(table: DataFrame, key: str, rows: int) -> list[DataFrame]:
    """The table in parts small enough to broadcast, dealt by ``key``."""
    n = -(-rows // BROADCAST_ROWS)
    return [F.broadcast(table if n == 1 else table.where(F.pmod(F.xxhash64(key), F.lit(n)) == part)) for part in range(n)]


def rarest_shingles(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """``window_id``, ``window``, ``shingle`` and its ``offset``: the shingle of each window that the documents hold least often.

    Windows with a shingle that no document holds are left out.
    """
    each = [windows.where(F.least(F.size("window"), F.lit(SHINGLE_WORDS)) == size)
            .select("window_id", "window", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
            .withColumn("shingle", _shingle(F.col("window"), F.col("offset"), size)) for size in sizes]
    shingles = reduce(DataFrame.unionByName, each).checkpoint()
    known = shingles.select("shingle").distinct().checkpoint()
    words = _shingled(docs.select("words"), sizes).select("shingle")
    held = reduce(DataFrame.unionByName, [words.join(part, "shingle", "left_semi").groupBy("shingle").agg(F.count("*").alias("n"))
                                          for part in _parts(known, "shingle", known.count())])
    counted = shingles.join(held, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return (counted.groupBy("window_id", "window").agg(F.min(F.struct("n", "shingle", "offset")).alias("least"))
            .where("least.n > 0").select("window_id", "window", "least.shingle", "least.offset").checkpoint())


def benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """Where each document holds passages of ``words`` words of an item.

    Columns: ``id_col``, ``n_words``, ``spans`` (first word and the one after the last, from 0, of each window found, in
    order; they may overlap) and ``items`` (ids of the items they come from, sorted as text).
    """
    of_items = item_windows(items, item_id_col, item_text_col, words).checkpoint()
    windows = of_items.select("window_id", "window").distinct()
    sizes = [r.size for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()]
    worded = docs.select(docs[id_col].alias("id"), folded_words(docs[text_col]).alias("words"))
    if not sizes:
        return worded.select(F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"),
                             F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
                             F.array().cast("array<string>").alias("items"))
    rarest = rarest_shingles(worded, windows, sorted(sizes))
    parts = _parts(rarest, "shingle", max(1, rarest.count()))
    rows = worded.withColumn("row", F.monotonically_increasing_id())
    if len(parts) > 1:  # the same rows must have the same numbers in all parts
        rows = rows.checkpoint()
    shingled, start = _shingled(rows, sorted(sizes)), F.col("place") - F.col("offset")
    end = start + F.size("window")
    same = (start >= 0) & (end <= F.size("words")) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    # The first word of a document stays even if nothing was found there, so that every document has a row.
    found = reduce(DataFrame.unionByName, [
        shingled.join(part, "shingle", "left").withColumn("hit", F.coalesce(same, F.lit(False)))
        .where(F.col("hit") | F.coalesce(F.col("place") == 0, F.lit(True)))
        .select("row", "id", F.size("words").alias("n_words"), F.when(F.col("hit"), F.struct(start.alias("start"), end.alias("end"))).alias("span"),
                F.when(F.col("hit"), F.col("window_id")).alias("window_id")) for part in parts])
    found = found.groupBy("row").agg(F.first("id").alias("id"), F.max("n_words").cast("long").alias("n_words"),
                                     F.sort_array(F.collect_set("span")).alias("spans"),
                                     F.collect_set("window_id").alias("windows")).checkpoint()
    named = (found.select("row", F.explode("windows").alias("window_id")).join(of_items, "window_id").select("row", "item").distinct()
             .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return found.join(named, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "spans", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def covered_words(spans: Column) -> Column:
    """Number of words that lie in at least one of the sorted spans."""
    def add(seen: Column, span: Column) -> Column:
        return F.struct(F.greatest(seen["until"], span["end"]).alias("until"),
                        (seen["n"] + F.greatest(span["end"] - F.greatest(span["start"], seen["until"]), F.lit(0))).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("until"), F.lit(0).alias("n")), add, lambda seen: seen["n"].cast("long"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items as a number and a digest."""
    found = benchmark_passages(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return (found.withColumn("n_hit", covered_words(F.col("spans")))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))
