"""Document fingerprints from spot signatures.

A signature starts at a common word (an anchor such as "the" or "der") and
holds the next content words after it. Prose is full of anchors while
navigation and boilerplate have few, so the signatures of two copies agree even
where their surroundings differ. The fingerprint of a text is the set of its
signature hashes. Two sets can be no more alike than the smaller is to the
larger, so sets are first partitioned by size and compared only where the
sizes allow the asked likeness.

A text without a complete signature takes every word as an anchor; an empty
or NULL text has the empty fingerprint, which is like itself only.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marthouse.llm.batches import documents, slices, texts

#: Common words of English, German, French and Spanish.
COMMON = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or that the their they this to was were
    which with
    auf aus das dem den der des die ein eine einen einer es für im ist mit nicht sich sie und von zu zum
    au aux avec ce dans de du elle en est et il la le les ne ou par pas pour qui que sur un une
    al como con del el lo los las más no para por se su una y
""".split())
WORD = re.compile(r"\w+")
CHAIN = 2
#: Sets are partitioned so that those at least this alike are in one partition or in two neighbouring ones.
ALIKE = 0.8


def signatures(text: str, chain: int = CHAIN) -> np.ndarray:
    """Sorted hashes of the spot signatures of a text."""
    words = WORD.findall(text.lower())
    found, following = set(), ()
    for word in reversed(words):
        if word in COMMON:
            if len(following) == chain:
                found.add((word, *following))
        else:
            following = (word, *following[:chain - 1])
    if not found:
        found = {tuple(words[i:i + chain + 1]) for i in range(max(1, len(words) - chain))} if words else set()
    return np.unique(np.fromiter((xxhash.xxh32_intdigest(" ".join(s)) for s in found), np.uint32, len(found)))


def size_partition(size: int, alike: float = ALIKE) -> int:
    """Number of the partition for sets of ``size``; likeness ``alike`` reaches to the next one at most."""
    return 0 if not size else 1 + int(math.log(size) / -math.log(alike))


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard likeness of two sorted sets; 0 without a comparison where their sizes rule out ``at_least``."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if at_least and abs(size_partition(len(a), at_least) - size_partition(len(b), at_least)) > 1:
        return 0.0
    if min(len(a), len(b)) / max(len(a), len(b)) < at_least:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def fingerprint(found: np.ndarray) -> str:
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows in runs, each followed by the next in descending order of id (after the last comes the first).

    The result has ``run``, ``id`` and ``text`` and is sorted within its partitions; each run ends with a
    row marked ``ahead``, the first of the next run, so that neighbours can be compared in one pass. Texts are
    shuffled once. Runs are cut at quantiles of the id; the driver holds one row for each. Rows without an
    id come last, and rows with equal ids are ordered by the hash of their text.
    """
    spark = docs.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("id", [i / runs for i in range(1, runs)], 100 * runs)).first()[0] if runs > 1 else None
    key = F.coalesce("id", F.lit(-(1 << 63)))

    def run_of(key: Column) -> Column:
        above = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
        return F.size(F.filter(above, lambda c: c >= key))

    placed = rows.select(key.alias("key"), "id", "text", run_of(key).alias("run"))
    firsts = [(r.key, r.run) for r in placed.groupBy("run").agg(F.max("key").alias("key")).orderBy("run").collect()]
    before = [(k, firsts[i - 1][1]) for i, (k, _) in enumerate(firsts)]
    ahead = F.broadcast(spark.createDataFrame(before, "first long, before int"))  # a row for each run
    both = placed.join(ahead, F.col("key") == F.col("first"), "left").select(
        "key", "id", "text", F.explode(F.when(F.col("before").isNull(), F.array(F.struct("run", F.lit(False).alias("ahead"))))
                                       .otherwise(F.array(F.struct("run", F.lit(False).alias("ahead")),
                                                          F.struct(F.col("before").alias("run"), F.lit(True).alias("ahead")))))
        .alias("at")).select("at.run", "at.ahead", "key", "id", "text")
    return both.repartitionById(runs, F.col("run")).sortWithinPartitions(
        "run", "ahead", F.desc("key"), F.xxhash64("text")).select("run", "ahead", "id", "text")


def pairs_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """Id, text and next text of each row that :func:`with_next` has placed."""
    open_run, last = None, None
    for batch in slices(batches, 128):
        for run, ahead, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if run == open_run and last is not None:
                yield *last, text
            open_run, last = run, None if ahead else (key, text)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, with their likeness.

    The edited text ends with the beginning of the next document instead of its own second half.
    It shows how a fingerprint follows the part of a text that is kept.
    """

    def compare(batches):
        names = ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "size_partition"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32()]
        rows, own = [], None
        for key, text, following in pairs_with_next(batches):
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            here = own[1] if own and own[0] == text else signatures(text)
            own = (following, signatures(following))  # the next row's own fingerprint
            there = signatures(edited)
            rows.append((key, len(text), edited, fingerprint(here), fingerprint(there), likeness(here, there),
                         likeness(here, own[1]), size_partition(len(here))))
            if len(rows) == 128:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    return with_next(docs, id_col, text_col).mapInArrow(
        compare, "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, size_partition int").withColumnRenamed("id", id_col)


def alike_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_least: float = ALIKE) -> DataFrame:
    """Per document: ``id_col`` and ``n_alike``, the number of others with a fingerprint at least ``at_least`` alike.

    ``at_least`` lies between 0 and 1. Equal fingerprints are compared as one. Two others are compared if they are in
    one partition by size or in neighbouring ones and share one of their rarest signatures: of those, each set has so
    many that two sets without a common one can't be alike enough.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def sign(batches):
        for batch in slices(batches):
            found = [signatures(t) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f.view(np.int32) for f in found], pa.list_(pa.int32())),
                 pa.array([size_partition(len(f), at_least) for f in found], pa.int32())], names=["id", "signatures", "part"])

    def compare(batches):
        for batch in batches:
            left, right = ([np.array(x, np.int32) for x in batch.column(c).to_pylist()] for c in ("left", "right"))
            alike = pa.array([likeness(a, b, at_least) >= at_least for a, b in zip(left, right, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    kind = source.schema["id"].dataType.simpleString()
    stored = (source.mapInArrow(sign, f"id {kind}, signatures array<int>, part int")
              .withColumn("set_id", F.xxhash64("signatures")).checkpoint())
    copies = stored.groupBy("set_id").agg(F.count("*").alias("copies"))
    sets = stored.select("set_id", "signatures", "part").dropDuplicates(["set_id"])
    each = sets.select("set_id", "part", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    rarest = Window.partitionBy("set_id").orderBy("n", "signature")
    needed = F.ceil(F.col("size") * at_least - 1e-6)  # common signatures; the slack is for rounding
    heads = (each.join(each.groupBy("signature").agg(F.count("*").alias("n")), "signature")
             .withColumn("place", F.row_number().over(rarest)).where((F.col("place") <= F.col("size") - needed + 1) & (F.col("n") > 1))
             .select("signature", "part", "set_id", "size").checkpoint())
    own = heads.withColumnsRenamed({"set_id": "a", "size": "a_size"})
    near = heads.select("signature", F.col("part").alias("home"), F.explode(F.array("part", F.col("part") + 1)).alias("part"),
                        F.col("set_id").alias("b"), F.col("size").alias("b_size"))
    pairs = (own.join(near, ["signature", "part"]).where("home < part or a < b")
             .where(F.least("a_size", "b_size") / F.greatest("a_size", "b_size") >= at_least).select("a", "b").distinct())
    links = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("signatures").alias("left")), "a")
             .join(sets.select(F.col("set_id").alias("b"), F.col("signatures").alias("right")), "b")
             .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")
             .select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link"))
             .select(F.col("link.a").alias("one"), F.col("link.b").alias("set_id")))
    others = links.join(copies, "set_id").groupBy(F.col("one").alias("set_id")).agg(F.sum("copies").alias("others"))
    counts = copies.join(others, "set_id", "left").select(
        "set_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_alike"))
    return stored.select(F.col("id").alias(id_col), "set_id").join(counts, "set_id").select(id_col, "n_alike")


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they and the next document's are."""
    return fingerprint_edits(documents(spark, tables_dir)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next", "size_partition")
