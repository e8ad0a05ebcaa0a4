"""Quality classifier with hierarchical empirical Bayes.

Two logistic models give the evidence of a document itself: one for poor
quality, from measures of its form, and one for toxic content, from the words
and word beginnings that set labelled toxic documents apart. Sites add what their other documents
tell: the mean probability of rejection of a host is shrunk toward that of the
corpus, and that of a path toward its host's, the more so the fewer documents
there are. How strongly follows from how much hosts and paths really differ. A
document is rejected if its own evidence and its path's rate together speak for it.

The models are fitted on at most ``MAX_LABELLED`` labelled documents, chosen by a hash of
their id. Their words are stored in the checkpoint folder and counted by grouped aggregation, as are the
rates of all documents; the driver gets a short row for each text of the fit, however long that text is.
Labels that are NULL count as good; without labelled documents of both kinds a model has no
evidence. NULL texts have no words, NULL hosts and paths are groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.batches import documents, slices, texts
from marthouse.llm.shingles import mixed, word_hashes

MAX_LABELLED = 10_000
#: Words of the toxicity model: at most so many, each in so many toxic documents and so many deviations apart.
MAX_WORDS, MIN_TOXIC, MIN_DEVIATIONS = 256, 5, 5.0
#: Least and greatest weight of a prior, in documents.
WEAKEST, STRONGEST = 5.0, 10_000.0

_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>=_~^@\\", "!?", ".,;:", "\n"]


def form(batch: list[str], hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Measures of form, a row per text: kinds of characters and repeated words, by word; lengths."""
    rows, ends = [], np.cumsum(counts)
    for text, end, n in zip(batch, ends, counts, strict=True):
        own = hashes[end - n:end]
        histogram = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
        kinds = [histogram[np.frombuffer(k.encode(), np.uint8)].sum() / max(1, n) for k in _KINDS]
        neighbours = np.count_nonzero(own[1:] == own[:-1]) / max(1, n)
        distinct = np.log((1 + len(np.unique(own))) / (1 + n))
        rows.append([*kinds, neighbours, distinct, np.log1p(n), len(text) / max(1, n)])
    return np.array(rows, float).reshape(len(batch), len(_KINDS) + 4)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant last, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


#: Punctuation of ASCII, which parts words here.
_MARKS = {i: " " for i in range(128) if not chr(i).isalnum()}
#: Words with many endings are also known by their first bytes.
PREFIXES = (None, 4, 5)
#: Words are known by hashes of so many bits.
BITS = 22


def vocabulary(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Short hashes of the words and word beginnings of each text, regardless of case, with the text's number first."""
    plain = [t.lower().translate(_MARKS) for t in batch]
    each = [(np.repeat(np.arange(len(batch)), counts), (mixed(hashes + np.uint64(prefix or 0)) >> np.uint64(64 - BITS)).astype(np.uint32))
            for prefix in PREFIXES for hashes, counts in [word_hashes(plain, prefix)]]
    return np.concatenate([o for o, _ in each]), np.concatenate([h for _, h in each])


def presence(words: np.ndarray, owner: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Which of ``words`` (sorted) each text has: a row per text, a column per word."""
    grid = np.zeros((rows, len(words)), bool)
    if len(words):
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        hit = words[at] == hashes
        grid[owner[hit], at[hit]] = True
    return grid


class Model:
    """Log-odds of poor quality and of toxic content, from measures of form and from which of ``words`` a text has."""

    def __init__(self, measures: np.ndarray, poor: np.ndarray, words: np.ndarray, present: np.ndarray, toxic: np.ndarray):
        self.center, self.scale = (measures.mean(0), measures.std(0) + 1e-6) if len(poor) else (0.0, 1.0)
        self.poor = logistic(self._scaled(measures), poor) if 0 < poor.sum() < len(poor) else None
        self.words = words
        self.toxic = logistic(present, toxic, ridge=0.02) if 0 < toxic.sum() < len(toxic) else None

    def _scaled(self, measures):
        return np.clip((measures - self.center) / self.scale, -10, 10)

    def log_odds(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        none = np.full(len(batch), -30.0)
        poor = self._scaled(form(batch, *word_hashes(batch))) @ self.poor[:-1] + self.poor[-1] if self.poor is not None else none
        toxic = presence(self.words, *vocabulary(batch), len(batch)) @ self.toxic[:-1] + self.toxic[-1] if self.toxic is not None else none
        return np.clip(poor, -30, 30), np.clip(toxic, -30, 30)


def telling_words(seen: DataFrame) -> np.ndarray:
    """The words that set toxic documents apart most, sorted; ``seen`` has ``words`` (distinct) and ``toxic``."""
    n, m = seen.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not (n and m):
        return np.zeros(0, np.int64)
    counts = seen.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("toxic").cast("double").alias("bad"), F.count_if(~F.col("toxic")).cast("double").alias("good"))
    rate = (F.col("bad") + F.col("good")) / float(n + m)
    apart = (F.col("bad") / float(n) - F.col("good") / float(m)) / F.sqrt(rate * (1 - rate) * (1 / n + 1 / m) + 1e-12)
    best = (counts.where(F.col("bad") >= MIN_TOXIC).withColumn("apart", apart).where(F.col("apart") > MIN_DEVIATIONS)
            .orderBy(F.desc("apart"), "word").limit(MAX_WORDS))
    return np.array(sorted(r.word for r in best.select("word").collect()), np.int64)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit both models on the labelled documents (``quality`` and ``toxic`` are 0 or 1)."""
    chosen = (labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED)
              .select(F.col(id_col).alias("_id"), (F.coalesce("quality", F.lit(1)) == 0).alias("poor"),
                      (F.coalesce("toxic", F.lit(0)) == 1).alias("toxic")))
    sample = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("text")).join(
        F.broadcast(chosen), "_id").select("text", "poor", "toxic")  # at most MAX_LABELLED rows

    def measure(batches):
        for batch in slices(batches):
            own = texts(batch)
            rows = form(own, *word_hashes(own))
            owner, hashes = vocabulary(own)
            own_words = np.unique((owner.astype(np.int64) << BITS) | hashes)
            ends = np.searchsorted(own_words >> BITS, np.arange(len(own) + 1))
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own_words & ((1 << BITS) - 1), pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), words,
                                              batch.column("poor"), batch.column("toxic")], names=["form", "words", "poor", "toxic"])

    seen = sample.mapInArrow(measure, "form binary, words array<int>, poor boolean, toxic boolean").checkpoint()
    words = telling_words(seen)

    def mark(batches):
        for batch in slices(batches):
            lists = batch.column("words")
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            bits = np.packbits(presence(words, owner, lists.flatten().to_numpy(), batch.num_rows), axis=1)
            yield batch.set_column(1, "present", pa.array([b.tobytes() for b in bits], pa.binary()))

    table = seen.mapInArrow(mark, "form binary, present binary, poor boolean, toxic boolean").toArrow()
    n = table.num_rows
    measures = np.frombuffer(b"".join(table["form"].to_pylist()), float).reshape(n, len(_KINDS) + 4)
    bits = np.frombuffer(b"".join(table["present"].to_pylist()), np.uint8).reshape(n, -(-len(words) // 8))
    return Model(measures, np.array(table["poor"].to_pylist(), float), words,
                 np.unpackbits(bits, axis=1, count=len(words)), np.array(table["toxic"].to_pylist(), float))


def _strength(groups: DataFrame, mean: Column) -> Column:
    """Weight of a prior in documents, from how far the group rates ``p / n`` lie from ``mean`` beyond chance."""
    rate, chance = F.col("p") / F.col("n"), F.col("v") / (F.col("n") * F.col("n"))
    between = F.sum(F.col("n") * ((rate - mean) * (rate - mean) - chance)) / F.sum("n")
    within = F.sum("v") / F.sum("n")
    return F.least(F.greatest(F.coalesce(F.try_divide(within, F.greatest(between, F.lit(0.0))), F.lit(STRONGEST)),
                              F.lit(WEAKEST)), F.lit(STRONGEST))


def site_rates(scored: DataFrame) -> DataFrame:
    """``host``, ``path``, ``shift``: what a path adds to the log-odds of its documents."""
    def sums(frame, *keys):
        return frame.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "p", "v")])

    each = scored.select("host", "path", F.lit(1.0).alias("n"), "p", F.lit(0.25).alias("v"))
    paths = sums(each, "host", "path")
    hosts = sums(paths, "host")
    overall = hosts.agg((F.sum("p") / F.sum("n")).alias("mean"))
    hosts = hosts.crossJoin(F.broadcast(overall))  # one row
    host_prior = hosts.agg(_strength(hosts, F.col("mean")).alias("k"))
    hosts = hosts.crossJoin(F.broadcast(host_prior)).select(
        F.col("host").alias("_host"), "mean", ((F.col("p") + F.col("k") * F.col("mean")) / (F.col("n") + F.col("k"))).alias("host_rate"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    path_prior = paths.agg(_strength(paths, F.col("host_rate")).alias("k"))
    rate = (F.col("p") + F.col("k") * F.col("host_rate")) / (F.col("n") + F.col("k"))

    def logit(p):
        bounded = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
        return F.ln(bounded / (1 - bounded))

    return paths.crossJoin(F.broadcast(path_prior)).select("host", "path", rate.alias("path_rate"),
                                                           (logit(rate) - logit(F.col("mean"))).alias("shift"))


def classify(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id",
             text_col: str = "text", key_col: str | None = None) -> DataFrame:
    """Per document: ``id_col``, ``kept``, ``score`` (log-odds of rejection), ``path_rate`` and its own evidence.

    Where ids repeat, ``key_col`` names a column that tells the rows apart; the result has it instead of ``id_col``.
    """
    key_col = key_col or id_col
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id_col, text_col))  # a few hundred weights
    source = docs.select(docs[key_col].alias("id"), host.alias("host"), path.alias("path"), docs[text_col].cast("string").alias("text"))

    def score(batches):
        for batch in slices(batches):
            poor, toxic = model.value.log_odds(texts(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(poor), pa.array(toxic)],
                                             names=["id", "host", "path", "poor", "toxic"])

    kinds = ", ".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in ("id", "host", "path"))
    worst = F.greatest("poor", "toxic")
    scored = (source.mapInArrow(score, f"{kinds}, poor double, toxic double")
              .withColumn("p", 1 / (1 + F.exp(-worst))).checkpoint())
    rates = site_rates(scored).select(F.col("host").alias("_host"), F.col("path").alias("_path"), "path_rate", "shift")
    total = worst + F.col("shift")
    return (scored.join(rates, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
            .select(F.col("id").alias(key_col), (total < 0).alias("kept"), total.alias("score"), "path_rate",
                    F.col("poor").alias("poor_evidence"), F.col("toxic").alias("toxic_evidence")))


def classifier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence, score and verdict for every document; sources are hosts and languages their paths."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return classify(documents(spark, tables_dir), labels, F.col("source"), F.col("lang"))
