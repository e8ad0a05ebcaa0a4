"""Quality rules whose thresholds follow the corpus.

Fixed cutoffs suit one language and one kind of site. Here each rule compares
a ratio of a document (symbols per word, repeated words, ...) with limits read
from quantile sketches of that ratio, one sketch for each language and source.
Sketches are merged upwards, to the language and to the whole corpus, and the
limits of a group are drawn towards those of the next wider one, the more so the
fewer documents it has. The limits are then joined to the documents by language and source.

Everything is built-in DataFrame functions; no Python runs on the executors.
NULL languages and sources are groups of their own, a NULL text has no words,
and repeated rows are judged alike. A document without enough words fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.batches import WORD_SPACE, documents, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Ratio: (sides with a limit, least distance of a limit from the median).
RATIOS = {
    "word_length": ("both", 1.5),
    "symbol_ratio": ("upper", 0.1),
    "dup_line_ratio": ("upper", 0.5),
    "repeat_ratio": ("upper", 0.45),
}
#: A limit lies this many times the distance between the median and the outer quantile from the median.
REACH = 4.0
OUTER = 0.8
#: The next wider group counts as much as this many documents of the group itself.
WIDER_DOCUMENTS = 200


def _repeated_words(hashes: str) -> Column:
    """Words in three-word windows that occur at least twice; ``hashes``: a column of word hashes.

    Windows are sorted by hash with their positions, so equal ones are neighbours; each repeated
    window then adds the words that the one before it has not covered.
    """
    windows = F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
                          lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def within(values, use):  # names an intermediate array within one expression
        return F.get(F.transform(F.array(values), use), F.lit(0))

    def covered(at):
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(placed):
        same = F.filter(placed, lambda x, i: (x["h"] == F.get(placed, i + 1)["h"])
                        | ((i > 0) & (x["h"] == F.get(placed, i - 1)["h"])))
        return within(F.sort_array(same["at"]), covered)

    def count(w):
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            within(F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), repeated))

    return within(windows, count)


def text_counts(docs: DataFrame, *keep: str, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and, per document, the counts that the rules are built on.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words in
    repeated three-word windows), all of the whole text.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    split = docs.select(*keep, text.alias("_text"), words(text).alias("_words"))
    hashed = split.select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
                          F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(WORD_SPACE)) != "").alias("_lines"))

    plain = F.col("_text")
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    return hashed.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(plain)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("_hashes").alias("n_repeat_words"),
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    def per(value, total):
        return F.coalesce(F.try_divide(F.col(value).cast("double"), F.col(total)), F.lit(0.0))

    return counts.select(
        "*", per("word_chars", "n_words").alias("word_length"), per("n_symbols", "n_words").alias("symbol_ratio"),
        per("n_dup_lines", "n_lines").alias("dup_line_ratio"), per("n_repeat_words", "n_words").alias("repeat_ratio"))


def _own_limits() -> list[Column]:
    """``high_<ratio>`` and ``low_<ratio>`` by the sketches of one group alone."""
    columns = []
    for ratio, (sides, least) in RATIOS.items():
        below, middle, above = [F.kll_sketch_get_quantile_double(F.col(ratio), F.lit(rank)) for rank in (1 - OUTER, 0.5, OUTER)]
        high = middle + F.greatest(REACH * (above - middle), F.lit(least))
        low = middle - F.greatest(REACH * (middle - below), F.lit(least)) if sides == "both" else F.lit(float("-inf"))
        columns += [high.alias(f"high_{ratio}"), low.alias(f"low_{ratio}")]
    return columns


def group_limits(ratios: DataFrame, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """One row per group with ``low_<ratio>`` and ``high_<ratio>``, from merged quantile sketches."""
    outer, inner = by
    sketches = ratios.groupBy(*by).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS])

    def merged(*keys):
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATIOS])

    def limits(frame, level):
        return frame.select(*[F.col(k).alias(f"{level}_{k}") for k in by if k in frame.columns],
                            F.struct("n", *_own_limits()).alias(level))

    wide = (limits(sketches, "own").join(limits(merged(outer), "mid"), F.col(f"own_{outer}").eqNullSafe(F.col(f"mid_{outer}")))
            .crossJoin(F.broadcast(limits(merged(), "all"))))  # a single row

    def drawn(level, limit, wider):
        share = F.col(level)["n"] / (F.col(level)["n"] + WIDER_DOCUMENTS)
        return share * F.col(level)[limit] + (1 - share) * wider

    names = [f"{side}_{ratio}" for ratio in RATIOS for side in ("high", "low")]
    return wide.select(*[F.col(f"own_{k}").alias(k) for k in by],
                       *[drawn("own", name, drawn("mid", name, F.col("all")[name])).alias(name) for name in names])


def judge(docs: DataFrame, *keep: str, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Counts, ratios, ``base_failed`` and ``kept`` of every document, with the columns ``keep``.

    The counts are stored once in the checkpoint folder, as both the sketches and the verdicts
    read them. Only documents that pass the fixed floor (enough words, not mostly repetition)
    enter the sketches.
    """
    counts = with_ratios(text_counts(docs, *dict.fromkeys([*keep, *by])))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed).checkpoint()
    limits = group_limits(counts.where("not base_failed"), by).select(
        *[F.col(k).alias(f"_{k}") for k in by], "*").drop(*by)
    joined = counts.join(limits, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in by], "left")
    inside = F.lit(True)
    for ratio in RATIOS:
        inside = inside & F.col(ratio).between(F.col(f"low_{ratio}"), F.col(f"high_{ratio}"))
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop(*[f"_{k}" for k in by])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the counts, whether it fails the fixed floor, and whether it is kept."""
    return judge(documents(spark, tables_dir), "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *RATIOS)
