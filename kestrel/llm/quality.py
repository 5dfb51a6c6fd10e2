"""Quality rules whose thresholds follow the corpus.

Documents are measured, the measures are summarised per language and source in
mergeable quantile sketches, and a document is dropped when a measure lies far
outside of what is usual there.  Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import count_of, let, runs, words
from kestrel.llm.staging import Staging, small_side

SYMBOLS = "#*$%&|<>"
# Measures with thresholds, each a share or a length, and the least distance from
# the median at which a value counts as unusual where documents hardly vary.
MEASURES = {"symbol_share": 0.05, "repeated_line_share": 0.2, "repeated_word_share": 0.1, "word_length": 3.0}
# A value is unusual from this many times the distance between median and upper
# quantile away.
SPREAD, UPPER = 4.0, 0.75
# The thresholds of a language count as much as those of so many documents of a group.
LANGUAGE_WEIGHT = 50
WINDOW = 8


def repeated_words(words_hashed: Column) -> Column:
    """Words inside of runs of ``WINDOW`` words that occur twice or more."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(ordered: Column) -> Column:
        """Where the runs begin that equal a neighbour in hash order."""
        equal = F.filter(ordered, lambda e, k: F.coalesce(F.get(ordered, k - 1)["h"] == e["h"], F.lit(False))
                         | F.coalesce(F.get(ordered, k + 1)["h"] == e["h"], F.lit(False)))
        return F.sort_array(F.transform(equal, lambda e: e["i"]))

    return let(runs(words_hashed, WINDOW), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(let(
            F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            lambda ordered: let(repeats(ordered), covered))))


def measures(text: Column) -> Column:
    """The counts that the rules use, as a struct.  All are 0 for NULL or empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(F.transform(words(text), lambda w: F.xxhash64(w)), lambda w: F.struct(
        F.size(w).alias("words"), repeated_words(w).alias("repeated")))
    symbols = F.when(text.rlike(r"[#*$%&|<>]"), count_of(text, SYMBOLS)).otherwise(0)
    line_counts = let(lines, lambda found: F.struct(
        F.size(found).alias("lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("repeated")))
    return let(F.struct(counts.alias("w"), line_counts.alias("l")), lambda c: F.struct(
        c["w"]["words"].cast("long").alias("n_words"),
        F.length(F.array_join(words(text), "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        c["l"]["lines"].cast("long").alias("n_lines"),
        c["l"]["repeated"].cast("long").alias("n_dup_lines"),
        c["w"]["repeated"].cast("long").alias("n_repeat_words")))


def _shares() -> dict[str, Column]:
    return {"symbol_share": F.try_divide("n_symbols", "word_chars"),
            "repeated_line_share": F.try_divide("n_dup_lines", "n_lines"),
            "repeated_word_share": F.try_divide("n_repeat_words", "n_words"),
            "word_length": F.try_divide("word_chars", "n_words")}


def thresholds(measured: DataFrame) -> DataFrame:
    """Upper limits of the measures per language and source, from quantile
    sketches of the documents that pass the fixed rules.  The fewer documents a
    group has, the closer its limits are to those of its language."""
    usable = measured.filter(~F.col("base_failed"))
    sketches = usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.kll_sketch_agg_double(F.coalesce(m, F.lit(0.0))).alias(m) for m in MEASURES])
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    joined = sketches.join(merged.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))
    limits = {}
    own = F.col("documents") / (F.col("documents") + LANGUAGE_WEIGHT)

    def limit(sketch: str, least: float) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, UPPER))
        return middle + F.greatest(F.lit(least), F.lit(SPREAD) * (upper - middle))

    for m, least in MEASURES.items():
        limits[f"max_{m}"] = own * limit(m, least) + (1 - own) * limit(f"all_{m}", least)
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                         *[c.alias(k) for k, c in limits.items()])


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``row`` (its columns, or those in ``carry``), its counts, ``base_failed``
    (under 20 words, or over 30 % of them repeated) and ``kept``.

    NULL and empty texts fail.  NULL languages and sources are groups of their
    own.  Repeated rows are judged alike; an empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "quality-rules")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"), F.col(text).alias("_text"),
                       F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"))
    # A generator keeps filters on the counts from being pushed below them, which
    # would compute them once for each use.
    measured = rows.select("row", "lang", "source", F.inline(F.array(measures(F.col("_text"))))).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    measured = staging.save(measured.withColumns(_shares()), "measured")
    limits = staging.save(thresholds(measured.drop("row")), "thresholds")
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.coalesce(m, F.lit(0.0)) <= F.col(f"max_{m}"))
    joined = measured.join(small_side(limits), F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))


def keep_good_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    return judge(docs, **columns).filter("kept").select("row.*")
