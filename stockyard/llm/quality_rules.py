"""Quality rules with thresholds that adapt to each language and source.

Fixed cutoffs suit one corpus and one language.  Here the measures of all texts
are summarised in mergeable quantile sketches, one per language and source, and
a text is judged by how far it lies outside what its own group shows.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.words import WHITE
from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
#: Shares that adaptive thresholds limit, with the least distance from the median that counts as unusual.
LEAST_DISTANCE = {"symbol_share": 0.05, "capital_share": 0.15, "mark_share": 0.08, "dup_line_share": 0.5}
#: Distances beyond the median, in interquartile ranges, that a text may have.
RANGES = 4.0
#: Groups with fewer texts are judged by their language.
MIN_GROUP = 200


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute an array once and use it several times in one expression."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _let(ordered, lambda s: F.filter(F.transform(s, lambda x, i: F.when((F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["i"])), lambda p: p.isNotNull()))
    covered = _let(F.sort_array(repeated), lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated passages of every whole text."""
    text = F.coalesce("text", F.lit(""))
    away = lambda t, chars: F.char_length(t) - F.char_length(F.translate(t, chars, ""))
    lines = F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    cut = docs.select("doc_id", "lang", "source", text.alias("t"))
    cut = cut.select(
        "doc_id", "lang", "source", F.array_remove(F.split("t", "[ \t-\r]+"), "").alias("w"), lines.alias("lines"),
        F.char_length(F.translate("t", WHITE, "")).cast("long").alias("word_chars"), away(F.col("t"), SYMBOLS).cast("long").alias("n_symbols"),
        away(F.col("t"), CAPITALS).alias("capitals"), away(F.col("t"), "!?").alias("marks"),
    )
    hashed = cut.withColumn("h", F.transform("w", lambda x: F.xxhash64(x)))
    count = F.size("h")
    windows = F.when(count >= WINDOW, F.transform(F.sequence(F.lit(0), F.greatest(count - WINDOW, F.lit(0))), lambda i: F.xxhash64(*(F.get(F.col("h"), i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<bigint>"))
    measured = hashed.select(
        "doc_id", "lang", "source", count.cast("long").alias("n_words"), "word_chars", "n_symbols", "capitals", "marks",
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("windows"),
    )
    return measured.withColumn("n_repeat_words", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows"))).otherwise(F.lit(0).cast("long"))).drop("windows")


def _limits(sketches: DataFrame) -> DataFrame:
    """Upper limits from a group's sketches: the median and some interquartile ranges, or the least distance if larger."""
    at = lambda m, q: F.kll_sketch_get_quantile_double(f"{m}_sketch", F.lit(q))
    return sketches.select(
        *(c for c in sketches.columns if not c.endswith("_sketch")),
        *((at(m, 0.5) + F.greatest(RANGES * (at(m, 0.75) - at(m, 0.25)), F.lit(least))).alias(f"{m}_limit") for m, least in LEAST_DISTANCE.items()),
    )


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every text by fixed base rules, then by the thresholds of its language and source.

    Reads ``doc_id, text, lang, source``; other columns are ignored.  Null text
    has no words and fails the base rules; a null language or source is a group
    of its own; repeated rows are judged each.  Returns one row per row, with
    the counts, ``base_failed``, ``kept`` and the names of adaptive rules broken.
    """
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    measures = text_measures(docs).select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"), share("capitals", "word_chars").alias("capital_share"),
        share("marks", "word_chars").alias("mark_share"), share("n_dup_lines", "n_lines").alias("dup_line_share"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"),
    )
    measures = cut_lineage(measures, "measures")
    groups = cut_lineage(measures.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(f"{m}_sketch") for m in LEAST_DISTANCE)), "sketches")
    own = _limits(groups.where(F.col("n") >= MIN_GROUP)).drop("n")
    wide = _limits(groups.groupBy("lang").agg(*(F.kll_merge_agg_double(f"{m}_sketch").alias(f"{m}_sketch") for m in LEAST_DISTANCE)))
    wide = wide.select(F.col("lang").alias("of"), *(F.col(f"{m}_limit").alias(f"{m}_wide") for m in LEAST_DISTANCE))
    own = own.withColumnsRenamed({"lang": "own_lang", "source": "own_source"})
    judged = measures.join(own, measures["lang"].eqNullSafe(own["own_lang"]) & measures["source"].eqNullSafe(own["own_source"]), "left").join(wide, F.col("lang").eqNullSafe(F.col("of")), "left")
    broken = F.array_compact(F.array(*(F.when(F.col(m) > F.coalesce(f"{m}_limit", f"{m}_wide"), F.lit(m)) for m in LEAST_DISTANCE)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"),
    )


def quality_rules_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on the documents table."""
    return quality_rules(read_table(spark, root, "documents"))
