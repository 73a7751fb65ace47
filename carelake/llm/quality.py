"""Quality rules whose thresholds follow each language and source.

Four signals of a document (symbols per word, characters per word, share of repeated
lines, share of capitals) are summed up in mergeable quantile sketches per language and
source. The sketches give the usual range of each signal there; a document far outside
a range is dropped. Groups too small to judge by use the merged sketch of their
language, then that of the whole table. Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.text import read_table, saved

WORD_GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SPREAD = 3.0
LEAST_GROUP = 50
# Per signal: the least distance from the usual range that counts as odd.
SIGNALS = {"symbols_per_word": 0.2, "chars_per_word": 1.5, "repeated_lines": 0.3, "capitals": 0.3}


def _count_chars(col: Column, chars: str) -> Column:
    return F.length(col) - F.length(F.translate(col, chars, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add word counts, symbols, repeated lines and words in repeated 5-word windows.

    A null text counts as empty. Window fingerprints are compared within one document,
    so nothing is shuffled; only documents that repeat a window sort theirs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.withColumn("_text", text).withColumn("_words", F.array_remove(F.split("_text", WORD_GAPS), ""))
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    gaps = " \t\n\x0b\f\r"
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(F.translate(x, gaps, "")) > 0)
    df = df.withColumn("_lines", lines).select(
        "*",
        F.length(F.translate("_text", gaps, "")).cast("long").alias("word_chars"),
        _count_chars(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        _count_chars(F.col("_text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
    )
    hashes = F.transform(F.col("_words"), lambda w: F.xxhash64(w))
    df = df.withColumn("_hashes", hashes)
    at = lambda i, k: F.get(F.col("_hashes"), i + k)
    windows = F.when(
        F.col("n_words") > WINDOW,
        F.transform(F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")), lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)])),
    )
    df = df.withColumn("_windows", windows)
    df = df.withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
    ordered = F.when(F.col("_repeats"), F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    df = df.withColumn("_sorted", ordered)
    same = lambda x, j: F.get(F.col("_sorted"), j)["h"].eqNullSafe(x["h"])
    starts = F.array_sort(F.transform(F.filter("_sorted", lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))
    df = df.withColumn("_starts", starts)
    # Words from one repeated window to the next count at most WINDOW each.
    covered = F.aggregate(
        F.transform("_starts", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), j + 1) - s, F.lit(WINDOW)))),
        F.lit(0),
        lambda a, b: a + b,
    )
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return df.drop("_text", "_words", "_lines", "_hashes", "_windows", "_repeats", "_sorted", "_starts")


def _signals(df: DataFrame) -> DataFrame:
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    return df.withColumns(
        {
            "symbols_per_word": F.col("n_symbols") / words,
            "chars_per_word": F.col("word_chars") / words,
            "repeated_lines": F.when(F.col("n_lines") > 0, F.col("n_dup_lines") / F.col("n_lines")),
            "capitals": F.when(F.col("word_chars") > 0, F.col("n_capitals") / F.col("word_chars")),
        }
    )


def usual_ranges(signals: DataFrame) -> DataFrame:
    """Lower and upper quartile of each signal, per language and source.

    Sketches are built once per language and source and merged upwards for groups
    with fewer than ``LEAST_GROUP`` documents.
    """
    sketches = signals.where("n_words > 0").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(s).alias(s) for s in SIGNALS]
    )
    sketches = saved(sketches, "quality")

    def quartiles(df: DataFrame, tag: str) -> list[Column]:
        return [F.kll_sketch_get_quantile_double(F.col(s), F.lit(q)).alias(f"{s}_{tag}{i}") for s in SIGNALS for i, q in enumerate((0.25, 0.75))]

    merged = [F.kll_merge_agg_double(s).alias(s) for s in SIGNALS]
    by_lang = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    by_lang = by_lang.select(F.col("lang").alias("_lang"), F.col("n").alias("_n"), *quartiles(by_lang, "b"))
    overall = sketches.agg(*merged)
    overall = overall.select(*quartiles(overall, "c"))
    own = sketches.select("lang", "source", "n", *quartiles(sketches, "a"))
    joined = own.join(by_lang, own["lang"].eqNullSafe(by_lang["_lang"])).join(F.broadcast(overall))
    pick = lambda s, i: (
        F.when(F.col("n") >= LEAST_GROUP, F.col(f"{s}_a{i}")).when(F.col("_n") >= LEAST_GROUP, F.col(f"{s}_b{i}")).otherwise(F.col(f"{s}_c{i}"))
    )
    return joined.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[pick(s, i).alias(f"{s}_{i}") for s in SIGNALS for i in (0, 1)]
    )


def judged(docs: DataFrame) -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. ``base_failed`` marks
    documents under ten words or with over a fifth of their words in repeated windows.
    Short documents vary more, so they may stand further outside a range. Null
    languages and sources form groups of their own; repeated rows are judged alike.
    """
    measured = saved(_signals(text_measures(docs.select("doc_id", "text", "lang", "source"))).drop("text"), "quality")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    ranges = usual_ranges(measured)
    rows = measured.join(ranges, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    slack = F.sqrt(1 + 50 / F.greatest(F.col("n_words"), F.lit(1)))

    def odd(s: str, least: float) -> Column:
        low, high = F.col(f"{s}_0"), F.col(f"{s}_1")
        room = F.greatest(SPREAD * (high - low), F.lit(least)) * slack
        return F.coalesce((F.col(s) > high + room) | (F.col(s) < low - room), F.lit(False))

    return rows.select(
        *measured.columns, base.alias("base_failed"), (~base & ~reduce(lambda a, b: a | b, [odd(s, x) for s, x in SIGNALS.items()])).alias("kept")
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by thresholds learned per language and source."""
    return judged(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *SIGNALS
    )
