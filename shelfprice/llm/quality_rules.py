"""Quality rules over whole texts, compiled into Spark projections.

A table of thresholds says what share or mean each measure may have. The measures
are built-in column functions, so no Python runs and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_columns import FUNCTION_WORDS, let, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
STOP_WORDS = sorted({w for words_of in FUNCTION_WORDS for w in words_of})

# Measure, smallest and largest accepted value (null: no limit).
THRESHOLDS = (
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.1),
    ("exclamations_per_word", None, 0.3),
    ("stop_words_per_word", 0.01, None),
    ("repeated_line_share", None, 0.3),
)


def repeated_window_words(w: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the text.

    Windows are compared by a 64-bit hash. Only texts in which one repeats are
    sorted, so the cost stays near linear for texts of any length.
    """
    n = F.size(w)
    hashes = F.when(n >= window, F.transform(F.sequence(F.lit(1), n - (window - 1)),
                                             lambda i: F.xxhash64(F.slice(w, i, window))))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(window), F.get(starts, i + 1) - s))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: F.coalesce(x["hash"] == F.get(s, i - 1)["hash"], F.lit(False))
                     | F.coalesce(x["hash"] == F.get(s, i + 1)["hash"], F.lit(False))),
            lambda x: x["at"])))

    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(starts(h), covered)))
    return F.coalesce(repeated, F.lit(0)).cast("long")


def _accepted(thresholds) -> Column:
    """All rules of the table as one condition."""
    kept = F.lit(True)
    for measure, low, high in thresholds:
        if low is not None:
            kept = kept & (F.col(measure) >= low)
        if high is not None:
            kept = kept & (F.col(measure) <= high)
    return kept


def quality_rules(docs: DataFrame, text_col: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """Measure and judge every row: one column ``doc`` with the row, then the facts.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words``, the measures of the threshold
    table, ``base_failed`` (too short or too repetitive) and ``kept``. A null or
    empty text has no words and fails. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col(f"doc.`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.select(F.struct("*").alias("doc"))
        .select("doc", words(text).alias("w"), lines.alias("lines"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.regexp_count(text, F.lit("!")).alias("exclamations"))
        .select("doc", F.size("w").cast("long").alias("n_words"),
                F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"), "n_symbols",
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                repeated_window_words(F.col("w")).alias("n_repeat_words"), "exclamations",
                F.size("lines").alias("n_lines"),
                F.size(F.filter("w", lambda x: F.lower(x).isin(STOP_WORDS))).alias("stop_words"))
    )
    n = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (counted
            .withColumns({"mean_word_chars": F.col("word_chars") / n,
                          "symbols_per_word": F.col("n_symbols") / n,
                          "exclamations_per_word": F.col("exclamations") / n,
                          "stop_words_per_word": F.col("stop_words") / n,
                          "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
                          "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & _accepted(thresholds))
            .drop("exclamations", "stop_words", "n_lines"))


def accepted_documents(docs: DataFrame, text_col: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """The rows that the rules keep, with their own columns.

    A filter on the verdict alone would be moved below the measures and compute each
    of them again wherever the rules name it. A row number cannot be moved, so the
    condition on it holds the filter in its place.
    """
    judged = quality_rules(docs, text_col, thresholds).withColumn("row", F.monotonically_increasing_id())
    return judged.filter(F.col("kept") & (F.col("row") >= 0)).select("doc.*")
