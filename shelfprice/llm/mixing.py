"""Mixing sources to target weights, fitted word by word.

Each source gets a word budget. Whole passes over the source come first. What is
left of the budget is a subset sum: documents are counted by exact length, an even
share of every length is taken, and a bounded-knapsack search over the remaining
counts closes the gap. Documents of a length are picked in seeded order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import row_number_spread
from ..session import ship_package, staged
from .text_columns import n_words

# The knapsack search runs over gaps of at least so many words, and over longer ones where lengths are few.
SEARCHED_GAP = 1 << 16
# Gap times number of lengths in such a longer search: one bit each.
SEARCHED_BITS = 1 << 26


def knapsack(budget: int, counts: dict[int, int]) -> dict[int, int]:
    """How many items of each length add up to the budget, or to the most below it.

    Reachable sums are the bits of one integer; each step adds a bundle of equal
    lengths, so a length with n items takes log n steps.
    """
    full = (1 << (budget + 1)) - 1
    reach, steps = 1, []
    for length, n in sorted(counts.items(), reverse=True):
        bundle = 1
        while n > 0 and not reach >> budget & 1:
            k = min(bundle, n)
            if length * k <= budget:
                steps.append((reach, length, k))
                reach |= reach << length * k & full
            n, bundle = n - k, bundle * 2
    at, taken = reach.bit_length() - 1, {}
    for before, length, k in reversed(steps):
        if not before >> at & 1:
            at -= length * k
            taken[length] = taken.get(length, 0) + k
    return taken


def fit_budget(budget: int, counts: dict[int, int]) -> dict[int, int]:
    """Documents to take of each length so that their words come nearest the budget."""
    total = sum(length * n for length, n in counts.items())
    if budget >= total:
        return dict(counts)
    taken = {length: n * budget // total for length, n in counts.items()}
    gap = budget - sum(length * n for length, n in taken.items())
    searched = max(SEARCHED_GAP, SEARCHED_BITS // len(counts))
    for length in sorted(counts, reverse=True):
        more = min(counts[length] - taken[length], max(0, gap - searched // 2) // length)
        taken[length] += more
        gap -= more * length
    left = {x: counts[x] - taken[x] for x in counts}
    if gap > searched:
        # Every document left is longer than half the gap, or it would have been taken: at most one fits.
        longest = max((x for x in left if left[x] and x <= gap), default=None)
        more = {longest: 1} if longest else {}
    else:
        more = knapsack(gap, left)
    for length, n in more.items():
        taken[length] += n
    return taken


def source_targets(totals: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Word targets of the sources, from ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``max_repeats`` times its source's words; the excess goes to the others
    by weight. With sources in order of words per weight, the first that stays
    below its limit fixes the level for all that follow, so one ordered pass over
    the table of sources settles them all.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    ranked = totals.withColumn("weight", weight.cast("long")).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def rest(c: str) -> Column:
        return F.sum(c).over(all_rows) - F.coalesce(F.sum(c).over(earlier), F.lit(0))

    words_left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    levels = ranked.withColumn("level", words_left / rest("weight"))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    first = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (levels.withColumn("settled", first)
            .select("source", "source_size",
                    F.coalesce(F.col("settled") * F.col("weight"), F.col("limit").cast("double")).alias("target")))


def _fit_sources(groups: Iterator[pd.DataFrame]) -> pd.DataFrame:
    rows = groups
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int(target // size) if size else 0
    counts = {int(s): int(n) for s, n in zip(rows["size"], rows["n"]) if s}
    extra = fit_budget(round(target - passes * size), counts)
    return pd.DataFrame({"source_key": rows["source_key"], "size": rows["size"], "passes": passes,
                         "extra": [extra.get(int(s), 0) for s in rows["size"]]})


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: one row per input row.

    ``doc_id``, ``source``, ``text_key``, ``size`` (words), ``source_size``,
    ``target`` (its source's words in the mix), ``copies`` and ``taken`` (``size``
    times ``copies``). The mix has as many words as the input. Null texts have no
    words and are never taken; a null source is a source of its own. The choice
    depends on document ids, texts and the seed only, so reruns agree. One task fits one
    source, from its table of lengths: a few thousand rows, however many documents
    the source has.
    """
    ship_package(docs.sparkSession)
    rows = staged(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source_key"),
        F.xxhash64(F.col(text_col)).alias("text_key"), n_words(F.col(text_col)).alias("size")))
    lengths = staged(rows.groupBy("source", "source_key", "size").agg(F.count(F.lit(1)).alias("n")))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    plan = staged(lengths.join(targets, "source_key")).select("source_key", "size", "n", "source_size", "target")
    fitted = plan.groupBy("source_key").applyInPandas(
        _fit_sources, "source_key string, size long, passes int, extra long")
    plan = plan.join(fitted, ["source_key", "size"]).drop("n")
    order = [F.xxhash64("doc_id", "text_key", F.lit(seed)).asc(), F.col("doc_id").asc(), F.col("text_key").asc()]
    ranked = row_number_spread(rows, ["source_key", "size"], order, "nth")
    copies = F.when(F.col("size") > 0, F.col("passes") + (F.col("nth") <= F.col("extra")).cast("int")).otherwise(0)
    return (ranked.join(plan, ["source_key", "size"]).withColumn("copies", copies.cast("int"))
            .select("doc_id", "source", "text_key", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
