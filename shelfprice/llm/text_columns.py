"""Column expressions over whole texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the space and the five control characters that end words.
WORD = r"[^\x20\x09-\x0D]+"

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = tuple(line.split() for line in (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they",
    "der die das und zu den ist ein eine mit von im auf nicht sich auch es dem des",
    "le la les de et un une que en du au est pour dans par sur ne se il plus avec",
    "el y los las del con por para al lo como su que en la se",
))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]
