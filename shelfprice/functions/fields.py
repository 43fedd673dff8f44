"""Column expressions for delimited feed lines: splitting, typing, footers.

Everything here is a plain Catalyst expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field wrapped in double quotes, with quotes inside written twice.
QUOTED_FIELD = r'^"(?:[^"]|"")*"$'
# An optionally signed integer, surrounding spaces allowed.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number: digits with an optional fraction, no thousands mark.
DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*$"
# Any number a validator accepts: decimal with optional fraction and exponent.
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
# A near-blank line: only spaces, NUL characters and the entity &#032;.
NEAR_BLANK_LINE = "^(?:&#032;|[ \\u0000])*$"
# The "last updated" footer word, with the accent optional or mis-decoded.
FOOTER_START = '(?iu)^"?(?:u|ú|Ãš)ltima'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_fields(text, delim: str = "|") -> Column:
    """Split on ``delim`` outside double quotes, keeping quotes and empty fields."""
    t = _col(text)
    d = "\\" + delim
    quoted = F.split(t, d + '(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.when(t.contains('"'), quoted).otherwise(F.split(t, d, -1))


def unquote(field: Column) -> Column:
    return F.when(
        field.rlike(QUOTED_FIELD),
        F.regexp_replace(F.regexp_extract(field, '^"(.*)"$', 1), '""', '"'),
    ).otherwise(field)


def split_fields(text, delim: str = "|") -> Column:
    """Fields of a delimited line with double-quote quoting removed."""
    t = _col(text)
    return (F.when(t.contains('"'), F.transform(raw_fields(t, delim), unquote))
            .otherwise(F.split(t, "\\" + delim, -1)))


def quoting_ok(text, delim: str = "|") -> Column:
    """False when a field holds a quote without being properly quoted."""
    t = _col(text)
    return ~t.contains('"') | F.forall(raw_fields(t, delim), lambda f: ~f.contains('"') | f.rlike(QUOTED_FIELD))


def field(fields: Column, pos: int) -> Column:
    """1-based field, null past the end."""
    return F.try_element_at(fields, F.lit(pos))


def null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def as_int(c: Column, kind: str = "int") -> Column:
    """Strict integer typing: null when empty or not a whole number in range."""
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast(kind))


def as_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal typing, rounded half up; null when not a plain number or too large."""
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def type_failed(raw: Column, typed: Column) -> Column:
    """True when a non-empty raw field did not type."""
    return typed.isNull() & raw.isNotNull() & (raw != "")


def is_near_blank(text) -> Column:
    return _col(text).rlike(NEAR_BLANK_LINE)


def is_footer_like(text) -> Column:
    t = _col(text)
    return ~t.rlike("[|;]") & t.rlike(FOOTER_START)


def is_blank_or_footer(text) -> Column:
    """Lines the loader ignores: near-blank lines and the 'last updated' trailer."""
    return is_near_blank(text) | is_footer_like(text)


def first_date_in(name) -> Column:
    """The first valid ``yyyy-MM-dd`` date written inside a string."""
    found = F.regexp_extract_all(_col(name), F.lit(r"(\d{4}-\d{2}-\d{2})"), 1)
    dates = F.transform(found, lambda s: F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("date"))
    return F.try_element_at(F.filter(dates, lambda d: d.isNotNull()), F.lit(1))


def merchant_id_in(name) -> Column:
    """The merchant number written after ``comercio-sepa-`` in a directory name."""
    digits = F.regexp_extract(_col(name), r"comercio-sepa-(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))
