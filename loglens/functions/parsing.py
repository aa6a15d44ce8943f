"""Column expressions that parse delimited text records.

The records come from Java-era tools whose parsers split on a separator and drop
trailing empty fields, and read integers with ``Long.parseLong``: an optional sign
followed by decimal digits, nothing else (no spaces, no exponent). Spark's own
casts are more lenient (they trim spaces), so every number is checked against a
pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: an optional sign and decimal digits, anchored at the very end (\z, not $,
# which would also match before a final line terminator).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(col_(c), r"\r\z", "")


def split_dropping_trailing(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator, keeping inner empty fields and dropping
    trailing empty ones (``String.split`` semantics). ``sep`` is a literal."""
    esc = "\\" + sep if sep in ".|*+?()[]{}^$\\" else sep
    return F.split(F.regexp_replace(col_(c), f"(?:{esc})+\\z", ""), esc)


def split_dropping_empty(c: Column | str, sep: str) -> Column:
    """Split on a separator and remove every empty field (``StringUtils.split``)."""
    return F.array_remove(F.split(col_(c), sep), "")


def parse_long(c: Column | str) -> Column:
    """A decimal integer with optional sign within bigint range, else null."""
    c = col_(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """A decimal integer with optional sign within int range, else null."""
    c = col_(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def is_blank(c: Column | str) -> Column:
    """True for empty lines and lines of only spaces, tabs and carriage returns."""
    return col_(c).rlike(r"^[ \t\r]*\z")


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; other characters are kept as written."""
    return F.translate(col_(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parsed_columns(df, source_cols, new_cols):
    """``df`` restricted to ``source_cols`` plus ``new_cols``, with the new columns
    produced by a one-element generator.

    Catalyst pushes row filters below projections by substituting the projected
    expressions, so a filter on a parsed column would repeat the whole parse
    inside the filter. A filter on a generator's output cannot be pushed below
    the generator: the parse runs once per line, and the plan stays in one
    whole-stage-codegen stage. Filters on ``source_cols`` still reach the scan.
    """
    return df.select(*source_cols, F.inline(F.array(F.struct(*[F.col(c) for c in new_cols]))))
