"""Aggregate expressions with exact 64-bit overflow checks.

``sum`` of bigint wraps silently when ANSI mode is off; these helpers fail the
job instead, whatever the session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_sum(c: Column | str, label: str) -> Column:
    """Sum of non-null bigints; raises on overflow. Null only for an all-null group."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) > 0, F.coalesce(
        F.try_sum(c), F.raise_error(F.lit(f"bigint overflow in sum of {label}"))))


def checked_add(a: Column | str, b: Column | str, label: str) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.when(a.isNotNull() & b.isNotNull(), F.coalesce(
        F.try_add(a, b), F.raise_error(F.lit(f"bigint overflow in {label}"))))
