"""Measured size checks for small tables that are about to be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s values: UTF-8 length of strings, eight bytes otherwise."""
    row = F.lit(0).cast("bigint")
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            row = row + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        else:
            row = row + F.lit(8)
    return int(df.agg(F.sum(row)).first()[0] or 0)


def sized_broadcast(small: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``small`` with a broadcast hint when its measured size is at most ``max_bytes``;
    otherwise unchanged, so the join falls back to a shuffle join."""
    return F.broadcast(small) if estimated_bytes(small) <= max_bytes else small
