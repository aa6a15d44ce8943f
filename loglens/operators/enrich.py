"""Map-side enrichment from a small dimension table.

The dimension is reduced to one row per key with the number of rows that carry
the key, so ambiguous keys can be told apart from unknown ones. It is broadcast
only after its size is measured (one aggregate: the bytes of its string columns
plus eight bytes for every other value) and found below ``max_bytes``; a larger
dimension falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.sizing import MAX_BROADCAST_BYTES, sized_broadcast



def keyed_dimension(dim: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per key: ``_copies`` (rows carrying the key) and the attributes of
    a key carried by exactly one row (null for ambiguous keys)."""
    return dim.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.when(F.count(F.lit(1)) == 1, F.first(a)).alias(a) for a in attrs])


def lookup(facts: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str],
           max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Every fact row with ``_copies`` (null when the key is unknown) and the
    attributes of its single matching dimension row."""
    keyed = sized_broadcast(keyed_dimension(dim, key, attrs), max_bytes)
    return facts.join(keyed, key, "left")


def enrich(facts: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str],
           on_missing: str = "drop", max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Facts joined with their single matching dimension row.

    ``on_missing``: 'drop' leaves out facts with an unknown or ambiguous key,
    'null' keeps them with null attributes, 'error' fails the job on the first one.
    """
    joined = lookup(facts, dim, key, attrs, max_bytes)
    matched = F.col("_copies") == 1
    if on_missing == "drop":
        joined = joined.where(matched)
    elif on_missing == "error":
        joined = joined.where(F.when(matched, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("no single dimension row for key "), F.col(key).cast("string")))).isNotNull())
    elif on_missing != "null":
        raise ValueError(f"on_missing must be 'drop', 'null' or 'error', not {on_missing!r}")
    return joined.drop("_copies")


def lookup_misses(facts: DataFrame, dim: DataFrame, key: str,
                  max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Facts whose key matches no dimension row ('unknown') or several ('ambiguous'),
    with ``reason``."""
    joined = lookup(facts, dim, key, [], max_bytes)
    reason = F.when(F.col("_copies").isNull(), F.lit("unknown")).when(
        F.col("_copies") > 1, F.lit("ambiguous"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_copies")
