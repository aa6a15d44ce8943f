"""Per-key ordered scans that stay balanced when one key holds much of the data.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one task.
For keys with more than ``rows_per_bucket`` rows, the rows are cut into ranges of
the order column; each range is scanned in its own task, and the last row of the
previous range is joined in for the first row of each range. Only hot keys pay
for the extra step; when no key is hot, the plan is the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.sizing import sized_broadcast

DEFAULT_ROWS_PER_BUCKET = 2_000_000


def _hot_keys(df: DataFrame, keys: Sequence[str], order: str, rows_per_bucket: int):
    stats = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi"))
        .where(F.col("_n") > rows_per_bucket)
        .withColumn("_nb", F.ceil(F.col("_n") / F.lit(rows_per_bucket)))
    )
    hot_count = stats.count()
    return stats, hot_count


def assign_buckets(df: DataFrame, keys: Sequence[str], order: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[DataFrame, bool]:
    """Add ``_bucket``: 0 for ordinary keys, an order-range number for hot keys.

    Buckets of one key never overlap in ``order``, and higher buckets hold higher
    values. Returns the frame and whether any key was hot.
    """
    stats, hot_count = _hot_keys(df, keys, order, rows_per_bucket)
    if hot_count == 0:
        return df.withColumn("_bucket", F.lit(0).cast("bigint")), False
    hot = sized_broadcast(stats.select(*keys, "_lo", "_hi", "_nb"))
    width = (F.col("_hi").cast("double") - F.col("_lo").cast("double") + 1.0) / F.col("_nb")
    bucket = F.floor((F.col(order).cast("double") - F.col("_lo").cast("double")) / width)
    out = df.join(hot, list(keys), "left").withColumn(
        "_bucket", F.coalesce(F.least(bucket, F.col("_nb") - 1), F.lit(0)).cast("bigint"))
    return out.drop("_lo", "_hi", "_nb"), True


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                  prefix: str = "prev_",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each row, the values of ``cols`` (and ``order``) on the row just before
    it in ``order`` within ``keys``, as ``prefix + name``; null on a key's first row.
    """
    carried = [order] + [c for c in cols if c != order]
    bucketed, any_hot = assign_buckets(df, keys, order, rows_per_bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    local = bucketed
    for c in carried:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    if not any_hot:
        return local.drop("_bucket")
    # Last row of every bucket of a hot key, then shifted to the next bucket.
    last = bucketed.where(F.col("_bucket") >= 0).groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    boundary = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry")).where(
        F.col("_carry").isNotNull())
    joined = local.join(boundary, list(keys) + ["_bucket"], "left").withColumn(
        "_first", F.col(prefix + order).isNull())
    first = F.col("_first")
    for c in carried:
        joined = joined.withColumn(
            prefix + c, F.when(first, F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return joined.drop("_bucket", "_carry", "_first")
