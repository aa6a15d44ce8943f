"""Global ordering without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row into a single
partition. Here the rows are range-partitioned and sorted in parallel; each row's
place is its index within its sorted partition plus the number of rows in all
earlier partitions. The per-partition counts form a table with one row per
partition, so broadcasting it is bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(df: DataFrame, order: Sequence[Column | str],
                         name: str = "position", total: str | None = None) -> DataFrame:
    """Sort ``df`` globally by ``order`` and add the 1-based place as ``name``
    (bigint, no gaps or repeats). With ``total``, also add the row count.

    The sorted rows are persisted so the counts and the numbering read the same
    partitions; a lost block is recomputed from the same range bounds.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn("_gid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_gid", _LOCAL_BITS))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    local = F.col("_gid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + local + F.lit(1))
    if total:
        out = out.withColumnRenamed("_total", total)
    cols = [c for c in df.columns] + [name] + ([total] if total else [])
    return out.select(*cols).sortWithinPartitions(name)


def with_running_total(df: DataFrame, order: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows up to and with this one in ``order``.
    Rows equal in ``order`` share the total that includes them all.

    Ranges of rows are summed up in parallel, and each starts from the sum of the ranges before it.
    """
    ranges = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).persist(
        StorageLevel.MEMORY_AND_DISK)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    local = F.sum(value).over(Window.partitionBy("_part").orderBy(*order))
    return ranges.withColumn(name, local).join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col(name)).alias(name))


def with_group_position(df: DataFrame, group: str, order: Sequence[Column | str],
                        name: str = "position") -> DataFrame:
    """Like ``with_global_position``, with places from 1 within every ``group``. A group of any
    size spreads over tasks; only the place of its first row is joined back."""
    placed = with_global_position(df, [group, *order], name)
    firsts = placed.groupBy(F.col(group).alias("_group")).agg(F.min(name).alias("_first"))
    return placed.join(firsts, F.col(group).eqNullSafe(F.col("_group"))).select(
        *df.columns, (F.col(name) - F.col("_first") + 1).alias(name))


def top_n_per_group(df: DataFrame, n: int, group: Sequence[str],
                    order: Sequence[Column], name: str = "rank") -> DataFrame:
    """At most ``n`` rows per group in ``order``; ties do not extend ``n``.

    ``row_number`` with a ``<= n`` filter lets Spark insert a partial per-group
    limit before the shuffle, so a hot group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def secondary_sort(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = (),
                   name: str = "position") -> DataFrame:
    """All rows in one order: every column of ``keys`` descending, then
    ``tiebreak`` ascending, with the 1-based ``position``."""
    order = [F.desc(k) for k in keys] + [F.asc(t) for t in tiebreak]
    return with_global_position(df, order, name)
