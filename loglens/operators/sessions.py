"""Gap-based sessions per key, balanced for keys with very many events.

Events are first cut into (key, time bucket) groups, so a key active all month
is spread over many tasks. Inside a bucket, a new segment starts where the gap to
the previous event exceeds ``gap_ms``. A per-bucket summary (one row per key and
bucket) then decides whether a bucket's first segment continues the session open
at the end of the previous bucket, and which session start it inherits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.aggregates import checked_sum


def sessionize(events: DataFrame, key: str, t_ms: str, gap_ms: int,
               sums: Sequence[str] = (), bucket_ms: int = 3_600_000) -> DataFrame:
    """One row per session: ``key``, ``session_start_ms``, ``session_end_ms``,
    ``lines`` and the sum of each column in ``sums``. Repeated events count."""
    e = events.select(key, t_ms, *sums).withColumn(
        "_b", (F.col(t_ms) - F.pmod(F.col(t_ms), F.lit(bucket_ms))))
    w = Window.partitionBy(key, "_b").orderBy(t_ms)
    prev = F.lag(t_ms).over(w)
    starts = F.when(prev.isNull() | ((F.col(t_ms) - prev) > gap_ms), 1).otherwise(0)
    seg = e.withColumn("_start", starts).withColumn(
        "_seg", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    segments = seg.groupBy(key, "_b", "_seg").agg(
        F.min(t_ms).alias("_smin"), F.max(t_ms).alias("_smax"),
        F.count(F.lit(1)).alias("lines"),
        *[checked_sum(c, c).alias(c) for c in sums])
    buckets = segments.groupBy(key, "_b").agg(
        F.min("_smin").alias("_bmin"), F.max("_smax").alias("_bmax"),
        F.max("_seg").alias("_nseg"),
        F.max_by("_smin", "_seg").alias("_last_seg_start"))
    wb = Window.partitionBy(key).orderBy("_b")
    prev_end = F.lag("_bmax").over(wb)
    linked = buckets.withColumn(
        "_fresh", prev_end.isNull() | ((F.col("_bmin") - prev_end) > gap_ms))
    anchor = F.when(F.col("_fresh") | (F.col("_nseg") > 1), F.col("_last_seg_start"))
    linked = linked.withColumn("_anchor", anchor).withColumn(
        "_inherited", F.last("_anchor", ignorenulls=True).over(
            wb.rowsBetween(Window.unboundedPreceding, -1)))
    first_start = F.when(F.col("_fresh"), F.col("_bmin")).otherwise(F.col("_inherited"))
    linked = linked.select(key, "_b", first_start.alias("_first_start"))
    joined = segments.join(linked, [key, "_b"])
    start = F.when(F.col("_seg") == 1, F.col("_first_start")).otherwise(F.col("_smin"))
    return joined.withColumn("session_start_ms", start).groupBy(key, "session_start_ms").agg(
        F.max("_smax").alias("session_end_ms"),
        F.sum("lines").alias("lines"),
        *[checked_sum(c, c).alias(c) for c in sums])
