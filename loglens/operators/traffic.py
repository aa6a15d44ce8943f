"""Traffic totals and rankings over parsed flow records.

Input frames carry ``phone``, ``up_flow`` and ``down_flow`` (see
``loglens.functions.flowlog``). Sums are exact 64-bit and fail on overflow.
Grouping by phone aggregates partially inside every map task before the shuffle,
so about one row per phone per task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.aggregates import checked_add, checked_sum
from loglens.functions.timeutil import MS_PER_HOUR, floor_millis, millis_to_timestamp, utc_day_of_millis
from loglens.operators.ordering import with_global_position


def with_total_flow(df: DataFrame) -> DataFrame:
    """``sum_flow = up_flow + down_flow``."""
    return df.withColumn("sum_flow", checked_add("up_flow", "down_flow", "sum_flow"))


def flow_totals(flows: DataFrame, key: str | list[str] = "phone") -> DataFrame:
    """Per ``key`` (one column or several): summed ``up_flow`` and ``down_flow``
    and their total."""
    keys = [key] if isinstance(key, str) else list(key)
    totals = flows.groupBy(*keys).agg(
        checked_sum("up_flow", "up_flow").alias("up_flow"),
        checked_sum("down_flow", "down_flow").alias("down_flow"),
    )
    return with_total_flow(totals)


def sort_by_total_flow(totals: DataFrame) -> DataFrame:
    """All rows in one global order, ``sum_flow`` descending then ``phone``
    ascending, with the 1-based ``position``. Tied rows are all kept."""
    ranked = with_global_position(totals, [F.desc("sum_flow"), F.asc("phone")])
    return ranked.select("position", "phone", "up_flow", "down_flow", "sum_flow")


def quota_crossings(flows: DataFrame, quota: int, key: str = "phone") -> DataFrame:
    """Per ``key`` and UTC calendar month, when the running total of ``bytes`` first reached
    ``quota``: ``month``, ``crossed_at`` and ``used_bytes`` up to and with that instant.

    ``flows`` has ``key``, ``t_ms`` (epoch milliseconds) and ``bytes``, which may be negative.
    Each hour of a key is summed up in its own task, where the milliseconds of an hour bound the
    rows; the hours are then joined by their totals, at most 744 a month.
    """
    at = flows.groupBy(key, "t_ms").agg(checked_sum("bytes", "bytes").alias("bytes")).withColumn(
        "hour", floor_millis(F.col("t_ms"), MS_PER_HOUR))
    running_sum = lambda c, w: F.coalesce(F.try_sum(c).over(w), F.raise_error(F.lit("bigint overflow in sum of bytes")))
    in_hour = Window.partitionBy(key, "hour").orderBy("t_ms").rowsBetween(Window.unboundedPreceding, 0)
    running = at.withColumn("so_far", running_sum("bytes", in_hour))
    hours = running.groupBy(key, "hour").agg(
        checked_sum("bytes", "bytes").alias("total"), F.max("so_far").alias("peak")).withColumn(
        "month", F.trunc(utc_day_of_millis(F.col("hour")), "month"))
    earlier = Window.partitionBy(key, "month").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.when(F.count("total").over(earlier) == 0, F.lit(0)).otherwise(running_sum("total", earlier))
    crossed = hours.withColumn("before", before).where(F.col("peak") >= F.lit(quota) - F.col("before")).groupBy(
        key, "month").agg(F.min_by(F.struct("hour", "before"), "hour").alias("h")).select(key, "month", "h.*")
    first = running.join(crossed, [key, "hour"]).where(F.col("so_far") >= F.lit(quota) - F.col("before")).groupBy(
        key, "month").agg(F.min_by(F.struct("t_ms", "before", "so_far"), "t_ms").alias("c"))
    return first.select(key, "month", millis_to_timestamp(F.col("c.t_ms")).alias("crossed_at"),
                        checked_add("c.before", "c.so_far", "used_bytes").alias("used_bytes"))
