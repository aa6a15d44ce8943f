"""How many events lie shortly before and after others."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordering import with_running_total


def events_around(changes: DataFrame, events: DataFrame, within: timedelta, key: str = "key",
                  ts: str = "ts") -> DataFrame:
    """Per ``key``, its number of ``changes`` and the sums over them of the ``events`` at most
    ``within`` earlier (``before``) and later (``after``); an event at the very instant of a
    change is neither. Both tables have a timestamp ``ts``.

    No change meets its events: both are put on one time line, along which events are counted.
    An interval holds the count at its end less the count at its start, so the work does not
    grow with the number of events near a change.
    """
    at, span = F.unix_micros(ts), F.lit(within // timedelta(microseconds=1))
    # side orders marks at one instant: those that leave out its events, the events, the others.
    mark = lambda t, side, before, after: F.struct(
        t.alias("t"), F.lit(side).alias("side"), F.lit(before).alias("before"), F.lit(after).alias("after"))
    marks = changes.select(F.col(key), F.inline(F.array(
        mark(at - span, 0, -1, 0), mark(at, 0, 1, 0), mark(at, 2, 0, -1), mark(at + span, 2, 0, 1))))
    counted = events.groupBy(at.alias("t")).agg(F.count(F.lit(1)).alias("events")).withColumn("side", F.lit(1))
    line = marks.withColumn("events", F.lit(0).cast("bigint")).unionByName(counted, allowMissingColumns=True)
    line = with_running_total(line, ["t", "side"], "events", "so_far").where(F.col("side") != 1)
    return line.groupBy(key).agg(
        F.count(F.when((F.col("side") == 0) & (F.col("before") == 1), 1)).alias("changes"),
        F.sum(F.col("before") * F.col("so_far")).alias("before"), F.sum(F.col("after") * F.col("so_far")).alias("after"))
