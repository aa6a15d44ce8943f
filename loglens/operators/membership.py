"""Membership operators over heartbeat events ``(member, seq, is_up, ts)``.

Events with an unknown state (null ``is_up``) are ignored; rows sharing a
``seq`` are one event; ``seq`` orders a member's events.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.timeutil import MS_PER_HOUR
from loglens.operators.sequences import DEFAULT_ROWS_PER_BUCKET, with_previous

# Microseconds, and an instant after all others.
_HOUR, _DAY, _FAR = 3_600_000_000, 86_400_000_000, 2**63 - 1


def known_events(events: DataFrame, member: str = "node") -> DataFrame:
    return events.where(F.col("is_up").isNotNull()).dropDuplicates([member, "seq"])


def latest_state(events: DataFrame, member: str = "node") -> DataFrame:
    """Per member, ``is_up``, ``seq`` and ``ts`` of its greatest-seq event."""
    last = F.max_by(F.struct("is_up", "seq", "ts"), F.col("seq"))
    per = events.where(F.col("is_up").isNotNull()).groupBy(member).agg(last.alias("_l"))
    return per.select(member, "_l.is_up", "_l.seq", "_l.ts")


def live_members(events: DataFrame, member: str = "node") -> DataFrame:
    """Members whose latest event says up."""
    return latest_state(events, member).where("is_up").select(member, "seq", "ts")


def _with_previous_state(events: DataFrame, member: str, rows_per_bucket: int) -> DataFrame:
    ev = known_events(events, member).select(member, "seq", "is_up", "ts")
    return with_previous(ev, [member], "seq", ["is_up"], prefix="_p_",
                         rows_per_bucket=rows_per_bucket)


def flaps(events: DataFrame, member: str = "node",
          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per member: distinct events, transitions to down and transitions to up."""
    w = _with_previous_state(events, member, rows_per_bucket)
    prev, cur = F.col("_p_is_up"), F.col("is_up")
    return w.groupBy(member).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(prev & ~cur, 1)).alias("downs"),
        F.count(F.when(~prev & cur, 1)).alias("ups"))


def outages(events: DataFrame, member: str = "node", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The events that took a member down that was up before."""
    w = _with_previous_state(events, member, rows_per_bucket)
    return w.where(F.col("_p_is_up") & ~F.col("is_up")).select(member, "seq", "ts")


def up_intervals(events: DataFrame, member: str = "node",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Intervals from an up event that follows a down (or nothing) to the next down
    event; ``end_ts`` is null while still up."""
    w = _with_previous_state(events, member, rows_per_bucket)
    prev, cur = F.col("_p_is_up"), F.col("is_up")
    starts = w.where(cur & (prev.isNull() | ~prev))
    ends = w.where(~cur & prev)
    # Starts and ends alternate in seq order, so each end closes the start just before it.
    bounds = starts.select(member, "seq", "ts", F.lit(True).alias("_start")).union(
        ends.select(member, "seq", "ts", F.lit(False).alias("_start")))
    paired = with_previous(bounds, [member], "seq", ["ts", "_start"], prefix="_b_",
                           rows_per_bucket=rows_per_bucket)
    closed = paired.where(~F.col("_start")).select(
        member, F.col("_b_seq").alias("seq"), F.col("ts").alias("end_ts"))
    return starts.select(member, "seq", F.col("ts").alias("start_ts")).join(
        closed, [member, "seq"], "left").select(member, "start_ts", "end_ts")


def live_count_per_hour(events: DataFrame, hours: DataFrame, member: str = "node") -> DataFrame:
    """Per hour of ``hours`` (column ``hour_start``, consecutive whole hours): the
    members whose greatest-seq event with ts before the hour's end is up.

    Events are reduced to one row per member and hour (the greatest-seq event of
    that hour), a running maximum per member gives its state at the end of every
    hour it has events in, and each up-stretch adds +1 at its first hour and -1
    where it ends. A running sum over the hour grid then counts the live members.
    """
    first_ms = hours.agg(F.min(F.unix_millis("hour_start"))).scalar()
    last_ms = hours.agg(F.max(F.unix_millis("hour_start"))).scalar()
    ev = events.where(F.col("is_up").isNotNull())
    ms = F.unix_millis("ts")
    hour = F.greatest(ms - F.pmod(ms, F.lit(MS_PER_HOUR)), first_ms)
    per_hour = ev.withColumn("_h", hour).where(F.col("_h") <= last_ms).groupBy(member, "_h").agg(
        F.max(F.struct("seq", "is_up")).alias("_m"))
    wm = Window.partitionBy(member).orderBy("_h")
    state = per_hour.withColumn(
        "_state", F.max("_m").over(wm.rowsBetween(Window.unboundedPreceding, 0))["is_up"]
    ).withColumn("_next", F.lead("_h").over(wm))
    ups = state.where("_state")
    deltas = ups.select(F.col("_h").alias("_at"), F.lit(1).alias("_d")).union(
        ups.where(F.col("_next").isNotNull()).select(F.col("_next").alias("_at"), F.lit(-1).alias("_d")))
    per_at = deltas.groupBy("_at").agg(F.sum("_d").alias("_d"))
    grid = hours.withColumn("_at", F.unix_millis("hour_start"))
    # The hour grid is a fixed calendar range, so one ordered window over it is small.
    running = F.sum(F.coalesce("_d", F.lit(0))).over(
        Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, 0))
    return grid.join(per_at, "_at", "left").select(
        "hour_start", running.cast("bigint").alias("live_nodes"))


def uptime_by_day(events: DataFrame, first_day: date, days: int, member: str = "node") -> DataFrame:
    """``up_seconds`` of every member on each of ``days`` days from ``first_day`` (UTC), one row
    per member with an event and day.

    At any instant the event with the greatest ``seq`` among those up to then tells the state, so
    an event that was reported late counts from its own time on, unless a later one was
    already known. Each member's events are put in order hour by hour, so a member with very
    many of them spreads over tasks; the hours are joined by their last state.
    """
    known = events.where(F.col("is_up").isNotNull()).select(
        member, F.unix_micros("ts").alias("at"), F.struct("seq", "is_up").alias("event"))
    known = known.withColumn("hour", F.call_function("div", F.col("at") - F.pmod("at", F.lit(_HOUR)), F.lit(_HOUR)))
    hours = known.groupBy(member, "hour").agg(F.min("at").alias("first_at"), F.max("event").alias("newest"))
    by_hour = Window.partitionBy(member).orderBy("hour")
    hours = hours.select(member, "hour", F.lead("first_at").over(by_hour).alias("next_hour_at"),
                         F.max("newest").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    in_hour = Window.partitionBy(member, "hour").orderBy("at")
    spans = known.withColumn("newest", F.max("event").over(in_hour)).withColumn("next_at", F.lead("at").over(in_hour)).join(
        hours, [member, "hour"]).where(F.greatest("newest", "before")["is_up"])
    start = (first_day - date(1970, 1, 1)).days
    low = F.greatest("at", F.lit(start * _DAY))
    high = F.least(F.coalesce("next_at", "next_hour_at", F.lit(_FAR)), F.lit((start + days) * _DAY))
    day_of = lambda at: F.call_function("div", at, F.lit(_DAY))
    cut = spans.select(member, low.alias("low"), high.alias("high")).where("low < high").select(
        member, "low", "high", F.explode(F.sequence(day_of(F.col("low")), day_of(F.col("high") - 1))).alias("day"))
    in_day = F.least("high", (F.col("day") + 1) * _DAY) - F.greatest("low", F.col("day") * _DAY)
    up = cut.groupBy(member, "day").agg(F.sum(in_day).alias("micros"))
    every = known.select(member).distinct().select(
        member, F.explode(F.sequence(F.lit(start).cast("long"), F.lit(start + days - 1).cast("long"))).alias("day"))
    return every.join(up, [member, "day"], "left").select(
        member, F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        (F.coalesce("micros", F.lit(0)) / 1_000_000).alias("up_seconds"))
