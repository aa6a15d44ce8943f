"""Node membership jobs over ``node_events`` (node, seq, is_up, host, ts, arrived_at)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.timeutil import MS_PER_HOUR, utc_instant
from loglens.operators import membership
from loglens.plans.tables import table

MONTH_START = "2026-03-01T00:00:00Z"
MONTH_HOURS = 744


def node_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "node_events")


def live_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose latest membership event says up."""
    return membership.live_members(node_events(spark, data_dir))


def member_flaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node: events and up/down transitions."""
    return membership.flaps(node_events(spark, data_dir))


def member_up_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods during which each node was up."""
    return membership.up_intervals(node_events(spark, data_dir))


def hour_grid(spark: SparkSession, start: str = MONTH_START, hours: int = MONTH_HOURS) -> DataFrame:
    start_ms = spark.range(1).select(F.unix_millis(utc_instant(start))).first()[0]
    return spark.range(hours).select(
        F.timestamp_millis(F.lit(start_ms) + F.col("id") * MS_PER_HOUR).alias("hour_start"))


def live_member_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live nodes at the end of every hour of March 2026."""
    return membership.live_count_per_hour(node_events(spark, data_dir), hour_grid(spark))


def node_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each node was up on every day of March 2026."""
    return membership.uptime_by_day(node_events(spark, data_dir), date(2026, 3, 1), 31)


# --- reference SQL (DuckDB) -------------------------------------------------------

EVENTS_SQL = "WITH ev AS (SELECT DISTINCT node, seq, is_up, ts FROM node_events WHERE is_up IS NOT NULL)\n"

LIVE_MEMBERS_SQL = EVENTS_SQL + """
SELECT node, seq, ts FROM (SELECT *, row_number() OVER (PARTITION BY node ORDER BY seq DESC) AS r FROM ev)
WHERE r = 1 AND is_up
"""

MEMBER_STATES_SQL = EVENTS_SQL + """
SELECT node, is_up, seq FROM (SELECT *, row_number() OVER (PARTITION BY node ORDER BY seq DESC) AS r FROM ev)
WHERE r = 1
"""

FLAPS_SQL = EVENTS_SQL + """
SELECT node, count(*) AS events,
       count(*) FILTER (WHERE prev AND NOT is_up) AS downs,
       count(*) FILTER (WHERE NOT prev AND is_up) AS ups
FROM (SELECT *, lag(is_up) OVER (PARTITION BY node ORDER BY seq) AS prev FROM ev) GROUP BY node
"""

UP_INTERVALS_SQL = EVENTS_SQL + """
, p AS (SELECT *, lag(is_up) OVER (PARTITION BY node ORDER BY seq) AS prev FROM ev),
b AS (SELECT node, seq, ts, is_up FROM p WHERE (is_up AND (prev IS NULL OR NOT prev)) OR (NOT is_up AND prev)),
l AS (SELECT *, lead(ts) OVER (PARTITION BY node ORDER BY seq) AS nxt FROM b)
SELECT node, ts AS start_ts, nxt AS end_ts FROM l WHERE is_up
"""

LIVE_HOURLY_SQL = EVENTS_SQL + """
, h AS (SELECT TIMESTAMPTZ '2026-03-01 00:00:00+00' + INTERVAL (i) HOUR AS hour_start
        FROM range(744) t(i))
SELECT h.hour_start, count(s.node) AS live_nodes FROM h LEFT JOIN LATERAL (
  SELECT node FROM (SELECT node, is_up, row_number() OVER (PARTITION BY node ORDER BY seq DESC) AS r
                    FROM ev WHERE ts < h.hour_start + INTERVAL 1 HOUR) WHERE r = 1 AND is_up) s ON TRUE
GROUP BY h.hour_start
"""

UPTIME_SQL = EVENTS_SQL + """
, e AS (SELECT node, ts, bool_or(is_up) FILTER (WHERE seq = top) AS is_up FROM (
          SELECT a.node, a.ts, b.seq, b.is_up, max(b.seq) OVER (PARTITION BY a.node, a.ts) AS top
          FROM (SELECT DISTINCT node, ts FROM ev) a JOIN ev b ON b.node = a.node AND b.ts <= a.ts) GROUP BY 1, 2),
s AS (SELECT *, lead(ts, 1, TIMESTAMPTZ '9999-01-01 00:00:00+00') OVER (PARTITION BY node ORDER BY ts) AS next_ts FROM e),
d AS (SELECT DATE '2026-03-01' + CAST(i AS INTEGER) AS day, TIMESTAMPTZ '2026-03-01 00:00:00+00' + INTERVAL (i) DAY AS lo
      FROM range(31) t(i))
SELECT n.node, d.day, coalesce(sum(epoch_us(least(s.next_ts, d.lo + INTERVAL 1 DAY)) - epoch_us(greatest(s.ts, d.lo)))
                               FILTER (WHERE s.is_up), 0) / 1000000 AS up_seconds
FROM (SELECT DISTINCT node FROM ev) n CROSS JOIN d
LEFT JOIN s ON s.node = n.node AND s.ts < d.lo + INTERVAL 1 DAY AND s.next_ts > d.lo GROUP BY 1, 2
"""
