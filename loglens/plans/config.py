"""Configuration jobs over ``config_changes`` (key, seq, value, ts, arrived_at) and
``config_snapshots`` (snapshot, key, value)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.timeutil import utc_day, utc_instant
from loglens.operators import changes
from loglens.operators.impact import events_around
from loglens.operators.membership import outages
from loglens.plans.tables import table

OLD_SNAPSHOT = "2026-03-10"
NEW_SNAPSHOT = "2026-03-31"
AS_OF = "2026-03-15T00:00:00Z"


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "config_changes")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, deleted or updated between the two exported snapshots."""
    snaps = table(spark, data_dir, "config_snapshots")
    old = snaps.where(F.col("snapshot") == OLD_SNAPSHOT)
    new = snaps.where(F.col("snapshot") == NEW_SNAPSHOT)
    return changes.snapshot_diff(old, new)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """add, update and delete events per key, from the ordered writes."""
    return changes.change_labels(change_log(spark, data_dir))


def config_state_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every key whose last write is not a delete."""
    last = changes.latest_values(change_log(spark, data_dir), carry=("value", "ts"))
    return last.where(F.col("value").isNotNull()).select("key", "value", "seq", "ts")


def config_state_as_of(spark: SparkSession, data_dir: str, instant: str = AS_OF) -> DataFrame:
    """The configuration as it stood at ``instant`` (writes with ts before it)."""
    log = change_log(spark, data_dir).where(F.col("ts") < utc_instant(instant))
    last = changes.latest_values(log, carry=("value",))
    return last.where(F.col("value").isNotNull()).select("key", "value", "seq")


def config_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and UTC day: writes, deletes and distinct non-null values written."""
    w = changes.distinct_writes(change_log(spark, data_dir)).withColumn("day", utc_day(F.col("ts")))
    return w.groupBy("key", "day").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("deletes"),
        F.countDistinct("value").alias("distinct_values"))


def config_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value every key held from when to when."""
    return changes.value_periods(change_log(spark, data_dir))


def config_key_churn(spark: SparkSession, data_dir: str, most: int = 3) -> DataFrame:
    """Keys whose state changed more than ``most`` times on one UTC day, with the days."""
    changed = changes.changed_writes(change_log(spark, data_dir)).withColumn("day", utc_day(F.col("ts")))
    return changed.groupBy("key", "day").agg(F.count(F.lit(1)).alias("changes")).where(F.col("changes") > most)


def config_change_impact(spark: SparkSession, data_dir: str, within: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Per key with a change, how many node outages came at most ``within`` before and after
    its changes. Many more after than before point to a key that breaks nodes."""
    near = events_around(changes.changed_writes(change_log(spark, data_dir)),
                         outages(table(spark, data_dir, "node_events")), within)
    return near.select("key", "changes", F.col("before").alias("outages_before"), F.col("after").alias("outages_after"))


# --- reference SQL (DuckDB) -------------------------------------------------------

SNAPSHOT_DIFF_SQL = """
WITH o AS (SELECT key, value FROM config_snapshots WHERE snapshot = '2026-03-10'),
n AS (SELECT key, value FROM config_snapshots WHERE snapshot = '2026-03-31')
SELECT coalesce(o.key, n.key) AS key,
       CASE WHEN o.key IS NULL THEN 'add' WHEN n.key IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.value AS old_value, n.value AS new_value
FROM o FULL OUTER JOIN n ON o.key = n.key
WHERE o.key IS NULL OR n.key IS NULL OR o.value IS DISTINCT FROM n.value
"""

WRITES_SQL = "WITH w AS (SELECT DISTINCT key, seq, value, ts FROM config_changes)\n"

CHANGE_FEED_SQL = WRITES_SQL + """
, p AS (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY seq) AS prev FROM w)
SELECT key, seq,
       CASE WHEN prev IS NULL AND value IS NOT NULL THEN 'add'
            WHEN prev IS NOT NULL AND value IS NOT NULL THEN 'update'
            WHEN prev IS NOT NULL AND value IS NULL THEN 'delete' END AS change,
       value, prev AS previous_value
FROM p WHERE value IS NOT NULL OR prev IS NOT NULL
"""

LATEST_STATE_SQL = WRITES_SQL + """
SELECT key, value, seq, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r FROM w)
WHERE r = 1 AND value IS NOT NULL
"""

STATE_AS_OF_SQL = WRITES_SQL + """
SELECT key, value, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r FROM w
  WHERE ts < TIMESTAMPTZ '2026-03-15 00:00:00+00')
WHERE r = 1 AND value IS NOT NULL
"""

CHANGE_COUNTS_SQL = WRITES_SQL + """
SELECT key, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS writes,
       count(*) FILTER (WHERE value IS NULL) AS deletes, count(DISTINCT value) AS distinct_values
FROM w GROUP BY 1, 2
"""

CHANGED_WRITES_SQL = """
WITH w AS (SELECT DISTINCT key, seq, value, ts FROM config_changes),
c AS (SELECT * FROM (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY seq) AS before FROM w)
      WHERE value IS DISTINCT FROM before)
"""

VALUE_HISTORY_SQL = CHANGED_WRITES_SQL + """
SELECT key, seq AS from_seq, value, ts AS valid_from, valid_to
FROM (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY seq) AS valid_to FROM c) WHERE value IS NOT NULL
"""

KEY_CHURN_SQL = CHANGED_WRITES_SQL + """
SELECT key, CAST(ts AS DATE) AS day, count(*) AS changes FROM c GROUP BY 1, 2 HAVING count(*) > 3
"""

CHANGE_IMPACT_SQL = CHANGED_WRITES_SQL + """
, n AS (SELECT DISTINCT node, seq, is_up, ts FROM node_events WHERE is_up IS NOT NULL),
o AS (SELECT ts FROM (SELECT *, lag(is_up) OVER (PARTITION BY node ORDER BY seq) AS was_up FROM n)
      WHERE was_up AND NOT is_up)
SELECT key, count(DISTINCT seq) AS changes, count(o.ts) FILTER (WHERE o.ts < c.ts) AS outages_before,
       count(o.ts) FILTER (WHERE o.ts > c.ts) AS outages_after
FROM c LEFT JOIN o ON o.ts BETWEEN c.ts - INTERVAL 10 MINUTE AND c.ts + INTERVAL 10 MINUTE GROUP BY key
"""
