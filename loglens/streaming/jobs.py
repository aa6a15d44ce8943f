"""Streaming versions of the totals, counting, windowing, membership and change
feed jobs. ``source`` is a folder of Parquet files with the input table's
columns; ``work`` holds checkpoints and sinks and is reused across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.aggregates import checked_add, checked_sum
from loglens.functions.flowlog import parse_strict
from loglens.functions.timeutil import utc_hour_of_millis
from loglens.streaming.ordered_state import FEED_ROWS, FeedCorrector
from loglens.streaming.sinks import (
    changelog_writer,
    latest_from_changelog,
    parquet_stream,
    rocksdb_state,
    run_available,
)


def _start(df_writer, work: str, name: str):
    return run_available(df_writer.option("checkpointLocation", f"{work}/checkpoints/{name}")
                         .trigger(availableNow=True).start())


# --- running totals ----------------------------------------------------------

def flow_totals_stream(spark: SparkSession, source: str, work: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Running per-phone totals; invalid lines are appended to ``work/rejected``.

    The aggregation state lives in the checkpoint; each batch's changed phones go
    to a changelog, and the result is the newest row per phone.
    """
    parsed = parse_strict(parquet_stream(spark, source, files_per_batch))
    totals = parsed.where("is_valid").groupBy("phone").agg(
        checked_sum("up_flow", "up_flow").alias("up_flow"),
        checked_sum("down_flow", "down_flow").alias("down_flow"))
    _start(totals.writeStream.outputMode("update").foreachBatch(
        changelog_writer(f"{work}/totals_log")), work, "totals")
    rejected = parsed.where(~F.col("is_valid")).select("file_path", "line_no", "line", "reason")
    _start(rejected.writeStream.format("parquet").option("path", f"{work}/rejected"), work,
           "rejected")
    latest = latest_from_changelog(spark, f"{work}/totals_log", ["phone"])
    return latest.withColumn("sum_flow", checked_add("up_flow", "down_flow", "sum_flow"))


def rating_count_stream(spark: SparkSession, source: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Running count of valid ratings per movie, emitted after every batch."""
    stream = parquet_stream(spark, source, files_per_batch)
    counts = stream.where(F.col("rate").between(1, 5)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"))
    _start(counts.writeStream.outputMode("update").foreachBatch(
        changelog_writer(f"{work}/counts_log")), work, "counts")
    return latest_from_changelog(spark, f"{work}/counts_log", ["movie_id"])


def live_members_stream(spark: SparkSession, source: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Each node's state from its greatest-seq event, updated as events arrive.

    The state per node is the maximum of (seq, is_up), so a late, older event
    never overrides a newer one; every batch emits the nodes whose state changed,
    departures included.
    """
    stream = parquet_stream(spark, source, files_per_batch)
    state = stream.where(F.col("is_up").isNotNull()).groupBy("node").agg(
        F.max(F.struct("seq", "is_up")).alias("_m")).select(
        "node", F.col("_m.is_up").alias("is_up"), F.col("_m.seq").alias("seq"))
    _start(state.writeStream.outputMode("update").foreachBatch(
        changelog_writer(f"{work}/members_log")), work, "members")
    return latest_from_changelog(spark, f"{work}/members_log", ["node"])


# --- event-time windows ------------------------------------------------------

HOURS = "hour_start timestamp, lines long, up_flow long, down_flow long, latest timestamp"


def _hour_writer(work: str, delay_hours: int):
    """A ``foreachBatch`` function that takes the new totals of all hours a batch changed.

    ``work/hours`` gets the hours that are ``delay_hours`` past, once when they are and again
    whenever a later line changes them. ``work/open`` gets the hours still open after the
    batch. The hour of the latest line is always among them, so the next batch needs no more
    than these few rows to know how far time has come. A replayed batch replaces its own rows.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        hours = changed.withColumn("is_new", F.lit(True))
        if batch_id > 0:
            known = changed.sparkSession.read.schema(HOURS).parquet(f"{work}/open/batch_id={batch_id - 1}")
            hours = hours.unionByName(known.withColumn("is_new", F.lit(False)))
        newest = F.max_by(F.struct("lines", "up_flow", "down_flow", "latest"), "is_new").alias("h")
        hours = hours.groupBy("hour_start").agg(newest).select("hour_start", "h.*").persist()
        now = hours.agg(F.max("latest")).first()[0]
        is_past = F.col("hour_start") + F.make_dt_interval(hours=F.lit(delay_hours + 1)) <= F.lit(now)
        hours.where(is_past).drop("latest").coalesce(1).write.mode("overwrite").parquet(f"{work}/hours/batch_id={batch_id}")
        hours.where(~is_past).coalesce(1).write.mode("overwrite").parquet(f"{work}/open/batch_id={batch_id}")
        hours.unpersist()
    return write


def flow_hourly_stream(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None,
                       delay_hours: int = 72) -> DataFrame:
    """Hourly traffic windows by each line's own time. An hour is emitted to ``work/hours``
    once the latest line is ``delay_hours`` past its end; lines that arrive later still count
    and emit it again, corrected.

    The totals of all hours stay in the checkpoint, one row per hour. Returned are the last
    emitted row of every hour and, as the input has ended, the hours still open.
    """
    parsed = parse_strict(parquet_stream(spark, source, files_per_batch)).where(
        F.col("is_valid") & F.col("event_time").isNotNull())
    totals = parsed.groupBy(utc_hour_of_millis(F.col("t_ms")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        checked_sum("up_flow", "up_flow").alias("up_flow"),
        checked_sum("down_flow", "down_flow").alias("down_flow"),
        F.max("event_time").alias("latest"))
    _start(totals.writeStream.outputMode("update").foreachBatch(_hour_writer(work, delay_hours)), work, "hours")
    still_open = spark.read.parquet(f"{work}/open")
    last_batch = still_open.agg(F.max("batch_id")).first()[0]
    return latest_from_changelog(spark, f"{work}/hours", ["hour_start"]).unionByName(
        still_open.where(F.col("batch_id") == F.lit(last_batch)).drop("latest", "batch_id"))


# --- change feed with per-key state -------------------------------------------

# Sets of keys that the feed's state is kept in. A checkpoint is tied to it.
KEY_SETS = 1024


def change_feed_stream(spark: SparkSession, source: str, work: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """The change feed of ``config_changes`` rows arriving in any order.

    The state holds every key's writes in order. Each batch adds the rows of its writes to
    ``work/feed_log``; a write that arrives after a higher ``seq`` of its key also adds a newer
    version of the next write's row, or its withdrawal. Returned is the newest version of
    every row.
    """
    writes = parquet_stream(spark, source, files_per_batch).select(
        F.pmod(F.xxhash64("key"), F.lit(KEY_SETS)).alias("key_set"), "key", F.col("seq").cast("long"), "value")
    with rocksdb_state(spark):
        feed = writes.groupBy("key_set").transformWithStateInPandas(FeedCorrector(), FEED_ROWS, "Update", "None")
        _start(feed.writeStream.outputMode("update").foreachBatch(
            changelog_writer(f"{work}/feed_log")), work, "feed")
    return latest_from_changelog(spark, f"{work}/feed_log", ["key", "seq"], "revision").where(
        F.col("change").isNotNull())
