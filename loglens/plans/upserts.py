"""Jobs that keep a keyed table current by merging one day of input at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from loglens.operators.traffic import flow_totals as total_by_phone
from loglens.operators.upsert import BucketedTable, add_merge, newest_merge
from loglens.plans.flow import TOTALS_SCHEMA, flow_lines, flows, rejected_lines
from loglens.plans.ratings import latest_by_key, ratings
from loglens.session import run_dir

RATING_SCHEMA = StructType([
    StructField("user_id", StringType()), StructField("movie_id", StringType()),
    StructField("rate", IntegerType()), StructField("ts", LongType()),
])
_DAY_IN_PATH = r"^/logs/flow/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def merge_flow_days(lines: DataFrame, target_dir: str, buckets: int = 8) -> DataFrame:
    """Merge each day's log files (by the date in their path) into a per-phone
    totals table, day by day; days already merged are skipped. A file without a date
    in its path is merged on its own, so one that arrives later is not taken for merged.

    One pass over the log totals every (day, phone) and writes them partitioned
    by day, with the invalid lines set aside beside them; each daily merge then
    reads only its own day's folder.
    """
    spark = lines.sparkSession
    target = BucketedTable(spark, f"{target_dir}/totals", ["phone"],
                           StructType(TOTALS_SCHEMA.fields[:3]), buckets)
    dated = lines.withColumn("day", F.coalesce(
        F.nullif(F.regexp_extract("file_path", _DAY_IN_PATH, 1), F.lit("")), "file_path"))
    daily_path = f"{target_dir}/daily"
    totals = total_by_phone(flows(dated), key=["day", "phone"]).where(F.col("up_flow").isNotNull()).drop("sum_flow")
    totals.write.mode("overwrite").partitionBy("day").parquet(daily_path)
    rejected_lines(dated).write.mode("overwrite").parquet(f"{target_dir}/rejected")
    daily = spark.read.schema(totals.schema).parquet(daily_path)
    days = sorted(r[0] for r in daily.select("day").distinct().collect())
    merge = add_merge(["phone"], ["up_flow", "down_flow"])
    ledger = target.ledger()
    for day in days:
        target.merge(day, daily.where(F.col("day") == day).drop("day"), merge, ledger)
    return target.table().withColumn("sum_flow", F.col("up_flow") + F.col("down_flow"))


def flow_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals kept current by merging each day's log files."""
    return merge_flow_days(flow_lines(spark, data_dir), run_dir(spark, "flow_totals_upsert"))


def merge_rating_days(rates: DataFrame, target_dir: str, buckets: int = 8) -> DataFrame:
    """Merge valid ratings day by day (UTC day of ts) into a current-ratings table:
    a newer (ts, rate) replaces the stored row. A day is skipped only while its ratings
    are those merged before, so ratings that arrive late are merged on the next run."""
    spark = rates.sparkSession
    target = BucketedTable(spark, f"{target_dir}/current", ["user_id", "movie_id"],
                           RATING_SCHEMA, buckets)
    dated = rates.withColumn("day", F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")))
    daily_path = f"{target_dir}/daily"
    latest = latest_by_key(dated, extra_keys=["day"])
    latest.write.mode("overwrite").partitionBy("day").parquet(daily_path)
    daily = spark.read.schema(latest.schema).parquet(daily_path)
    content = F.sum(F.xxhash64("user_id", "movie_id", "rate", "ts").cast("decimal(38,0)"))
    days = sorted((str(r[0]), r[1]) for r in daily.groupBy("day").agg(content).collect())
    merge = newest_merge(["user_id", "movie_id"], ["ts", "rate"])
    ledger = target.ledger()
    for day, fingerprint in days:
        todays = daily.where(F.col("day") == day).select("user_id", "movie_id", "rate", "ts")
        target.merge(f"{day}:{fingerprint}", todays, merge, ledger)
    return target.table()


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A current-ratings table maintained by one merge per day of ratings."""
    return merge_rating_days(ratings(spark, data_dir), run_dir(spark, "ratings_upsert"))
