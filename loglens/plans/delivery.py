"""Jobs about the gateway log as delivered: its completeness, and copies of it for others."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.flowlog import parse_strict
from loglens.functions.parsing import strip_one_cr
from loglens.functions.timeutil import MS_PER_HOUR, utc_day_of_millis
from loglens.plans.flow import STRICT_LINES_SQL, file_hour_start_ms, flow_lines, valid_flows
from loglens.session import run_dir

GATEWAY_PATH = r"^/logs/flow/[^/]+/[^/]+/([^/]+)/[^/]+\z"


def delivery_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Per gateway and day, silent days included: ``files``, the ``missing_hours`` without one, and
    how many ``lines`` came and were ``broken``, ``repeated`` within their file or ``late``, that
    is from before their file's hour. Files outside ``/logs/flow/DAY/HOUR/GATEWAY/`` are left out.

    The days found are written to ``out_dir/found``, from which the calendar is filled up.
    """
    spark = lines.sparkSession
    parsed = parse_strict(lines.select("file_path", "line"), isolate=False)
    # Texts are compared by their digests; broken lines need no comparison.
    texts = parsed.groupBy("file_path", F.when(F.col("is_valid"), F.unhex(F.md5(strip_one_cr("line")))).alias("text")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_valid") & (F.col("t_ms") < file_hour_start_ms(F.col("file_path"))), 1)).alias("late"))
    files = texts.groupBy("file_path").agg(
        F.sum("n").alias("lines"), F.sum(F.when(F.col("text").isNull(), F.col("n")).otherwise(0)).alias("broken"),
        F.sum(F.when(F.col("text").isNotNull(), F.col("n") - 1).otherwise(0)).alias("repeated"), F.sum("late").alias("late"))
    start = file_hour_start_ms(F.col("file_path"))
    files = files.where(F.col("file_path").rlike(GATEWAY_PATH) & start.isNotNull()).withColumns({
        "gateway": F.regexp_extract("file_path", GATEWAY_PATH, 1), "day": utc_day_of_millis(start),
        "hour": F.pmod(start / MS_PER_HOUR, F.lit(24)).cast("int")})
    sums = ["lines", "broken", "repeated", "late"]
    files.groupBy("gateway", "day").agg(
        F.count(F.lit(1)).alias("files"), F.collect_set("hour").alias("hours"),
        *[F.sum(c).alias(c) for c in sums]).write.mode("overwrite").parquet(f"{out_dir}/found")

    found = spark.read.parquet(f"{out_dir}/found")
    first, last = found.agg(F.min("day"), F.max("day")).first()
    days = found.select("gateway").distinct().select("gateway", F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    no_hours = F.array().cast("array<int>")
    missing = F.array_except(F.sequence(F.lit(0), F.lit(23)), F.coalesce("hours", no_hours))
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return days.join(found, ["gateway", "day"], "left").select(
        "gateway", "day", count("files"), missing.alias("missing_hours"), *[count(c) for c in sums])


def gateway_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hours each gateway failed to deliver, and how many lines came broken, repeated or late."""
    return delivery_report(flow_lines(spark, data_dir), run_dir(spark, "gateway_delivery_report"))


def keyed_digest(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of ``text`` in UTF-8 as lower-case hex, computed by Spark's own functions."""
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def pseudonymise(lines: DataFrame, secret: bytes) -> DataFrame:
    """``file_path``, ``line_no``, ``subscriber`` and ``line`` of every valid line, its phone
    replaced by the pseudonym ``subscriber`` and its IP address emptied. Invalid lines are left
    out, as a phone may stand anywhere in them.

    Equal phones get equal pseudonyms, and only who knows ``secret`` can compute them. Spark's
    plans hold keys derived from it, so keep its event log from those who get the copy.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone compute the pseudonyms")
    f = F.split("line", "\t", -1)
    named = valid_flows(lines.select("file_path", "line_no", "line")).withColumn("subscriber", keyed_digest(F.get(f, 1), secret))
    line = F.concat_ws("\t", F.get(f, 0), "subscriber", F.get(f, 2), F.lit(""), F.slice(f, 5, F.size(f)))
    return named.select("file_path", "line_no", "subscriber", line.alias("line"))


def pseudonymised_log_job(lines: DataFrame, secret: bytes, out_dir: str) -> DataFrame:
    """The pseudonymised lines, also written to ``out_dir/lines`` as text files."""
    copy = pseudonymise(lines, secret)
    copy.select("line").write.mode("overwrite").text(f"{out_dir}/lines")
    return copy


def flow_log_pseudonymised(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """A copy of the gateway log for outside analysts, without phone numbers and IP addresses.

    Runs with the same ``secret`` give the same pseudonyms. Without one, a new random secret
    is taken, and nobody can link this copy with another.
    """
    return pseudonymised_log_job(flow_lines(spark, data_dir), secret or secrets.token_bytes(32),
                                 run_dir(spark, "flow_log_pseudonymised"))


# --- reference SQL (DuckDB) -------------------------------------------------------

DELIVERY_REPORT_SQL = STRICT_LINES_SQL + r"""
, files AS (
  SELECT file_path, p[3] AS gateway, TRY_CAST(p[1] AS DATE) AS day, TRY_CAST(p[2] AS INTEGER) AS hour FROM (
    SELECT DISTINCT file_path, regexp_extract(file_path,
      '^/logs/flow/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/([^/]+)/[^/]+$', ['1', '2', '3']) AS m,
      [m['1'], m['2'], m['3']] AS p FROM flow_lines)
  WHERE p[3] <> '' AND TRY_CAST(p[1] AS DATE) IS NOT NULL AND TRY_CAST(p[2] AS INTEGER) < 24
), checked AS (
  SELECT file_path, up IS NOT NULL AND down IS NOT NULL AND nf >= 10 AS ok, t_ms,
         row_number() OVER (PARTITION BY file_path, regexp_replace(line, '\r$', '') ORDER BY line_no) AS copy
  FROM parsed
), calendar AS (
  SELECT gateway, CAST(unnest(generate_series((SELECT min(day) FROM files), (SELECT max(day) FROM files),
                                              INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT gateway FROM files)
)
SELECT c.gateway, c.day, count(DISTINCT f.file_path) AS files,
       list_filter(range(24), lambda h: NOT list_contains(coalesce(list(DISTINCT f.hour), []), h)) AS missing_hours,
       count(l.file_path) AS lines, count(*) FILTER (WHERE NOT l.ok) AS broken,
       count(*) FILTER (WHERE l.ok AND l.copy > 1) AS repeated,
       count(*) FILTER (WHERE l.ok AND l.t_ms < epoch_ms(CAST(f.day AS TIMESTAMP)) + f.hour * 3600000) AS late
FROM calendar c LEFT JOIN files f ON f.gateway = c.gateway AND f.day = c.day LEFT JOIN checked l ON l.file_path = f.file_path
GROUP BY 1, 2
"""
