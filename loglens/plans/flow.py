"""Gateway traffic jobs over the ``flow_lines`` table (one row per log line).

The totals jobs parse lines with the strict rule, set invalid lines aside with
their file and line number, and write their results as tab-separated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loglens.functions.aggregates import checked_add, checked_sum
from loglens.functions.flowlog import parse_full, parse_ragged, parse_strict, prefix_bucket
from loglens.functions.parsing import ascii_lower, is_blank, strip_one_cr
from loglens.functions.timeutil import (
    MS_PER_DAY,
    MS_PER_HOUR,
    millis_to_timestamp,
    utc_day_of_millis,
    utc_hour_of_millis,
)
from loglens.operators.ordering import with_global_position, with_group_position
from loglens.operators.sessions import sessionize
from loglens.operators.traffic import flow_totals as total_by_phone
from loglens.operators.traffic import quota_crossings, sort_by_total_flow
from loglens.plans.tables import table
from loglens.session import run_dir
from loglens.sources.replaced import replace_table
from loglens.sources.sinks import write_delimited, write_partitioned
from loglens.sources.text import read_delimited

TOTALS_SCHEMA = StructType([
    StructField("phone", StringType()),
    StructField("up_flow", LongType()),
    StructField("down_flow", LongType()),
    StructField("sum_flow", LongType()),
])
TOTAL_COLUMNS = ["phone", "up_flow", "down_flow", "sum_flow"]


def flow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "flow_lines")


def valid_flows(lines: DataFrame) -> DataFrame:
    """Only the lines the strict parser accepts."""
    return parse_strict(lines).where("is_valid")


def flows(lines: DataFrame) -> DataFrame:
    """Every line with its strict parse; invalid lines have null phone and flows.

    Aggregating jobs group these rows and then drop the groups without a valid
    line (``valid_lines() > 0``). A filter on an aggregate result stays above the
    aggregate, so each line is split and checked once and unused parsed columns
    are pruned.
    """
    return parse_strict(lines, isolate=False)


def timed_flows(lines: DataFrame) -> DataFrame:
    """Like ``flows``, with the flows also nulled on lines without a usable time."""
    df = parse_strict(lines, isolate=False)
    has_time = F.col("event_time").isNotNull()
    return (df.withColumn("phone", F.when(has_time, F.col("phone")))
            .withColumn("up_flow", F.when(has_time, F.col("up_flow")))
            .withColumn("down_flow", F.when(has_time, F.col("down_flow"))))


def valid_lines() -> F.Column:
    """Count of valid lines in a group of ``flows`` rows."""
    return F.count("up_flow")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the strict parser rejects: ``file_path``, ``line_no``, ``line``, ``reason``."""
    return parse_strict(lines).where(~F.col("is_valid")).select(
        "file_path", "line_no", "line", "reason")


def read_flow_totals(spark: SparkSession, path: str, recompute: bool = True) -> DataFrame:
    """Read per-phone totals text (phone, up, down, sum). With ``recompute`` the
    stored sum is ignored and rebuilt from its parts."""
    df = read_delimited(spark, path, TOTALS_SCHEMA)
    if recompute:
        df = df.withColumn("sum_flow", checked_add("up_flow", "down_flow", "sum_flow"))
    return df


# --- totals jobs -------------------------------------------------------------

def phone_totals(lines: DataFrame) -> DataFrame:
    """Per-phone totals over the valid lines."""
    return total_by_phone(flows(lines)).where(F.col("up_flow").isNotNull())


def totals_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Per-phone totals written to ``out_dir/totals`` as text, invalid lines to
    ``out_dir/rejected``; returns the totals read back from the text."""
    write_delimited(phone_totals(lines), f"{out_dir}/totals", TOTAL_COLUMNS)
    rejected_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return read_flow_totals(lines.sparkSession, f"{out_dir}/totals", recompute=False)


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total upload and download bytes per phone, written as tab-separated text."""
    return totals_job(flow_lines(spark, data_dir), run_dir(spark, "flow_totals"))


def ragged_totals_job(lines: DataFrame, out_dir: str) -> DataFrame:
    parsed = parse_ragged(lines)
    totals = total_by_phone(parse_ragged(lines, isolate=False)).where(F.col("up_flow").isNotNull())
    write_delimited(totals, f"{out_dir}/totals", TOTAL_COLUMNS)
    parsed.where(~F.col("is_valid")).select("file_path", "line_no", "line").write.mode(
        "overwrite").parquet(f"{out_dir}/rejected")
    return read_flow_totals(lines.sparkSession, f"{out_dir}/totals", recompute=False)


def flow_totals_ragged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals with the older parser that reads flows from the line's end."""
    return ragged_totals_job(flow_lines(spark, data_dir), run_dir(spark, "flow_totals_ragged"))


def ranking_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Totals then one global ranking, in one lazy plan; the ranked rows are
    written in order as text and returned with their positions."""
    ranked = sort_by_total_flow(phone_totals(lines))
    write_delimited(ranked, f"{out_dir}/ranked", TOTAL_COLUMNS)
    return ranked


def flow_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic per phone ranked by total bytes, largest first."""
    return ranking_job(flow_lines(spark, data_dir), run_dir(spark, "flow_ranking"))


def resort_totals_job(spark: SparkSession, totals_path: str, out_dir: str) -> DataFrame:
    """Re-read totals text, rebuild every sum from its parts, sort globally by
    total descending and write the sorted text."""
    ranked = sort_by_total_flow(read_flow_totals(spark, totals_path, recompute=True))
    write_delimited(ranked, f"{out_dir}/sorted", TOTAL_COLUMNS, inputs=[totals_path])
    return ranked


def bucket_totals_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Totals with a phone-prefix bucket, one ``bucket=N`` folder per bucket."""
    totals = phone_totals(lines).withColumn("bucket", prefix_bucket("phone"))
    path = f"{out_dir}/buckets"
    write_partitioned(totals, path, "bucket", ["phone"], TOTAL_COLUMNS)
    spark = lines.sparkSession
    back = spark.read.option("lineSep", "\n").text(path)
    # Without a valid line there is no folder, and so no bucket column, to read.
    bucket = F.col("bucket") if "bucket" in back.columns else F.lit(None)
    parts = F.split("value", "\t")
    return back.select(
        F.get(parts, 0).alias("phone"), F.get(parts, 1).cast("bigint").alias("up_flow"),
        F.get(parts, 2).cast("bigint").alias("down_flow"),
        F.get(parts, 3).cast("bigint").alias("sum_flow"), bucket.cast("int").alias("bucket"))


def flow_totals_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals split into six output folders by phone prefix."""
    return bucket_totals_job(flow_lines(spark, data_dir), run_dir(spark, "flow_totals_by_bucket"))


# --- validation --------------------------------------------------------------

def flow_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line the strict parser rejects, with the reason."""
    return rejected_lines(flow_lines(spark, data_dir))


def parser_disagreement(lines: DataFrame) -> DataFrame:
    strict = parse_strict(lines).select(
        "file_path", "line_no", "line",
        F.col("phone").alias("strict_phone"), F.col("up_flow").alias("strict_up"),
        F.col("down_flow").alias("strict_down"))
    both = parse_ragged(strict).select(
        "file_path", "line_no", "strict_phone", "strict_up", "strict_down",
        F.col("phone").alias("ragged_phone"), F.col("up_flow").alias("ragged_up"),
        F.col("down_flow").alias("ragged_down"))
    same = (F.col("strict_phone").eqNullSafe(F.col("ragged_phone"))
            & F.col("strict_up").eqNullSafe(F.col("ragged_up"))
            & F.col("strict_down").eqNullSafe(F.col("ragged_down")))
    return both.where(~same)


def flow_parser_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines on which the strict and the ragged parser disagree."""
    return parser_disagreement(flow_lines(spark, data_dir))


# --- per-phone, per-time and per-attribute reports ---------------------------



def _line_bytes() -> F.Column:
    return checked_add("up_flow", "down_flow", "line bytes")


def flow_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload, download and total bytes per phone per UTC day."""
    df = timed_flows(flow_lines(spark, data_dir)).withColumn("day", utc_day_of_millis(F.col("t_ms")))
    out = df.groupBy("phone", "day").agg(
        valid_lines().alias("lines"),
        checked_sum("up_flow", "up_flow").alias("up_flow"),
        checked_sum("down_flow", "down_flow").alias("down_flow")).where(F.col("lines") > 0)
    return out.withColumn("sum_flow", checked_add("up_flow", "down_flow", "sum_flow"))


def flow_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct phones and bytes per UTC hour of the line's own time."""
    df = timed_flows(flow_lines(spark, data_dir)).withColumn(
        "hour_start", utc_hour_of_millis(F.col("t_ms")))
    return df.groupBy("hour_start").agg(
        valid_lines().alias("lines"), F.countDistinct("phone").alias("phones"),
        checked_sum("up_flow", "up_flow").alias("up_flow"),
        checked_sum("down_flow", "down_flow").alias("down_flow")).where(F.col("lines") > 0)


def flow_top_hosts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` hosts with the most bytes; hosts compared case-insensitively."""
    df = flows(flow_lines(spark, data_dir)).withColumn("host", ascii_lower("host"))
    per_host = df.groupBy("host").agg(
        checked_sum(_line_bytes(), "bytes").alias("bytes"), valid_lines().alias("lines")).where(
        (F.col("lines") > 0) & (F.col("host") != ""))
    top = per_host.orderBy(F.desc("bytes"), F.asc("host")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("bytes"), F.asc("host"))).cast("int")
    return top.select(rank.alias("rank"), "host", "bytes", "lines")


def flow_access_point_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct phones and bytes per access point hardware address."""
    ap = F.upper(F.substring_index(F.col("access_point"), ":", 1))
    df = flows(flow_lines(spark, data_dir)).withColumn("access_point", ap)
    return df.groupBy("access_point").agg(
        valid_lines().alias("lines"), F.countDistinct("phone").alias("phones"),
        checked_sum(_line_bytes(), "sum_flow").alias("sum_flow")).where(F.col("lines") > 0)


def flow_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per status code (null when the line has no status field)."""
    return flows(flow_lines(spark, data_dir)).groupBy("status").agg(
        valid_lines().alias("lines")).where(F.col("lines") > 0)


def flow_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines stored more than once in the same file, with the count."""
    df = flow_lines(spark, data_dir).where(~is_blank("line"))
    return df.groupBy("file_path", "line").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2)


def file_hour_start_ms(path: F.Column) -> F.Column:
    """Epoch milliseconds of the hour named by a ``/logs/flow/YYYY-MM-DD/HH/`` path."""
    m = r"^/logs/flow/([0-9]{4})-([0-9]{2})-([0-9]{2})/([0-9]{2})/"
    y, mo, d, h = (F.regexp_extract(path, m, i) for i in range(1, 5))
    date = F.try_to_date(F.concat_ws("-", y, mo, d), "yyyy-MM-dd")
    hour = h.try_cast("int")
    ok = (F.regexp_extract(path, m, 0) != "") & date.isNotNull() & hour.between(0, 23)
    return F.when(ok, F.unix_date(date).cast("bigint") * MS_PER_DAY + hour.cast("bigint") * MS_PER_HOUR)


def flow_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose own time is before the hour of the file they arrived in."""
    df = valid_flows(flow_lines(spark, data_dir)).where(F.col("event_time").isNotNull()).withColumn(
        "_file_ms", file_hour_start_ms(F.col("file_path")))
    late = df.where(F.col("t_ms") < F.col("_file_ms"))
    return late.select("file_path", "line_no", "phone", "event_time",
                       (F.col("_file_ms") - F.col("t_ms")).alias("lateness_ms"))


def flow_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per-phone sessions split at gaps of more than ``gap_minutes``."""
    df = valid_flows(flow_lines(spark, data_dir)).where(F.col("event_time").isNotNull())
    s = sessionize(df, "phone", "t_ms", gap_minutes * 60_000, ["up_flow", "down_flow"])
    return s.select("phone", millis_to_timestamp(F.col("session_start_ms")).alias("session_start"),
                    millis_to_timestamp(F.col("session_end_ms")).alias("session_end"),
                    "lines", "up_flow", "down_flow")


def flow_ip_count_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty IP addresses and valid lines per phone."""
    df = flows(flow_lines(spark, data_dir)).withColumn(
        "ip", F.when(F.col("is_valid") & (F.col("ip") != ""), F.col("ip")))
    return df.groupBy("phone").agg(
        F.countDistinct("ip").alias("ips"), valid_lines().alias("lines")).where(F.col("lines") > 0)


def flow_phone_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's total bytes and percentile rank (ties share the lowest rank)."""
    totals = phone_totals(flow_lines(spark, data_dir)).select("phone", "sum_flow")
    placed = with_global_position(totals, [F.asc("sum_flow")], "_pos", total="_n")
    first = placed.groupBy("sum_flow").agg(F.min("_pos").alias("_rank"))
    out = placed.join(first, "sum_flow")
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("_rank") - 1).cast("double") / (F.col("_n") - 1).cast("double"))
    return out.select("phone", "sum_flow", pct.alias("pct_rank"))


def phone_prefix_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines, distinct phones, bytes and byte share per phone-prefix bucket."""
    df = flows(flow_lines(spark, data_dir)).withColumn("bucket", prefix_bucket("phone"))
    per = df.groupBy("bucket").agg(
        valid_lines().alias("lines"), F.countDistinct("phone").alias("phones"),
        checked_sum(_line_bytes(), "sum_flow").alias("sum_flow")).where(F.col("lines") > 0)
    # At most six rows remain, so the total over all of them is cheap.
    total = F.sum("sum_flow").over(Window.partitionBy())
    return per.withColumn("share", F.col("sum_flow").cast("double") / total.cast("double"))


# --- approximate reports -----------------------------------------------------

def flow_distinct_phones_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct phones per UTC day (1% relative error)."""
    df = timed_flows(flow_lines(spark, data_dir)).withColumn("day", utc_day_of_millis(F.col("t_ms")))
    return df.groupBy("day").agg(
        F.approx_count_distinct("phone", rsd=0.01).alias("phones"), valid_lines().alias("_n")).where(
        F.col("_n") > 0).drop("_n")


def flow_traffic_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of bytes per line per UTC day."""
    df = timed_flows(flow_lines(spark, data_dir)).withColumn("day", utc_day_of_millis(F.col("t_ms")))
    q = F.percentile_approx(_line_bytes(), [0.5, 0.9, 0.99], 10000)
    per = df.groupBy("day").agg(q.alias("_q"), valid_lines().alias("_n")).where(F.col("_n") > 0)
    return per.select("day", *[F.col("_q")[i].cast("bigint").alias(n)
                               for i, n in enumerate(["p50", "p90", "p99"])])


def flow_heavy_hitters_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Phones with at least ``share`` of all valid lines.

    Counts are aggregated inside each map task before the shuffle, so the
    shuffle carries one row per phone per task; the line total is a scalar
    subquery. The reported counts are exact, well inside the allowed error.
    """
    df = flows(flow_lines(spark, data_dir)).select("phone", "up_flow")
    n = df.select(valid_lines()).scalar()
    counts = df.groupBy("phone").agg(valid_lines().alias("est_lines"))
    return counts.where((F.col("est_lines") > 0) & (F.col("est_lines") >= F.lit(share) * n))


# --- profiles ------------------------------------------------------------------

def daily_phone_features(lines: DataFrame) -> DataFrame:
    df = timed_flows(lines).withColumn("day", utc_day_of_millis(F.col("t_ms")))
    daily = df.groupBy("phone", "day").agg(
        valid_lines().alias("lines"),
        checked_sum("up_flow", "up_flow").alias("up_flow"),
        checked_sum("down_flow", "down_flow").alias("down_flow")).where(F.col("lines") > 0)
    return daily.withColumn("sum_flow", checked_add("up_flow", "down_flow", "sum_flow"))


def flow_anomaly_days(spark: SparkSession, data_dir: str, threshold: float = 3.0,
                      min_days: int = 5) -> DataFrame:
    """Phone-days whose bytes lie more than ``threshold`` standard deviations from
    the mean of that phone's other days, for phones seen on at least ``min_days`` days.

    The judged day is left out of mean and deviation, so that a spike can't hide in
    them. Phones whose other days are all equal have no deviation and are not judged."""
    return anomaly_days(daily_phone_features(flow_lines(spark, data_dir)), threshold, min_days)


def anomaly_days(daily: DataFrame, threshold: float = 3.0, min_days: int = 5) -> DataFrame:
    """The unusual rows of ``daily`` (phone, day, lines, sum_flow)."""
    stats = daily.groupBy("phone").agg(
        F.count(F.lit(1)).alias("days"), F.avg("sum_flow").alias("_mean"),
        F.var_samp("sum_flow").alias("_var"))
    off = F.col("sum_flow") - F.col("_mean")
    others = F.col("days") - 1
    spread = F.col("_var") * others
    rest = spread - off * off * F.col("days") / others
    joined = daily.join(stats, "phone").where((F.col("days") >= max(min_days, 3))).withColumn(
        "mean_daily", F.col("_mean") - off / others).withColumn(
        "std_daily", F.sqrt(F.when(rest > 1e-12 * spread, rest) / (F.col("days") - 2))).where(
        F.col("std_daily") > 0)
    z = (F.col("sum_flow") - F.col("mean_daily")) / F.col("std_daily")
    return joined.withColumn("z_score", z).where(F.abs("z_score") > threshold).select(
        "phone", "day", "lines", "sum_flow", "mean_daily", "std_daily", "z_score")


def flow_usage_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Usage profiles: k-means over each phone's daily traffic features (active days,
    mean daily lines and bytes, upload share), log-scaled and standardised. A log without
    a valid line gives no rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    daily = daily_phone_features(flow_lines(spark, data_dir))
    per_phone = daily.groupBy("phone").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.avg("lines").alias("mean_daily_lines"),
        F.avg("sum_flow").alias("mean_daily_bytes"),
        (F.sum("up_flow") / F.greatest(F.sum("sum_flow"), F.lit(1))).alias("up_share"))
    feats = per_phone.select(
        "phone", "active_days", "mean_daily_lines", "mean_daily_bytes", "up_share",
        F.log1p("active_days").alias("_f1"), F.log1p("mean_daily_lines").alias("_f2"),
        F.log1p(F.greatest("mean_daily_bytes", F.lit(0.0))).alias("_f3"),
        F.col("up_share").cast("double").alias("_f4"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_f1", "_f2", "_f3", "_f4"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
    ])
    # Without a phone there is nothing to fit.
    clustered = feats.withColumn("cluster", F.lit(0)) if feats.isEmpty() else pipeline.fit(feats).transform(feats)
    return clustered.select(
        "phone", F.col("cluster").cast("int"), "active_days", "mean_daily_lines",
        "mean_daily_bytes", "up_share")


def bucket_ranking_job(lines: DataFrame, out_dir: str, mapping: dict[str, int] | None = None) -> DataFrame:
    """Totals ranked within their phone-prefix bucket and written to ``out_dir/ranked``, one
    ``bucket=N`` folder per bucket that has phones, rows in order of their position.
    ``mapping`` gives the bucket of a prefix, by default that of ``prefix_bucket``."""
    totals = phone_totals(lines).withColumn("bucket", prefix_bucket("phone", mapping))
    ranked = with_group_position(totals, "bucket", [F.desc("sum_flow"), F.asc("phone")]).select(
        "bucket", "position", *TOTAL_COLUMNS)
    write_partitioned(ranked, f"{out_dir}/ranked", "bucket", ["position"], ["position", *TOTAL_COLUMNS])
    return ranked


def flow_ranking_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic per phone, ranked within each phone-prefix bucket."""
    return bucket_ranking_job(flow_lines(spark, data_dir), run_dir(spark, "flow_ranking_by_bucket"))


def flow_quota_crossings(spark: SparkSession, data_dir: str, quota: int = 100_000_000) -> DataFrame:
    """When each phone used up its monthly data allowance of ``quota`` bytes."""
    timed = valid_flows(flow_lines(spark, data_dir)).where(F.col("event_time").isNotNull())
    return quota_crossings(timed.select("phone", "t_ms", _line_bytes().alias("bytes")), quota)


CLEAN_COLUMNS = ["file_path", "line_no", "event_time", "day", "phone", "access_point", "ip", "host", "site_class",
                 "up_packets", "down_packets", "up_flow", "down_flow", "status"]


def clean_table_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """The good lines as a typed table in ``out_dir/clean``, one folder per day of the event, and
    the others with their file and number in ``out_dir/rejected``. Of equal lines of a file,
    which are one delivery repeated, the first is kept. A rerun replaces both tables whole.
    """
    parsed = parse_full(lines.select("file_path", "line_no", "line"))
    replace_table(parsed.where(~F.col("is_good")).select("file_path", "line_no", "line"), f"{out_dir}/rejected")
    # A line's fields follow from its text, so the parse can wait until the copies are gone.
    first = lines.groupBy("file_path", strip_one_cr("line").alias("line")).agg(F.min("line_no").alias("line_no"))
    good = parse_full(first).where("is_good").select(*CLEAN_COLUMNS)
    # Days are written by as many tasks as their size asks for.
    return replace_table(good.hint("rebalance", "day"), f"{out_dir}/clean", ["day"])


def flow_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gateway log as a typed table without repeated lines, partitioned by event day."""
    return clean_table_job(flow_lines(spark, data_dir), run_dir(spark, "flow_clean_table"))


# --- reference SQL (DuckDB) -------------------------------------------------------
# Independent statements of what the jobs return, over views named after the tables.

STRICT_LINES_SQL = r"""
WITH split_lines AS (
  SELECT file_path, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM flow_lines
), parsed AS (
  SELECT *, len(f) AS nf,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS up,
    CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS down,
    CASE WHEN regexp_full_match(replace(f[1], ' ', ''), '[+-]?[0-9]+')
         THEN TRY_CAST(replace(f[1], ' ', '') AS BIGINT) END AS t_ms
  FROM split_lines
), valid AS (
  SELECT *, f[2] AS phone FROM parsed WHERE nf >= 10 AND up IS NOT NULL AND down IS NOT NULL
), timed AS (
  SELECT *, make_timestamp(t_ms * 1000) AS t FROM valid WHERE t_ms IS NOT NULL
)
"""

PHONE_TOTALS_SQL = STRICT_LINES_SQL + """
SELECT phone, CAST(sum(up) AS BIGINT) AS up_flow, CAST(sum(down) AS BIGINT) AS down_flow,
       CAST(sum(up) + sum(down) AS BIGINT) AS sum_flow
FROM valid GROUP BY phone
"""

RANKED_PHONE_TOTALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum_flow DESC, phone) AS BIGINT) AS position, *
FROM (""" + PHONE_TOTALS_SQL + ")"

RAGGED_PHONE_TOTALS_SQL = r"""
WITH r AS (
  SELECT list_filter(string_split(regexp_replace(line, '\r$', ''), chr(9)), lambda x: x <> '') AS f
  FROM flow_lines
), p AS (
  SELECT f[2] AS phone,
    CASE WHEN regexp_full_match(f[len(f) - 2], '[+-]?[0-9]+') THEN TRY_CAST(f[len(f) - 2] AS BIGINT) END AS up,
    CASE WHEN regexp_full_match(f[len(f) - 1], '[+-]?[0-9]+') THEN TRY_CAST(f[len(f) - 1] AS BIGINT) END AS down
  FROM r WHERE len(f) >= 3
)
SELECT phone, CAST(sum(up) AS BIGINT) AS up_flow, CAST(sum(down) AS BIGINT) AS down_flow,
       CAST(sum(up) + sum(down) AS BIGINT) AS sum_flow
FROM p WHERE up IS NOT NULL AND down IS NOT NULL GROUP BY phone
"""

BUCKETED_PHONE_TOTALS_SQL = """
SELECT *, CAST(CASE substr(phone, 1, 3) WHEN '135' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2
       WHEN '138' THEN 3 WHEN '139' THEN 4 ELSE 5 END AS INTEGER) AS bucket
FROM (""" + PHONE_TOTALS_SQL + ")"

REJECTED_LINES_SQL = STRICT_LINES_SQL + """
SELECT file_path, line_no, line,
       CASE WHEN nf < 10 THEN 'short' ELSE 'not_integer' END AS reason
FROM parsed WHERE nf < 10 OR up IS NULL OR down IS NULL
"""

DAILY_PHONE_TOTALS_SQL = STRICT_LINES_SQL + """
SELECT phone, CAST(t AS DATE) AS day, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up_flow,
       CAST(sum(down) AS BIGINT) AS down_flow, CAST(sum(up) + sum(down) AS BIGINT) AS sum_flow
FROM timed GROUP BY 1, 2
"""

HOURLY_TRAFFIC_SQL = STRICT_LINES_SQL + """
SELECT date_trunc('hour', t) AS hour_start, count(*) AS lines, count(DISTINCT phone) AS phones,
       CAST(sum(up) AS BIGINT) AS up_flow, CAST(sum(down) AS BIGINT) AS down_flow
FROM timed GROUP BY 1
"""

HOURLY_WINDOWS_SQL = STRICT_LINES_SQL + """
SELECT date_trunc('hour', t) AS hour_start, count(*) AS lines,
       CAST(sum(up) AS BIGINT) AS up_flow, CAST(sum(down) AS BIGINT) AS down_flow
FROM timed GROUP BY 1
"""

TOP_HOSTS_SQL = STRICT_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, host) AS INTEGER) AS rank, host, bytes, lines
FROM (SELECT translate(f[5], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
             CAST(sum(up + down) AS BIGINT) AS bytes, count(*) AS lines
      FROM valid WHERE f[5] <> '' GROUP BY 1)
ORDER BY bytes DESC, host LIMIT 20
"""

ACCESS_POINT_TOTALS_SQL = STRICT_LINES_SQL + """
SELECT upper(split_part(f[3], ':', 1)) AS access_point, count(*) AS lines,
       count(DISTINCT phone) AS phones, CAST(sum(up + down) AS BIGINT) AS sum_flow
FROM valid GROUP BY 1
"""

STATUS_COUNTS_SQL = STRICT_LINES_SQL + """
SELECT CASE WHEN nf >= 11 THEN f[11] END AS status, count(*) AS lines FROM valid GROUP BY 1
"""

DUPLICATE_LINES_SQL = r"""
SELECT file_path, line, count(*) AS copies FROM flow_lines
WHERE NOT regexp_full_match(line, '[ \t\r]*')
GROUP BY 1, 2 HAVING count(*) >= 2
"""

LATE_LINES_SQL = STRICT_LINES_SQL + r"""
, files AS (
  SELECT *, epoch_ms(strptime(regexp_extract(file_path, '^/logs/flow/([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2})/', 1),
                              '%Y-%m-%d/%H')) AS file_ms
  FROM timed WHERE regexp_matches(file_path, '^/logs/flow/[0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2}/')
)
SELECT file_path, line_no, phone, t AS event_time, file_ms - t_ms AS lateness_ms
FROM files WHERE t_ms < file_ms
"""

SESSIONS_SQL = STRICT_LINES_SQL + """
, gaps AS (
  SELECT phone, t_ms, up, down,
         CASE WHEN lag(t_ms) OVER w IS NULL OR t_ms - lag(t_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS s
  FROM timed WINDOW w AS (PARTITION BY phone ORDER BY t_ms)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY phone ORDER BY t_ms ROWS UNBOUNDED PRECEDING) AS sid FROM gaps
)
SELECT phone, make_timestamp(min(t_ms) * 1000) AS session_start,
       make_timestamp(max(t_ms) * 1000) AS session_end, count(*) AS lines,
       CAST(sum(up) AS BIGINT) AS up_flow, CAST(sum(down) AS BIGINT) AS down_flow
FROM numbered GROUP BY phone, sid
"""

IP_COUNT_SQL = STRICT_LINES_SQL + """
SELECT phone, count(DISTINCT CASE WHEN f[4] <> '' THEN f[4] END) AS ips, count(*) AS lines
FROM valid GROUP BY phone
"""

PHONE_PERCENTILE_SQL = """
SELECT phone, sum_flow, percent_rank() OVER (ORDER BY sum_flow) AS pct_rank
FROM (""" + PHONE_TOTALS_SQL + ")"

PREFIX_BUCKETS_SQL = STRICT_LINES_SQL + """
SELECT bucket, count(*) AS lines, count(DISTINCT phone) AS phones, CAST(sum(up + down) AS BIGINT) AS sum_flow,
       sum(up + down) / sum(sum(up + down)) OVER () AS share
FROM (SELECT *, CAST(CASE substr(phone, 1, 3) WHEN '135' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2
             WHEN '138' THEN 3 WHEN '139' THEN 4 ELSE 5 END AS INTEGER) AS bucket FROM valid)
GROUP BY bucket
"""

PARSER_DISAGREEMENT_SQL = r"""
WITH s AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS body FROM flow_lines
), p AS (
  SELECT file_path, line_no,
         string_split(regexp_replace(body, '\t+$', ''), chr(9)) AS sf,
         list_filter(string_split(body, chr(9)), lambda x: x <> '') AS rf
  FROM s
), v AS (
  SELECT file_path, line_no, sf, rf,
    CASE WHEN regexp_full_match(sf[9], '[+-]?[0-9]+') THEN TRY_CAST(sf[9] AS BIGINT) END AS su,
    CASE WHEN regexp_full_match(sf[10], '[+-]?[0-9]+') THEN TRY_CAST(sf[10] AS BIGINT) END AS sd,
    CASE WHEN len(rf) >= 3 AND regexp_full_match(rf[len(rf) - 2], '[+-]?[0-9]+') THEN TRY_CAST(rf[len(rf) - 2] AS BIGINT) END AS ru,
    CASE WHEN len(rf) >= 3 AND regexp_full_match(rf[len(rf) - 1], '[+-]?[0-9]+') THEN TRY_CAST(rf[len(rf) - 1] AS BIGINT) END AS rd
  FROM p
), t AS (
  SELECT file_path, line_no,
    CASE WHEN len(sf) >= 10 AND su IS NOT NULL AND sd IS NOT NULL THEN sf[2] END AS strict_phone,
    CASE WHEN len(sf) >= 10 AND su IS NOT NULL AND sd IS NOT NULL THEN su END AS strict_up,
    CASE WHEN len(sf) >= 10 AND su IS NOT NULL AND sd IS NOT NULL THEN sd END AS strict_down,
    CASE WHEN ru IS NOT NULL AND rd IS NOT NULL THEN rf[2] END AS ragged_phone,
    CASE WHEN ru IS NOT NULL AND rd IS NOT NULL THEN ru END AS ragged_up,
    CASE WHEN ru IS NOT NULL AND rd IS NOT NULL THEN rd END AS ragged_down
  FROM v
)
SELECT * FROM t
WHERE strict_phone IS DISTINCT FROM ragged_phone OR strict_up IS DISTINCT FROM ragged_up
   OR strict_down IS DISTINCT FROM ragged_down
"""

HEAVY_HITTERS_SQL = STRICT_LINES_SQL + """
SELECT phone, count(*) AS est_lines FROM valid GROUP BY phone
HAVING count(*) >= 0.01 * (SELECT count(*) FROM valid)
"""

RANKED_BUCKETS_SQL = """
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY sum_flow DESC, phone) AS position,
       phone, up_flow, down_flow, sum_flow
FROM (""" + BUCKETED_PHONE_TOTALS_SQL + ")"

QUOTA_CROSSINGS_SQL = STRICT_LINES_SQL + """
, s AS (SELECT phone, t, CAST(date_trunc('month', t) AS DATE) AS month, sum(up + down) AS bytes FROM timed GROUP BY 1, 2),
u AS (SELECT *, sum(bytes) OVER (PARTITION BY phone, month ORDER BY t) AS used FROM s)
SELECT phone, month, min(t) AS crossed_at, CAST(arg_min(used, t) AS BIGINT) AS used_bytes
FROM u WHERE used >= 100000000 GROUP BY 1, 2
"""

CLEAN_LINES_SQL = r"""
WITH s AS (SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS text FROM flow_lines),
f AS (SELECT *, string_split(text, chr(9)) AS f FROM s),
g AS (SELECT *, CASE WHEN len(f) = 10 THEN list_concat(f[1:5], [''], f[6:10]) ELSE f END AS g FROM f),
n AS (SELECT *, list_transform([replace(g[1], ' ', ''), g[7], g[8], g[9], g[10]],
        lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS n FROM g WHERE len(g) = 11),
k AS (SELECT *, row_number() OVER (PARTITION BY file_path, text ORDER BY line_no) AS copy FROM n
      WHERE len(list_filter(n, lambda x: x IS NULL)) = 0 AND n[1] BETWEEN -62135596800000 AND 253402300799999)
SELECT file_path, line_no, make_timestamp(n[1] * 1000) AS event_time, CAST(make_timestamp(n[1] * 1000) AS DATE) AS day,
       g[2] AS phone, g[3] AS access_point, g[4] AS ip, g[5] AS host, g[6] AS site_class, n[2] AS up_packets,
       n[3] AS down_packets, n[4] AS up_flow, n[5] AS down_flow, g[11] AS status
FROM k WHERE copy = 1
"""
