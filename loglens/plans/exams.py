"""Exam sheet jobs over ``exam_lines`` (one row per sheet line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.grading import PASS_THRESHOLD, parse_exam, with_mean_score, with_pass_fail
from loglens.plans.tables import table
from loglens.session import run_dir
from loglens.sources.sinks import write_routed


def graded(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_exam(table(spark, data_dir, "exam_lines"))
    return with_mean_score(parsed.where("is_valid"))


def exam_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean score of every well-formed sheet line."""
    return graded(spark, data_dir).select(
        "file_path", "line_no", "course", "name", F.size("scores").cast("int").alias("scores"),
        "avg_score")


def exam_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed sheet line with the reason."""
    parsed = parse_exam(table(spark, data_dir, "exam_lines"))
    return parsed.where(~F.col("is_valid")).select("file_path", "line_no", "line", "reason")


def grade_exams(lines: DataFrame, out_dir: str, threshold: int = PASS_THRESHOLD) -> DataFrame:
    """Grade every line and route it to ``route=pass`` or ``route=fail`` text
    folders (course, name, avg_score); malformed lines go to ``rejected``.
    Returns the graded rows with their route."""
    parsed = parse_exam(lines)
    grades = with_pass_fail(with_mean_score(parsed.where("is_valid")), threshold)
    write_routed(grades, f"{out_dir}/routed", "route", ["course", "name", "avg_score"],
                 sort_by=["course", "name"])
    parsed.where(~F.col("is_valid")).select("file_path", "line_no", "line", "reason").write.mode(
        "overwrite").parquet(f"{out_dir}/rejected")
    return grades.select("course", "name", F.col("avg_score").cast("bigint"), F.col("route").cast("string"))


def exam_grades_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per sheet line, routed to pass and fail outputs."""
    return grade_exams(table(spark, data_dir, "exam_lines"), run_dir(spark, "exam_grades_routed"))


def exam_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: well-formed sheets, passing sheets and the pass rate."""
    df = with_pass_fail(graded(spark, data_dir))
    per = df.groupBy("course").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count(F.when(F.col("route") == "pass", 1)).alias("passed"))
    return per.withColumn("pass_rate", F.col("passed").cast("double") / F.col("sheets"))


def student_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: well-formed sheets, courses sat, courses passed by at least one sheet, and
    the names of the others."""
    courses = with_pass_fail(graded(spark, data_dir)).groupBy("name", "course").agg(
        F.count(F.lit(1)).alias("sheets"), F.bool_or(F.col("route") == "pass").alias("is_passed"))
    return courses.groupBy("name").agg(
        F.sum("sheets").alias("sheets"), F.count(F.lit(1)).alias("courses"), F.count_if("is_passed").alias("passed"),
        F.sort_array(F.collect_list(F.when(~F.col("is_passed"), F.col("course")))).alias("open_courses"))


# --- reference SQL (DuckDB) -------------------------------------------------------

EXAM_PARSE_SQL = r"""
WITH f AS (
  SELECT file_path, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
  FROM exam_lines
), p AS (
  SELECT *, list_slice(f, 3, len(f)) AS raw FROM f
), v AS (
  SELECT *,
    len(f) < 2 AS few,
    len(list_filter(raw, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS INTEGER) IS NULL)) > 0 AS bad
  FROM p
), g AS (
  SELECT file_path, line_no, f[1] AS course, f[2] AS name, CAST(len(raw) AS INTEGER) AS scores,
    CASE WHEN len(raw) = 0 THEN 0
         ELSE CAST(floor(list_sum(list_transform(raw, lambda x: CAST(x AS BIGINT))) / len(raw) + 0.5) AS BIGINT)
    END AS avg_score
  FROM v WHERE NOT few AND NOT bad
)
"""

EXAM_MEANS_SQL = EXAM_PARSE_SQL + "SELECT * FROM g"

EXAM_ROUTES_SQL = EXAM_PARSE_SQL + """
SELECT course, name, avg_score, CASE WHEN avg_score >= 60 THEN 'pass' ELSE 'fail' END AS route FROM g
"""

EXAM_REJECTS_SQL = EXAM_PARSE_SQL.replace("\n), g AS (", "\n), unused AS (") + """
SELECT file_path, line_no, line, CASE WHEN few THEN 'too_few_fields' ELSE 'bad_score' END AS reason
FROM v WHERE few OR bad
"""

EXAM_PASS_RATES_SQL = EXAM_PARSE_SQL + """
SELECT course, count(*) AS sheets, count(*) FILTER (WHERE avg_score >= 60) AS passed,
       count(*) FILTER (WHERE avg_score >= 60) / count(*) AS pass_rate FROM g GROUP BY course
"""

REPORT_CARDS_SQL = EXAM_PARSE_SQL + """
, c AS (SELECT name, course, count(*) AS sheets, max(avg_score) >= 60 AS passed FROM g GROUP BY 1, 2)
SELECT name, CAST(sum(sheets) AS BIGINT) AS sheets, count(*) AS courses, count(*) FILTER (WHERE passed) AS passed,
       coalesce(list_sort(list(course) FILTER (WHERE NOT passed)), []) AS open_courses FROM c GROUP BY 1
"""
