"""Subject score jobs over ``score_records`` (subject, name, score).

Rows with a null or NaN score are left out; everything else counts as written,
repeats included. Subjects and names compare byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ordering import secondary_sort, top_n_per_group
from loglens.plans.tables import table
from loglens.session import run_dir
from loglens.sources.sinks import write_delimited


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    df = table(spark, data_dir, "score_records")
    return df.where(F.col("score").isNotNull() & ~F.isnan("score"))


def top_scores(scores: DataFrame, n: int) -> DataFrame:
    """At most ``n`` records per subject, score descending then name ascending,
    ordered by subject descending then rank."""
    top = top_n_per_group(scores, n, ["subject"], [F.desc("score"), F.asc("name")])
    return top.select("subject", F.col("rank").cast("int"), "name", "score").orderBy(
        F.desc("subject"), F.asc("rank"))


def top_scores_job(scores: DataFrame, n: int, out_dir: str) -> DataFrame:
    top = top_scores(scores, n)
    write_delimited(top, f"{out_dir}/top", ["subject", "name", "score"])
    return top


def top_scores_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best records per subject, written as subject, name, score text."""
    return top_scores_job(scored(spark, data_dir), 5, run_dir(spark, "top_scores_per_subject"))


def top3_scores_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best records per subject, written as text."""
    return top_scores_job(scored(spark, data_dir), 3, run_dir(spark, "top3_scores_per_subject"))


def score_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records by subject descending, score descending, name ascending."""
    ranked = secondary_sort(scored(spark, data_dir).select("subject", "name", "score"),
                            ["subject", "score"], ["name"])
    return ranked.select("position", "subject", "name", "score")


def subject_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: records, distinct students, mean, minimum and maximum score."""
    return scored(spark, data_dir).groupBy("subject").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("name").alias("students"),
        F.avg("score").alias("avg_score"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"))


def dense_rank_within(df: DataFrame, group: str, value: str, name: str = "dense_rank") -> DataFrame:
    """Dense rank of ``value`` descending within ``group``.

    The rank depends only on the distinct values of a group, so it is computed
    on the distinct (group, value) pairs and joined back; a subject holding a
    third of the rows never has to fit into one window task.
    """
    distinct = df.select(group, value).distinct()
    from pyspark.sql import Window
    ranks = distinct.withColumn(
        name, F.dense_rank().over(Window.partitionBy(group).orderBy(F.desc(value))).cast("int"))
    return df.join(ranks, [group, value])


def score_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the dense rank of its score within its subject."""
    ranked = dense_rank_within(scored(spark, data_dir), "subject", "score")
    return ranked.select("subject", "name", "score", "dense_rank")


def student_best_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every name, its highest score and that record's subject (the smallest
    subject on ties)."""
    best = F.min(F.struct((-F.col("score")).alias("neg"), F.col("subject")))
    per = scored(spark, data_dir).groupBy("name").agg(best.alias("_b"))
    return per.select("name", F.col("_b.subject").alias("subject"),
                      (-F.col("_b.neg")).alias("score"))


def score_histogram(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Records per subject in ``width``-point bands; band = floor(score / width) * width."""
    band = (F.floor(F.col("score") / width) * width).cast("int")
    return scored(spark, data_dir).withColumn("band", band).groupBy("subject", "band").agg(
        F.count(F.lit(1)).alias("records"))


# --- reference SQL (DuckDB) -------------------------------------------------------

SCORED_SQL = "WITH s AS (SELECT * FROM score_records WHERE score IS NOT NULL AND NOT isnan(score))\n"

TOP5_SCORES_SQL = SCORED_SQL + """
SELECT subject, CAST(rank AS INTEGER) AS rank, name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY score DESC, name) AS rank FROM s)
WHERE rank <= 5
"""

TOP3_SCORES_SQL = TOP5_SCORES_SQL.replace("rank <= 5", "rank <= 3")

SECONDARY_SORT_SQL = SCORED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY subject DESC, score DESC, name) AS BIGINT) AS position,
       subject, name, score FROM s
"""

SUBJECT_STATS_SQL = SCORED_SQL + """
SELECT subject, count(*) AS records, count(DISTINCT name) AS students, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score FROM s GROUP BY subject
"""

DENSE_RANK_SQL = SCORED_SQL + """
SELECT subject, name, score,
       CAST(dense_rank() OVER (PARTITION BY subject ORDER BY score DESC) AS INTEGER) AS dense_rank FROM s
"""

BEST_SUBJECT_SQL = SCORED_SQL + """
SELECT name, subject, score FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY score DESC, subject) AS r FROM s)
WHERE r = 1
"""

SCORE_BANDS_SQL = SCORED_SQL + """
SELECT subject, CAST(floor(score / 10) * 10 AS INTEGER) AS band, count(*) AS records
FROM s GROUP BY 1, 2
"""

# What score text files hold after a comma in a subject or name has shifted the fields.
LOADED_SCORES_SQL = """
SELECT f[1] AS subject, f[2] AS name, CAST(f[3] AS DOUBLE) AS score FROM (
  SELECT string_split(regexp_replace(concat(subject, ',', name, ',', score), '[\\r\\n]', ' ', 'g'), ',') AS f FROM score_records)
WHERE regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|nan|-?inf')
"""
