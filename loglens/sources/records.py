"""Readers that parse the text record formats of the jobs' inputs.

Each reader takes a file or folder and returns a typed DataFrame; ``file_path``
and the raw ``line`` are kept where a reader can reject lines. ``on_malformed``
is 'drop' (leave rejected lines out), 'keep' (return them with null fields and
``is_valid`` false) or 'error' (fail the job on the first one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.flowlog import parse_ragged, parse_strict
from loglens.functions.grading import parse_exam
from loglens.functions.parsing import parse_int, parse_long, strip_one_cr
from loglens.sources.text import read_lines, read_placed_lines

# Decimal numbers as Double.parseDouble reads them, without its type suffixes and
# hexadecimal forms.
NUMBER_PATTERN = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"


def _handle(df: DataFrame, on_malformed: str, what: str) -> DataFrame:
    df = df.withColumn("line", strip_one_cr("line"))
    if on_malformed == "keep":
        return df
    if on_malformed == "drop":
        return df.where("is_valid").drop("is_valid")
    if on_malformed == "error":
        check = F.when(F.col("is_valid"), F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit(f"malformed {what} line in "), F.col("file_path"), F.lit(": "), F.col("line"))))
        return df.where(check.isNotNull()).drop("is_valid")
    raise ValueError(f"on_malformed must be 'drop', 'keep' or 'error', not {on_malformed!r}")


def read_flow_log(spark: SparkSession, path: str, on_malformed: str = "error") -> DataFrame:
    """Traffic log text with the strict parser: ``file_path``, ``line``, ``phone``,
    ``up_flow``, ``down_flow`` (fields 1, 8 and 9), ``reason``."""
    df = parse_strict(read_lines(spark, path, strip_cr=False)).select(
        "file_path", "line", "phone", "up_flow", "down_flow", "reason", "is_valid")
    return _handle(df, on_malformed, "flow log")


def read_flow_log_ragged(spark: SparkSession, path: str, on_malformed: str = "error") -> DataFrame:
    """Traffic log text with the older parser that drops empty fields and reads
    the flows third- and second-last."""
    df = parse_ragged(read_lines(spark, path, strip_cr=False)).select(
        "file_path", "line", "phone", "up_flow", "down_flow", "is_valid")
    return _handle(df, on_malformed, "flow log")


def read_scores(spark: SparkSession, path: str, on_malformed: str = "error") -> DataFrame:
    """``subject,name,score`` lines; extra fields are ignored. The score is a decimal
    number, with an exponent if need be, or NaN, Infinity or -Infinity; any other line
    is malformed."""
    f = F.split(strip_one_cr("line"), ",")
    score = F.get(f, 2)
    df = read_lines(spark, path, strip_cr=False).select(
        "file_path", "line", F.get(f, 0).alias("subject"), F.get(f, 1).alias("name"),
        F.when(score.rlike(NUMBER_PATTERN), score.try_cast("double")).alias("score"))
    return _handle(df.withColumn("is_valid", F.col("score").isNotNull()), on_malformed, "score")


def read_exams(spark: SparkSession, path: str, on_malformed: str = "error") -> DataFrame:
    """``course,name,s1,...,sn`` lines: ``course``, ``name``, ``scores`` array<int>."""
    df = parse_exam(read_lines(spark, path, strip_cr=False)).select(
        "file_path", "line", "course", "name", "scores", "reason", "is_valid")
    return _handle(df, on_malformed, "exam")


def read_adjacency(spark: SparkSession, path: str, key: str = "person", values: str = "friends",
                   on_malformed: str = "error") -> DataFrame:
    """``key:v1,v2,...`` lines (plain or inverted lists) as ``key`` and an array ``values``.
    Fields after the second are ignored, and so are empty parts of the list; a line
    without any other part is malformed."""
    f = F.split(strip_one_cr("line"), ":")
    found = F.array_remove(F.split(F.coalesce(F.get(f, 1), F.lit("")), ","), "")
    df = read_lines(spark, path, strip_cr=False).select("file_path", "line", F.get(f, 0).alias(key), found.alias(values))
    return _handle(df.withColumn("is_valid", F.size(values) > 0), on_malformed, "adjacency")


def read_movie_tables(spark: SparkSession, movies_path: str, ratings_path: str,
                      on_malformed: str = "error") -> tuple[DataFrame, DataFrame]:
    """``movie_id::movie_name::movie_type`` and ``user_id::movie_id::rate::ts``.

    Lines are split from the left and further fields ignored; the type stays one '|'-joined
    string. A movie line needs three fields, a rating line four with integers in the last
    two. ``place`` orders the movie lines as the files do, so that the last line of an id can
    be told.
    """
    f = F.split(strip_one_cr("line"), "::")
    films = read_placed_lines(spark, movies_path).select(
        "file_path", "line", F.get(f, 0).alias("movie_id"), F.get(f, 1).alias("movie_name"),
        F.get(f, 2).alias("movie_type"), "place")
    rates = read_lines(spark, ratings_path, strip_cr=False).select(
        "file_path", "line", F.get(f, 0).alias("user_id"), F.get(f, 1).alias("movie_id"),
        parse_int(F.get(f, 2)).alias("rate"), parse_long(F.get(f, 3)).alias("ts"))
    return (_handle(films.withColumn("is_valid", F.col("movie_type").isNotNull()), on_malformed, "movie"),
            _handle(rates.withColumn("is_valid", F.col("rate").isNotNull() & F.col("ts").isNotNull()), on_malformed, "rating"))
