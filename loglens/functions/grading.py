"""Exam sheet parsing and grading.

A sheet line is ``course,name,s1,...,sn``: two labels and zero or more integer
scores. The mean is rounded half up (floor of mean + 0.5, so 59.5 gives 60 and
-2.5 gives -2) and a line with no scores averages 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import (
    INTEGER_PATTERN,
    parsed_columns,
    split_dropping_trailing,
    strip_one_cr,
)

PASS_THRESHOLD = 60


def parse_exam(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``course``, ``name``, ``scores`` (array<int>), ``reason``
    ('too_few_fields', 'bad_score' or null) and ``is_valid``."""
    source = list(df.columns)
    fc = F.col("_exam_fields")
    parsed = df.withColumn("_exam_fields", split_dropping_trailing(strip_one_cr(line), ","))
    parsed = parsed.withColumn("_raw", F.slice(fc, 3, F.greatest(F.size(fc) - 2, F.lit(0))))
    good = F.forall("_raw", lambda x: x.rlike(INTEGER_PATTERN) & x.try_cast("int").isNotNull())
    parsed = parsed.withColumn("_few", F.size(fc) < 2).withColumn("_good", good)
    few = F.col("_few")
    reason = F.when(few, F.lit("too_few_fields")).when(~F.col("_good"), F.lit("bad_score"))
    parsed = (parsed.withColumn("reason", reason)
              .withColumn("is_valid", F.col("reason").isNull())
              .withColumn("course", F.when(~few, F.get(fc, 0)))
              .withColumn("name", F.when(~few, F.get(fc, 1)))
              .withColumn("scores", F.when(F.col("is_valid"),
                                           F.transform("_raw", lambda x: x.cast("int")))))
    return parsed_columns(parsed, source, ["reason", "is_valid", "course", "name", "scores"])


def mean_score(scores: Column | str = "scores") -> Column:
    """Mean of an int array rounded half up to a bigint; 0 for an empty array."""
    s = F.col(scores) if isinstance(scores, str) else scores
    total = F.aggregate(s, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))
    n = F.size(s)
    return F.when(n > 0, F.floor(total.cast("double") / n + 0.5)).otherwise(F.lit(0)).cast("bigint")


def with_mean_score(df: DataFrame, scores: str = "scores") -> DataFrame:
    return df.withColumn("avg_score", mean_score(scores))


def with_pass_fail(df: DataFrame, threshold: int = PASS_THRESHOLD) -> DataFrame:
    """``route`` is 'pass' when the rounded mean is at least ``threshold``."""
    return df.withColumn(
        "route", F.when(F.col("avg_score") >= threshold, F.lit("pass")).otherwise(F.lit("fail")))
