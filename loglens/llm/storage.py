"""Intermediate tables of multi-step corpus jobs, kept in the session's shared folder.

A stored table cuts the lineage: if an executor is lost later, only work after the
table is repeated, and every executor can read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.session import run_dir


class Workspace:
    """A fresh folder for the tables of one run of ``job``."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._dir = run_dir(spark, job)
        self._made = 0

    def path(self, name: str) -> str:
        self._made += 1
        return f"{self._dir}/{self._made:03d}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet and read back."""
        path = self.path(name)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
