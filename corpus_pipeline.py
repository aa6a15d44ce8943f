"""Training corpus from raw documents: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and returns a
DataFrame, which is written as a table and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm.contamination import drop_contaminated
from loglens.llm.mixing import mix_sources
from loglens.llm.near_duplicates import drop_near_duplicates
from loglens.llm.quality import drop_low_quality
from loglens.llm.queries import store_tokens
from loglens.llm.storage import Workspace


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled as good are the trusted target."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return drop_low_quality(docs, labels.where("quality = 1"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of each source as often as its target weight asks for."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as stored token blocks, one row per stored document."""
    return store_tokens(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("token blocks", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
