"""Packing of small files into archives."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import run_dir


def _fill_in_order(capacity: int):
    """A ``mapInPandas`` function that numbers the archives of one sorted partition from 0,
    opening a new one whenever the next file no longer fits."""
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, used = 0, 0
        for batch in batches:
            numbers = []
            for size in batch["size"]:
                if used + size > capacity:
                    archive, used = archive + 1, 0
                used += size
                numbers.append(archive)
            yield batch.assign(archive=numbers)
    return fill


def pack_neighbours(files: DataFrame, capacity: int) -> DataFrame:
    """``path``, ``size`` and ``archive`` for files of 1 to ``capacity`` bytes.

    In byte order of path each archive holds files that directly follow each other. No archive
    exceeds ``capacity``, and any two neighbours together do, so there are fewer than twice as
    many as the fewest possible. Archives are numbered from 1.

    Ranges of paths are packed in parallel. The last archive of a range and the first of the
    next are joined if they fit together, which takes only two sizes of every range.
    """
    spark = files.sparkSession
    path = f"{run_dir(spark, 'archives')}/ranges"
    ranges = files.select("path", "size").repartitionByRange("path").sortWithinPartitions("path")
    ranges.mapInPandas(_fill_in_order(capacity), "path string, size bigint, archive bigint").withColumn(
        "part", F.spark_partition_id()).write.parquet(path)
    packed = spark.read.schema("path string, size bigint, archive bigint, part int").parquet(path)

    sizes = packed.groupBy("part", "archive").agg(F.sum("size").alias("size"))
    ends = sizes.groupBy("part").agg(F.min_by("size", "archive").alias("first"), F.max_by("size", "archive").alias("last"),
                                     F.max("archive").alias("highest")).orderBy("part").collect()
    starts, number, used = [], 0, capacity
    for end in ends:
        joined = used + end["first"] <= capacity
        start = number if joined else number + 1
        used = end["last"] + (used if joined and end["highest"] == 0 else 0)
        number = start + end["highest"]
        starts.append((end["part"], start))
    # One row for each range, however many files there are.
    offsets = F.broadcast(spark.createDataFrame(starts, "part int, start bigint"))
    return packed.join(offsets, "part").select("path", "size", (F.col("start") + F.col("archive")).alias("archive"))
