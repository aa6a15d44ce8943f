"""Stream sinks and helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def parquet_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files below ``source`` as a stream, oldest file first; all new files
    together unless ``files_per_batch`` limits them."""
    stream = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source)


def changelog_writer(path: str):
    """A ``foreachBatch`` function that stores each batch's changed rows under
    ``path/batch_id=N``. A replayed batch overwrites its own folder, so the
    changelog stays exactly-once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_from_changelog(spark: SparkSession, path: str, keys: Sequence[str],
                          order: str = "batch_id") -> DataFrame:
    """The newest version, by ``order``, of every key in a changelog written by ``changelog_writer``."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in (*keys, "batch_id", order)]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return log.groupBy(*keys).agg(last.alias("_l")).select(*keys, *[F.col("_l")[c].alias(c) for c in cols])


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on disk and key by key, as stateful
    processors need it; the session's own choice is restored afterwards."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
