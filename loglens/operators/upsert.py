"""A keyed table updated in place, one merge per batch of incoming rows.

The table is Parquet, partitioned into ``buckets`` hash buckets of its key. A
merge reads only the buckets the incoming rows touch, merges them, writes the
merged buckets to a staging table (they are read from the files about to be
replaced, so the lineage must be cut), and overwrites just those bucket folders
with dynamic partition overwrite.

A ledger table next to the data records each batch twice: 'staged' once its
merged buckets are safely written, 'done' once they replaced the live buckets.
Running a done batch again is a no-op; a batch that stopped after staging is
finished from its staged buckets, which were merged from the state before the
batch, so re-applying them never counts the batch twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


Merge = Callable[[DataFrame, DataFrame], DataFrame]
_LEDGER_SCHEMA = StructType([StructField("batch", StringType()), StructField("state", StringType())])


class BucketedTable:
    """A Parquet table at ``path`` keyed by ``keys`` with ``schema`` columns."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
                 buckets: int = 8):
        self.spark, self.path, self.keys, self.schema, self.buckets = (
            spark, path.rstrip("/"), list(keys), schema, buckets)
        self.data_path = f"{self.path}/data"
        self.ledger_path = f"{self.path}/ledger"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame:
        schema = StructType(self.schema.fields + [StructField("_bucket", self._int())])
        try:
            df = self.spark.read.schema(schema).parquet(self.data_path)
        except Exception as err:  # no data folder yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            df = self.spark.createDataFrame([], schema)
        return df

    @staticmethod
    def _int():
        from pyspark.sql.types import IntegerType
        return IntegerType()

    def table(self) -> DataFrame:
        return self.read().drop("_bucket")

    def ledger(self) -> dict[str, set[str]]:
        """Recorded states per batch id (two rows per batch at most, so it stays small)."""
        try:
            rows = self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.ledger_path).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return {}
        out: dict[str, set[str]] = {}
        for r in rows:
            out.setdefault(r.batch, set()).add(r.state)
        return out

    def applied(self) -> set[str]:
        """Batch ids already merged into the live buckets."""
        return {b for b, states in self.ledger().items() if "done" in states}

    def _record(self, batch_id: str, state: str) -> None:
        self.spark.createDataFrame([(batch_id, state)], _LEDGER_SCHEMA).write.mode(
            "append").parquet(self.ledger_path)

    def _stage_path(self, batch_id: str) -> str:
        return f"{self.path}/staging/batch={uuid.uuid5(uuid.NAMESPACE_URL, batch_id).hex}"

    def _publish(self, stage: str) -> None:
        (self.spark.read.parquet(stage).repartition(self.buckets, "_bucket")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(self.data_path))

    def merge(self, batch_id: str, incoming: DataFrame, merge: Merge,
              ledger: dict[str, set[str]] | None = None) -> bool:
        """Merge ``incoming`` (the table's columns) with ``merge(current, incoming)``
        unless ``batch_id`` was applied already. Pass ``ledger`` (from
        ``ledger()``, kept up to date here) to avoid re-reading it for every
        batch of a run. Returns whether it ran."""
        ledger = self.ledger() if ledger is None else ledger
        interrupted = [batch for batch, states in ledger.items() if states == {"staged"}]
        for batch in interrupted:  # its buckets may be half written
            self._finish(batch, ledger)
        states = ledger.setdefault(batch_id, set())
        if "done" in states:
            return batch_id in interrupted
        inc = incoming.withColumn("_bucket", self._bucket())
        touched = inc.select("_bucket").distinct()
        current = self.read().join(touched, "_bucket", "left_semi").drop("_bucket")
        merged = merge(current, inc.drop("_bucket")).select(*self.schema.fieldNames())
        merged.withColumn("_bucket", self._bucket()).write.mode("overwrite").parquet(self._stage_path(batch_id))
        self._record(batch_id, "staged")
        states.add("staged")
        self._finish(batch_id, ledger)
        return True

    def _finish(self, batch_id: str, ledger: dict[str, set[str]]) -> None:
        self._publish(self._stage_path(batch_id))
        self._record(batch_id, "done")
        ledger[batch_id].add("done")


def add_merge(keys: Sequence[str], measures: Sequence[str]) -> Merge:
    """Merge that adds incoming measures to stored ones; new keys are inserted."""
    from loglens.functions.aggregates import checked_add

    def run(current: DataFrame, incoming: DataFrame) -> DataFrame:
        c = current.select(*keys, *[F.col(m).alias("_c_" + m) for m in measures])
        i = incoming.select(*keys, *[F.col(m).alias("_i_" + m) for m in measures])
        j = c.join(i, list(keys), "full_outer")
        return j.select(*keys, *[checked_add(F.coalesce(F.col("_c_" + m), F.lit(0)),
                                             F.coalesce(F.col("_i_" + m), F.lit(0)), m).alias(m)
                                 for m in measures])
    return run


def newest_merge(keys: Sequence[str], order: Sequence[str]) -> Merge:
    """Merge that keeps, per key, the row with the greatest ``order`` tuple; the
    result does not depend on how often or in which order batches are merged."""
    def run(current: DataFrame, incoming: DataFrame) -> DataFrame:
        both = current.unionByName(incoming.select(*current.columns))
        rest = [c for c in current.columns if c not in keys]
        best = F.max(F.struct(*[F.col(o) for o in order], *[F.col(c) for c in rest if c not in order]))
        return both.groupBy(*keys).agg(best.alias("_b")).select(
            *keys, *[F.col("_b")[c].alias(c) for c in rest])
    return run
