"""Change detection over keyed values: snapshot diffs and ordered change feeds.

A write is a row ``(key, seq, value)``; ``seq`` orders a key's writes and a null
value deletes the key. Rows with the same ``seq`` are one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.sequences import DEFAULT_ROWS_PER_BUCKET, with_previous


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keys that differ between two snapshots: 'add' (only in new), 'delete'
    (only in old) or 'update' (values differ; null equals null only)."""
    o = old.select(F.col(key).alias("key"), F.col(value).alias("old_value"), F.lit(True).alias("_o"))
    n = new.select(F.col(key).alias("key"), F.col(value).alias("new_value"), F.lit(True).alias("_n"))
    j = o.join(n, "key", "full_outer")
    change = (F.when(F.col("_o").isNull(), F.lit("add"))
              .when(F.col("_n").isNull(), F.lit("delete"))
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("update")))
    return j.select("key", change.alias("change"), "old_value", "new_value").where(
        F.col("change").isNotNull())


def distinct_writes(log: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """One row per write (rows sharing a ``seq`` are copies)."""
    return log.dropDuplicates([key, seq])


def change_labels(writes: DataFrame, key: str = "key", seq: str = "seq", value: str = "value",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Label every write against the state its previous write left.

    'add': state absent (no earlier write or a delete) and value not null;
    'update': state present and value not null, even if equal; 'delete': state
    present and value null; a null on an absent state gives no row. Adds
    ``change`` and ``previous_value``. Copies of a write are dropped on the way:
    they sit next to each other in ``seq`` order.
    """
    w = with_previous(writes.select(key, seq, value), [key], seq, [value], prefix="_p_",
                      rows_per_bucket=rows_per_bucket)
    w = w.where(F.col("_p_" + seq).isNull() | (F.col("_p_" + seq) != F.col(seq)))
    present = F.col("_p_" + value).isNotNull()
    v = F.col(value)
    change = (F.when(~present & v.isNotNull(), F.lit("add"))
              .when(present & v.isNotNull(), F.lit("update"))
              .when(present & v.isNull(), F.lit("delete")))
    return w.select(F.col(key).alias("key"), F.col(seq).alias("seq"), change.alias("change"),
                    F.col(value).alias("value"),
                    F.col("_p_" + value).alias("previous_value")).where(F.col("change").isNotNull())


def changed_writes(log: DataFrame, key: str = "key", seq: str = "seq", value: str = "value", ts: str = "ts",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The writes that left their key in another state than before, null standing for
    absent: ``key``, ``seq``, ``value``, ``ts``. A copy of a write never changes anything."""
    w = with_previous(log.select(key, seq, value, ts), [key], seq, [value], prefix="_p_", rows_per_bucket=rows_per_bucket)
    return w.where(~F.col(value).eqNullSafe(F.col("_p_" + value))).select(
        F.col(key).alias("key"), F.col(seq).alias("seq"), F.col(value).alias("value"), F.col(ts).alias("ts"))


def value_periods(log: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Which value every key held from when to when: ``key``, ``from_seq``, ``value``,
    ``valid_from`` and ``valid_to``, null while the value still holds.

    Each change ends the period that the change before it began. Keys with very many writes
    are cut into ranges of ``seq``, and a period may reach over any number of them.
    """
    changes = changed_writes(log, rows_per_bucket=rows_per_bucket)
    ended = with_previous(changes, ["key"], "seq", ["value", "ts"], prefix="_p_", rows_per_bucket=rows_per_bucket).where(
        F.col("_p_value").isNotNull()).select(
        "key", F.col("_p_seq").alias("from_seq"), F.col("_p_value").alias("value"), F.col("_p_ts").alias("valid_from"),
        F.col("ts").alias("valid_to"))
    current = latest_values(changes, carry=("value", "ts")).where(F.col("value").isNotNull())
    return ended.unionByName(current.select(
        "key", F.col("seq").alias("from_seq"), "value", F.col("ts").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to")))


def latest_values(writes: DataFrame, key: str = "key", seq: str = "seq",
                  carry: tuple[str, ...] = ("value",)) -> DataFrame:
    """Per key, the columns of its greatest-``seq`` write."""
    last = F.max_by(F.struct(*[F.col(c) for c in carry], F.col(seq)), F.col(seq))
    per = writes.groupBy(key).agg(last.alias("_l"))
    return per.select(key, *[F.col("_l")[c].alias(c) for c in carry], F.col("_l")[seq].alias(seq))
