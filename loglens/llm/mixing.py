"""Mixing documents of several sources to target weights.

Every source is cut into blocks of hashed documents. Its target says how many blocks
it gives, counted again for every further pass. A splitting tree deals these exact
quotas to the output shards: each node sends a random half of its blocks to the left
and the rest to the right, so every source's share of every shard follows the
multivariate hypergeometric distribution. Documents then take the shards of their
block and a random position inside each. Every draw is a hash of ids and a seed, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import Workspace

WEIGHTS = (5.0, 2.0, 1.0)
BLOCKS = 256


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the sum of all sizes by weight. None gets more than ``most``
    times its size; what is cut off goes to the others by weight, until no target is
    above. With sources sorted by size per weight, the capped ones come first, and a
    source is capped exactly if the others could fill the rest at its own rate.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(turn, (F.row_number().over(order) - 1) % len(weights)))
    everything = Window.partitionBy(F.lit(0))
    by_rate = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_rate.rowsBetween(Window.unboundedPreceding, -1)
    after = by_rate.rowsBetween(0, Window.unboundedFollowing)
    cap = most * F.col("source_size")
    left = (share * F.sum("source_size").over(everything)
            - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    rates = ranked.withColumn("rate", left / F.sum("weight").over(after)).withColumn(
        "capped", F.col("rate") * F.col("weight") > cap)
    level = F.min(F.when(~F.col("capped"), F.struct(
        (F.col("source_size") / F.col("weight")).alias("at"), F.col("rate")))).over(everything)["rate"]
    return rates.select("source", "source_size", F.least(
        cap, F.coalesce(level * F.col("weight"), cap)).alias("target"))


def _with_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """``left`` with the columns of ``right`` for its source and ``keys``; null is a source."""
    other = right.select(*[F.col(c).alias(f"_{c}") if c in ("source", *keys) else F.col(c)
                           for c in right.columns if c in ("source", *keys) or c not in left.columns])
    match = F.col("source").eqNullSafe(F.col("_source"))
    for key in keys:
        match = match & (F.col(key) == F.col(f"_{key}"))
    return left.join(other, match, "left").drop("_source", *[f"_{key}" for key in keys])


def block_quotas(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """Blocks with ``passes`` whole passes that the mix takes of them, and ``rest``,
    the words still wanted of the one block where the source's target falls.

    ``blocks`` has ``source``, ``block`` and ``size``.
    """
    order = Window.partitionBy("source").orderBy("block")
    t = _with_source(blocks, targets)
    full = F.floor(F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0)))
    upto = F.sum("size").over(order)
    over = F.col("target") - full * F.col("source_size") - (upto - F.col("size"))
    return t.select("source", "block", "source_size", "target", (full + (over >= F.col("size")).cast("int")).cast("int").alias("passes"),
                    F.when((over > 0) & (over < F.col("size")), over).otherwise(0.0).alias("rest"))


def deal_to_shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """``draws`` (source, block, pass) with the ``shard`` that the splitting tree sends
    each to; ``shards`` is a power of two and shard sizes differ by one block at most
    per level of the tree."""
    tree = draws.withColumn("shard", F.lit(0))
    for level in range(shards.bit_length() - 1):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(
            F.xxhash64("source", "block", "pass", F.lit(seed), F.lit(level)), "source", "block", "pass"))
        tree = tree.withColumn("shard", 2 * F.col("shard") + (
            2 * place > F.count(F.lit(1)).over(node)).cast("int"))
    return tree


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
             shards: int = 16, blocks: int = BLOCKS, seed: int = 11) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``shards``, the output shard of each pass over it.

    ``docs`` has doc_id, text and source. The words taken of a source differ from its
    target by half a document at most. Rows that share a doc_id and a source, null
    ids included, count as one document with the sum of their sizes; null and empty
    texts have size 0; a null source is a source of its own. Other columns are
    ignored, and an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).groupBy(
        "doc_id", "source").agg(F.sum("size").alias("size"))
    place = F.xxhash64("doc_id", F.lit(seed))
    sized = work.store(sized.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")), "sizes")
    per_block = work.store(sized.groupBy("source", "block").agg(F.sum("size").alias("size")), "blocks")
    targets = source_targets(per_block.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share)
    quotas = work.store(block_quotas(per_block, targets), "quotas")
    draws = quotas.withColumn("draws", F.col("passes") + (F.col("rest") > 0).cast("int")).where(
        "draws > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "draws")).alias("pass"))
    dealt = deal_to_shards(draws, shards, seed).groupBy("source", "block").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("pass", "shard"))), lambda d: d["shard"]).alias("shards"))
    plan = work.store(_with_source(quotas, dealt, "block"), "dealt-blocks")
    rows = _with_source(sized, plan, "block")
    # Only documents of the blocks where a target falls are ordered one by one.
    upto = F.sum("size").over(Window.partitionBy("source", "block").orderBy(
        F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id"))
    split = rows.where("rest > 0").withColumn(
        "passes", F.col("passes") + (upto - F.col("size") / 2 <= F.col("rest")).cast("int"))
    taken = rows.where("rest <= 0").unionByName(split)
    return taken.select("doc_id", "source", "size", "source_size", "target", F.slice(
        F.coalesce("shards", F.array().cast("array<int>")), F.lit(1), F.col("passes")).alias("shards"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                shards: int = 16, seed: int = 11) -> DataFrame:
    """The mixed documents with the columns of ``docs``: each row once for every pass
    that ``mix_plan`` makes over it, ordered by shard and shuffled inside the shard."""
    plan = mix_plan(docs, weights, share, shards, seed=seed).where(F.size("shards") > 0).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("shards").alias("_shards"))
    drawn = docs.join(plan, docs["doc_id"].eqNullSafe(plan["_id"])
                      & docs["source"].eqNullSafe(plan["_source"]))
    drawn = drawn.select(*[docs[c] for c in docs.columns], "_id", F.posexplode("_shards").alias("_pass", "_shard"))
    drawn = drawn.withColumn("_place", F.xxhash64("_id", "_pass", F.lit(seed + 2)))
    return drawn.repartitionByRange("_shard", "_place").sortWithinPartitions(
        "_shard", "_place").select(*docs.columns)
