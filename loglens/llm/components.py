"""Connected components of a graph of long ids by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import Workspace

SALTS = 8


def _relink(edges: DataFrame, near: str, far: str) -> DataFrame:
    """Edges (u > v) after every ``far`` end moved to the smallest neighbour of its
    ``near`` end, where that is smaller than the ``near`` end itself.

    The edges of a hub are spread over ``SALTS`` join keys, and the table of moves,
    one slim row per node, is repeated for each.
    """
    moves = edges.groupBy(F.col("u").alias("_n")).agg(F.min("v").alias("_to"))
    moves = moves.withColumn("_s", F.explode(F.array(*[F.lit(i) for i in range(SALTS)])))
    salted = edges.withColumn("_s", F.pmod(F.xxhash64(far), F.lit(SALTS)).cast("int"))
    return salted.join(moves, (salted[near] == moves["_n"]) & (salted["_s"] == moves["_s"]), "left")


def _downhill(df: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end, without loops."""
    return df.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, work: Workspace, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (smallest id reachable) for every end of an edge.

    ``edges`` has two long columns ``a`` and ``b``; null ends, loops and repeated
    edges add nothing, and an empty table gives an empty result. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014) until neither changes the edges. Fails if the
    graph has not settled after ``max_rounds``, which no graph of fewer than
    2^max_rounds nodes should need.
    """
    linked = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    e = work.store(_downhill(linked), "edges")
    seen = None
    for _ in range(max_rounds):
        # large-star: the larger neighbours of a node move to its smallest neighbour
        moved = _relink(e, "v", "u").select(
            F.col("u").alias("a"), F.coalesce("_to", "v").alias("b"))
        e = work.store(_downhill(moved), "large-star")
        # small-star: a node and its smaller neighbours move to the smallest of them
        low = e.groupBy("u").agg(F.min("v").alias("_to"), F.count(F.lit(1)).alias("_n"))
        several = _relink(e, "u", "v").where(F.col("v") != F.col("_to")).select(
            F.col("v").alias("a"), F.col("_to").alias("b"))
        e = work.store(_downhill(several.union(low.select(
            F.col("u").alias("a"), F.col("_to").alias("b")))), "small-star")
        mark = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                     F.bit_xor(F.xxhash64("v", "u"))).first()
        if mark == seen:
            roots = e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
        seen = mark
    raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
