"""Communities of a graph by greedy modularity (Blondel et al., "Fast unfolding of
communities in large networks", 2008), with many nodes moving at a time.

Modularity compares the links inside communities with those that chance would put there.
Nodes move to the neighbouring community that raises it most; then every community becomes
one node, and the moves begin again. At the end single nodes may move once more.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordering import with_global_position
from loglens.session import run_dir

#: A move must gain more than this many links, so rounding errors move nothing.
LEAST_GAIN = 1e-9


class _Stages:
    """Tables of one run. Each is written once, which cuts its lineage."""

    def __init__(self, spark):
        self.spark, self.root, self.numbers = spark, run_dir(spark, "communities"), count()

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{next(self.numbers)}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _move(links: DataFrame, places: DataFrame, total: int, turn: int) -> DataFrame:
    """``places`` (``node``, ``place``, ``degree``) after one round, with ``wants``: whether the
    node would gain by moving. Half of the nodes may move in a round, as two neighbours that
    move at once could just swap places."""
    sizes = places.groupBy("place").agg(F.sum("degree").alias("size"))
    near = links.where("a <> b").join(places.select(F.col("node").alias("b"), "place"), "b").select(
        F.col("a").alias("node"), "place", "weight")
    near = near.unionByName(places.select("node", "place", F.lit(0).cast("bigint").alias("weight"))).groupBy(
        "node", "place").agg(F.sum("weight").alias("weight"))
    offers = near.join(places.withColumnRenamed("place", "own"), "node").join(sizes, "place")
    stays = F.col("place") == F.col("own")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    offers = offers.withColumn("gain", F.col("weight") - F.col("degree").cast("double") * others / F.lit(total))
    best = offers.groupBy("node", "own", "degree").agg(
        F.max(F.struct("gain", (-F.col("place")).alias("place"))).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("stay"))
    wants = F.col("best.gain") > F.col("stay") + LEAST_GAIN
    turns = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select("node", F.when(wants & turns, -F.col("best.place")).otherwise(F.col("own")).alias("place"),
                       "degree", wants.alias("wants"))


def _settle(stages: _Stages, links: DataFrame, places: DataFrame, total: int, rounds: int) -> DataFrame:
    """Move nodes for ``rounds`` rounds, or until at most one in a hundred would gain by it."""
    for turn in range(rounds):
        moved = stages.store(_move(links, places, total, turn))
        places = moved.drop("wants")
        nodes, wanting = moved.agg(F.count(F.lit(1)), F.count_if("wants")).first()
        if wanting * 100 <= nodes:
            break
    return places


def communities(nodes: DataFrame, edges: DataFrame, rounds: int = 12) -> DataFrame:
    """``name`` and ``community``, the smallest name of its community, for every name of ``nodes``.

    Names are linked when an edge (``person``, ``friend``) joins them in either direction. A
    community never reaches beyond a connected part of the graph. Reruns agree.
    """
    stages = _Stages(edges.sparkSession)
    names = stages.store(with_global_position(nodes.select("name").distinct(), ["name"], "node"))
    number = lambda name, as_: names.select(F.col("name").alias(name), F.col("node").alias(as_))
    one_way = edges.where(F.col("person") != F.col("friend")).join(number("person", "a"), "person").join(
        number("friend", "b"), "friend").select("a", "b")
    friends = stages.store(one_way.union(one_way.select("b", "a")).distinct().withColumn("weight", F.lit(1).cast("bigint")))
    total = friends.count()
    degrees = lambda links: links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"))

    links, found = friends, stages.store(degrees(friends).select("node", F.col("node").alias("place")))
    while True:
        start = degrees(links).select("node", F.col("node").alias("place"), "degree")
        places = _settle(stages, links, start, total, rounds).select("node", "place")
        found = stages.store(found.withColumnRenamed("place", "at").join(
            places.withColumnRenamed("node", "at"), "at").select("node", "place"))
        if places.where("node <> place").isEmpty():
            break
        place = lambda end: places.select(F.col("node").alias(end), F.col("place").alias(f"{end}_place"))
        links = stages.store(links.join(place("a"), "a").join(place("b"), "b").groupBy(
            F.col("a_place").alias("a"), F.col("b_place").alias("b")).agg(F.sum("weight").alias("weight")))
    found = _settle(stages, friends, found.join(degrees(friends), "node"), total, rounds)

    first = found.groupBy("place").agg(F.min("node").alias("first"))
    labels = found.join(first, "place").join(number("community", "first"), "first").select("node", "community")
    return names.join(labels, "node", "left").select("name", F.coalesce("community", "name").alias("community"))
