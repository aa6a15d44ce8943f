"""Unordered pairs of members that share a group, balanced for hot groups.

A group with d members yields d(d-1)/2 pairs. A plain self-join on the group key
builds all of them in one task. Groups with more than ``chunk`` members are laid
out on an s x s grid (s = ceil(d / chunk)): member a is sent to every cell of its
row h(a) mod s, member b to every cell of its column h(b) mod s, so each pair
meets in exactly one cell and each cell holds about chunk^2 candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.sizing import sized_broadcast

DEFAULT_CHUNK = 20_000

#: Pairs that one task of ``gathered_pairs`` makes, on average.
PAIRS_PER_TASK = 500_000


def pairs_within_groups(df: DataFrame, group: str, member: str, order: Column | None = None,
                        a: str = "member_a", b: str = "member_b",
                        chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Rows ``(group, a, b)`` for every two distinct members of a group with
    ``order(a) < order(b)`` (by default the member value itself).

    ``df`` must hold each (group, member) once. ``order`` is an expression over
    ``member`` used only for the comparison; pass it to order by, say, degree.
    """
    order = F.col(member) if order is None else order
    base = df.select(F.col(group), F.col(member), order.alias("_ord"))
    sizes = base.groupBy(group).agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") > chunk)
    hot_count = sizes.count()
    if hot_count == 0:
        left = base.select(F.col(group), F.col(member).alias(a), F.col("_ord").alias("_oa"))
        right = base.select(F.col(group), F.col(member).alias(b), F.col("_ord").alias("_ob"))
        return left.join(right, group).where(F.col("_oa") < F.col("_ob")).select(group, a, b)
    hot = sized_broadcast(sizes.select(group, F.ceil(F.col("_d") / F.lit(chunk)).alias("_s")))
    sized = base.join(hot, group, "left").withColumn("_s", F.coalesce("_s", F.lit(1)))
    cell = F.pmod(F.xxhash64(F.col(member)), F.col("_s"))
    fan = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_s") - 1))
    left = sized.select(F.col(group), F.col(member).alias(a), F.col("_ord").alias("_oa"),
                        cell.alias("_i"), fan.alias("_j"))
    right = sized.select(F.col(group), F.col(member).alias(b), F.col("_ord").alias("_ob"),
                         fan.alias("_i"), cell.alias("_j"))
    return (left.join(right, [group, "_i", "_j"])
            .where(F.col("_oa") < F.col("_ob")).select(group, a, b))


def gathered_pairs(df: DataFrame, group: str, member: str, a: str, b: str, both: bool = False,
                   extra: DataFrame | None = None, chunk: int = PAIRS_PER_TASK) -> DataFrame:
    """Rows ``(part, a, b, group)`` for every two distinct members of a group, with ``a < b`` or,
    with ``both``, in both orders. ``df`` must hold each (group, member) once.

    All rows of an ``a`` have the same ``part`` and lie in one partition, so what is grouped by
    ``part`` and ``a`` needs no shuffle. Lists of members are sent there instead of pairs: a large
    group goes once to every part, not once to every member. There is about one task for every
    ``chunk`` pairs. The rows ``(a, b)`` of ``extra`` are added with a null group.
    """
    lists = df.groupBy(group).agg(F.collect_list(member).alias("_all"))
    size = F.count(F.lit(1)).cast("double")
    pairs = df.groupBy(group).agg((size * size / (1 if both else 2)).alias("_n")).agg(F.sum("_n")).first()[0] or 0
    tasks = int(pairs / chunk) + 1
    parts = 4 * tasks  # several for each task even out their sizes
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(parts)).alias("part")
    mine = df.groupBy(group, part(member)).agg(F.collect_list(member).alias("_mine"))
    later = F.filter("_all", lambda x: x > F.array_min("_mine"))
    dealt = mine.join(lists, group).select("part", group, "_mine", ("_all" if both else later.alias("_all")))
    if extra is not None:
        dealt = dealt.union(extra.select(part(a), F.lit(None), F.array(a), F.array(b)))
    rows = dealt.repartition(tasks, "part").select("part", group, F.explode("_mine").alias(a), "_all").select(
        "part", a, F.explode("_all").alias(b), group)
    return rows.where(F.col(a) != F.col(b) if both else F.col(a) < F.col(b))


def spread_join(left: DataFrame, right: DataFrame, key: str, spread: str,
                chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Inner join on ``key`` where one key may hold a large share of ``left``.

    Keys with more than ``chunk`` rows on the left are cut into parts of about that
    size by the hash of ``spread``, and their rows on the right go to every part, so
    no task makes more than ``chunk`` times the right rows of one key.
    """
    parts = left.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).alias("_parts")).where("_parts > 1")
    n = F.coalesce("_parts", F.lit(1))
    dealt = left.join(parts, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread), n)).drop("_parts")
    copied = right.join(parts, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))).drop("_parts")
    return dealt.join(copied, [key, "_part"]).drop("_part")
