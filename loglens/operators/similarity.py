"""The most similar sets of every set, by the share of members they have in common.

Counting the common members of all pairs costs the square of a member's number of sets, far
too much to store or to send between tasks. So no pair of sets leaves the task that counts it:

1. The sets are dealt into blocks. Each two blocks meet in one task, with the members that have
   sets in both.
2. That task counts the common members of a set with all sets of the other block at once, and
   passes on only the most similar ones.
3. The best of all blocks are ranked.

Two sets meet in exactly one task, with all their common members, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordering import top_n_per_group, with_global_position
from loglens.session import run_dir

#: Rows of members per two blocks; the number of tasks grows with all rows.
DEFAULT_CHUNK = 100_000

#: Bounds are loosened by this share, far above the rounding of doubles.
_SLACK = 1e-9


def fraction_order(part: Column, whole: Column) -> list[Column]:
    """Sort expressions, largest first, that order ``part / whole`` (0 to 1) exactly for wholes
    below 2^32: the fraction's first three digits to the base 2^30."""
    digits, rest = [], part
    for _ in range(3):
        rest = F.shiftleft(rest, 30)
        digits.append(F.desc(F.call_function("div", rest, whole)))
        rest = rest % whole
    return digits


def _best(shared: np.ndarray, union: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` largest fractions ``shared / union``, compared as ``fraction_order``
    does; ties go to the higher ``shared``, then to the earlier place."""
    if len(shared) <= n:
        return np.arange(len(shared))
    share = shared / union
    near = np.flatnonzero(share >= np.partition(share, -n)[-n] * (1 - _SLACK))
    if len(near) == n:
        return near
    digits, rest, whole = [], shared[near], union[near]
    for _ in range(3):
        digit, rest = np.divmod(rest << 30, whole)
        digits.append(-digit)
    return near[np.lexsort((-shared[near], *reversed(digits)))[:n]]


def _most_similar_in_block(n: int, blocks: int) -> Callable[[pa.Table], pa.Table]:
    def rank(cell: pa.Table) -> pa.Table:
        """The ``n`` sets of block ``j`` most similar to each set of block ``i``. A row holds the
        sets of one member in both blocks."""
        i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
        flat = lambda name: cell[name].combine_chunks().flatten().to_numpy().astype(np.int64)
        ends = lambda name: np.cumsum(cell[name].combine_chunks().value_lengths().to_numpy(), dtype=np.int64)
        a, b, end_a, end_b = flat("a"), flat("b"), ends("a"), ends("b")
        size_b = np.zeros(b.max() + 1, np.int64)
        size_b[b] = flat("size_b")
        # The rows of each set, one set after the other.
        order = np.argsort(a, kind="stable")
        row = np.searchsorted(end_a, order, side="right")
        start_b = np.concatenate([[0], end_b[:-1]])
        sets, first = np.unique(a[order], return_index=True)
        sizes, out = flat("size_a")[order][first], []
        for s, size, lo, hi in zip(sets, sizes, first, [*first[1:], len(a)]):
            partners = np.concatenate([b[x:y] for x, y in zip(start_b[row[lo:hi]], end_b[row[lo:hi]])])
            if len(partners) * 16 < len(size_b):
                partners, shared = np.unique(partners, return_counts=True)
            else:
                counts = np.bincount(partners)
                partners = np.flatnonzero(counts)
                shared = counts[partners]
            if i == j:
                others = partners != s
                partners, shared = partners[others], shared[others]
            union = size + size_b[partners] - shared
            best = _best(shared, union, n)
            out.append((np.full(len(best), s * blocks + i), partners[best] * blocks + j, shared[best], union[best]))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["a", "b", "shared", "union"])

    return rank


def most_similar_sets(members: DataFrame, n: int, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """For each set of ``members`` (distinct rows of ``set`` and ``member``, none null), the
    ``n`` others with the largest share of common members in all members of both.

    Returns ``set``, ``rank`` (from 1), ``similar``, ``shared`` and ``similarity``. Shares are
    compared as exact fractions; ties go to the higher ``shared``, then to the smaller name.
    Sets that share no member with another have no rows. There are about as many pairs of
    blocks as ``members`` has times ``chunk`` rows, so a task's memory grows with the root of the rows.
    """
    path = f"{run_dir(members.sparkSession, 'similar_sets')}/sets"
    # Numbers follow the order of names, so they settle ties as names do.
    sizes = members.groupBy("set").agg(F.count(F.lit(1)).alias("size"))
    with_global_position(sizes, ["set"], "number").write.parquet(path)
    sets = members.sparkSession.read.parquet(path)
    blocks = max(1, math.ceil(math.sqrt((sets.agg(F.sum("size")).first()[0] or 0) / chunk)))

    place = F.call_function("div", F.col("number"), F.lit(blocks)).cast("int")
    held = members.join(sets, "set").groupBy("member", (F.col("number") % blocks).cast("int").alias("block")).agg(
        F.collect_list(place).alias("places"), F.collect_list(F.col("size").cast("int")).alias("sizes"))
    side = lambda block, s: held.select("member", F.col("block").alias(block), F.col("places").alias(s),
                                        F.col("sizes").alias(f"size_{s}"))
    cells = side("i", "a").join(side("j", "b"), "member").drop("member").repartition(blocks**2, "i", "j")
    found = cells.groupBy("i", "j").applyInArrow(
        _most_similar_in_block(n, blocks), "a long, b long, shared long, union long")
    ranked = top_n_per_group(found, n, ["a"], [
        *fraction_order(F.col("shared"), F.col("union")), F.desc("shared"), F.asc("b")])
    name = lambda number, s: sets.select(F.col("number").alias(number), F.col("set").alias(s))
    return ranked.join(name("a", "set"), "a").join(name("b", "similar"), "b").select(
        "set", "rank", "similar", "shared", (F.col("shared") / F.col("union")).alias("similarity"))
