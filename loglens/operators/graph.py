"""Friendship-graph operators over a distinct directed edge table (person, friend).

Iterative algorithms cut their lineage with ``DataFrame.checkpoint`` into the
session's checkpoint folder each round, so a lost executor recomputes one round,
not the whole history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordering import top_n_per_group
from loglens.operators.pairs import DEFAULT_CHUNK, gathered_pairs, pairs_within_groups, spread_join
from loglens.session import checkpoint_root, run_dir

#: Edges that one task of an iterative job keeps.
_EDGES_PER_TASK = 200_000


def explode_adjacency(lists: DataFrame, person: str = "person", friends: str = "friends") -> DataFrame:
    """One row per distinct (person, friend); null and empty names give no edge."""
    e = lists.select(F.col(person).alias("person"), F.explode(friends).alias("friend"))
    return e.where(F.col("friend").isNotNull() & (F.col("friend") != "")).distinct()


def graph_nodes(lists: DataFrame, edges: DataFrame, person: str = "person") -> DataFrame:
    """Every name that has a row or is the target of an edge."""
    return (lists.select(F.col(person).alias("name"))
            .union(edges.select(F.col("friend").alias("name"))).distinct())


def invert_adjacency(edges: DataFrame) -> DataFrame:
    """For each friend, the sorted distinct people who list them."""
    return edges.groupBy("friend").agg(F.sort_array(F.collect_list("person")).alias("persons"))


def explode_inverted(inverted: DataFrame) -> DataFrame:
    return inverted.select(F.explode("persons").alias("person"), "friend")


def shared_friend_pairs(edges: DataFrame, gathered: bool = False) -> DataFrame:
    """(person_a, person_b, friend) for every friend and every two people who
    both list it, person_a < person_b; balanced for celebrity friends.

    With ``gathered``, a column ``part`` comes first, and all rows of a pair lie in its partition."""
    if gathered:
        return gathered_pairs(edges, "friend", "person", a="person_a", b="person_b")
    p = pairs_within_groups(edges, "friend", "person", a="person_a", b="person_b")
    return p.select("person_a", "person_b", "friend")


def collect_common_friends(pairs: DataFrame) -> DataFrame:
    """Per pair, the sorted friends both list; pairs sharing none are absent. Gathered
    pairs are collected where they lie."""
    keys = [c for c in ("part", "person_a", "person_b") if c in pairs.columns]
    return pairs.groupBy(*keys).agg(F.sort_array(F.collect_list("friend")).alias("friends")).select(
        "person_a", "person_b", "friends")


def two_hop_reach(people: DataFrame, edges: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """For each distinct ``person`` of ``people``, how many distinct names two edges in a row
    lead to, the person included if a path leads back.

    Names are numbered first, so the many (person, reached) rows are pairs of numbers. Names
    that very many people list are spread over tasks, and a path's two ends together decide
    where it is counted, so neither a hub nor a person who reaches everyone fills one task.
    """
    numbers = people.select(F.col("person").alias("name")).union(edges.select("person")).union(
        edges.select("friend")).distinct().withColumn("number", F.monotonically_increasing_id())
    path = f"{run_dir(edges.sparkSession, 'two_hops')}/names"
    numbers.write.parquet(path)
    numbers = edges.sparkSession.read.parquet(path)
    number_of = lambda c: numbers.select(F.col("name").alias(c), F.col("number").alias(f"{c}_number"))
    hops = edges.join(number_of("person"), "person").join(number_of("friend"), "friend").select(
        F.col("person_number").alias("a"), F.col("friend_number").alias("b"))
    paths = spread_join(hops.select("a", F.col("b").alias("via")), hops.select(F.col("a").alias("via"), "b"),
                        "via", "a", chunk)
    reach = paths.groupBy("a").agg(F.count_distinct("b").alias("reach"))
    return people.select("person").distinct().join(number_of("person"), "person").join(
        reach, F.col("person_number") == F.col("a"), "left").select("person", F.coalesce("reach", F.lit(0)).alias("reach"))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Pairs a < b with edges a -> b and b -> a."""
    e = edges.where(F.col("person") != F.col("friend")).select(
        F.least("person", "friend").alias("person_a"),
        F.greatest("person", "friend").alias("person_b"))
    return e.groupBy("person_a", "person_b").count().where(F.col("count") == 2).drop("count")


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    out_d = edges.groupBy(F.col("person").alias("name")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col("friend").alias("name")).agg(F.count(F.lit(1)).alias("in_degree"))
    return nodes.join(out_d, "name", "left").join(in_d, "name", "left").select(
        "name", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"))


def recommendations(edges: DataFrame, n: int = 10) -> DataFrame:
    """For each person, up to ``n`` people they do not list, ranked by the number
    of friends both list (ties by name)."""
    # Listed people meet the candidates as rows without a shared friend.
    listed = edges.select("person", F.col("friend").alias("candidate"))
    pairs = gathered_pairs(edges, "friend", "person", a="person", b="candidate", both=True, extra=listed)
    counted = pairs.groupBy("part", "person", "candidate").agg(
        F.count("friend").alias("common"), F.count(F.lit(1)).alias("_rows"))
    fresh = counted.where(F.col("common") == F.col("_rows"))
    top = top_n_per_group(fresh, n, ["part", "person"], [F.desc("common"), F.asc("candidate")])
    return top.select("person", F.col("rank").cast("int"), "candidate", "common")


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.where(F.col("person") != F.col("friend"))
    return e.select(F.col("person").alias("u"), F.col("friend").alias("v")).union(
        e.select(F.col("friend").alias("u"), F.col("person").alias("v"))).distinct()


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    return a.count() == b.count() and a.join(b, ["u", "v"], "left_anti").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``name`` and ``component``, the smallest name of its undirected group.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which turn each
    component into a star around its smallest node in O(log^2 n) rounds. Each
    step is one min-aggregation and one join on a one-row-per-node table, so a
    hub node never gathers its neighbours into one task.
    """
    e = _checkpointed(_undirected(edges))
    for _ in range(max_rounds):
        # large-star: link every larger neighbour of u to the smallest of u's closed neighbourhood
        m = e.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("u", "_m"))
        ls = e.join(m, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.col("_m").alias("v"))
        ls = ls.union(ls.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(
            F.col("u") != F.col("v")).distinct()
        # small-star: link u and its smaller neighbours to the smallest of them
        low = ls.where(F.col("v") < F.col("u"))
        m2 = low.groupBy("u").agg(F.min("v").alias("_m"))
        ss = low.join(m2, "u").select(F.col("v").alias("u"), F.col("_m").alias("v")).union(
            m2.select("u", F.col("_m").alias("v")))
        ss = ss.union(ss.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(
            F.col("u") != F.col("v")).distinct()
        nxt = _checkpointed(ss)
        done = _same_edges(nxt, e)
        e = nxt
        if done:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    label = e.groupBy(F.col("u").alias("name")).agg(F.min("v").alias("_m"))
    return nodes.join(label, "name", "left").select(
        "name", F.least(F.col("name"), F.coalesce("_m", F.col("name"))).alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_iter: int = 300) -> DataFrame:
    """``name`` and ``rank_score`` by power iteration to a fixed point.

    Self-edges are dropped. Every node keeps (1 - damping) / N; nodes without
    out-edges spread their score evenly over all N nodes. Iterates until no score
    changes by more than ``tol`` of itself, which takes as many rounds for a large
    graph as for a small one. Without nodes there are no rows.

    Names are numbered first, and the edges stay where their source's score comes in,
    so a round moves only scores.
    """
    spark = edges.sparkSession
    path = f"{run_dir(spark, 'pagerank')}/names"
    nodes.select("name", F.monotonically_increasing_id().alias("id")).write.parquet(path)
    names = spark.read.parquet(path)
    n = names.count()
    if n == 0:
        return nodes.select("name", F.lit(0.0).alias("rank_score"))
    number_of = lambda c, number: names.select(F.col("name").alias(c), F.col("id").alias(number))
    e = _checkpointed(edges.where(F.col("person") != F.col("friend")).join(number_of("person", "src"), "person").join(
        number_of("friend", "dst"), "friend").select("src", "dst"))
    parts = e.count() // _EDGES_PER_TASK + 1
    e = e.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    outdeg = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_out"))
    state = _checkpointed(names.join(outdeg, "id", "left").select(
        "id", F.coalesce("_out", F.lit(0)).alias("_out"), F.lit(1.0 / n).alias("rank_score")))
    for _ in range(max_iter):
        shares = state.where(F.col("_out") > 0).select(
            F.col("id").alias("src"), (F.col("rank_score") / F.col("_out")).alias("_share"))
        contrib = e.join(shares.repartition(parts, "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum("_share").alias("_in"))
        dangling = state.where(F.col("_out") == 0).select(
            F.coalesce(F.sum("rank_score"), F.lit(0.0))).scalar()
        new = state.join(contrib, "id", "left").select(
            "id", "_out",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * (
                F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(float(n)))).alias("rank_score"),
            F.col("rank_score").alias("_old"))
        new = _checkpointed(new)
        delta = new.agg(F.max(F.abs(F.col("rank_score") / F.col("_old") - 1))).first()[0] or 0.0
        state = new.drop("_old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle in {max_iter} rounds")
    e.unpersist()
    return names.join(state, "id").select("name", "rank_score")


def most_listed(edges: DataFrame) -> DataFrame:
    """The ``name`` with the most edges into it, the smallest of several; no row without edges."""
    return edges.groupBy(F.col("friend").alias("name")).agg(F.count(F.lit(1)).alias("_n")).orderBy(
        F.desc("_n"), "name").limit(1).select("name")


def distances_to(nodes: DataFrame, edges: DataFrame, goal: DataFrame) -> DataFrame:
    """``name`` and ``hops``, the edges on the shortest directed path from each name of ``nodes``
    to a name of ``goal``; null when none leads there.

    Goes backwards from the goal. Each round writes the names it reaches first to a folder of
    their own, so a lost executor costs no more than the round at hand.
    """
    spark = edges.sparkSession
    path = f"{run_dir(spark, 'distances')}/reached"
    back = _checkpointed(edges.where(F.col("person") != F.col("friend")).select("person", "friend"))
    level = lambda hops: spark.read.schema("name string").parquet(f"{path}/hops={hops}")
    reached = lambda: spark.read.schema("name string, hops int").parquet(path)
    goal.select("name").write.parquet(f"{path}/hops=0")
    hops = 0
    while not level(hops).isEmpty():
        found = back.join(level(hops).withColumnRenamed("name", "friend"), "friend").select(
            F.col("person").alias("name")).distinct().join(reached(), "name", "left_anti")
        hops += 1
        found.write.parquet(f"{path}/hops={hops}")
    return nodes.select("name").distinct().join(reached(), "name", "left").select("name", "hops")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``name`` and ``triangles``: undirected triangles through each name.

    Each edge is oriented from the endpoint with the lower (degree, name) to the
    higher one; every triangle is then found once, from its lowest corner, as a
    pair of out-neighbours joined with the edge between them. Orienting by degree
    keeps every node's out-list short, and the pair step is grid-balanced anyway.
    """
    und = _undirected(edges).where(F.col("u") < F.col("v"))
    deg = und.select(F.col("u").alias("n")).union(und.select(F.col("v").alias("n"))).groupBy(
        "n").agg(F.count(F.lit(1)).alias("d"))
    du = deg.select(F.col("n").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("n").alias("v"), F.col("d").alias("dv"))
    x = und.join(du, "u").join(dv, "v")
    forward = F.struct("du", "u") < F.struct("dv", "v")
    oriented = x.select(
        F.when(forward, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(forward, F.col("v")).otherwise(F.col("u")).alias("dst"),
        F.when(forward, F.col("dv")).otherwise(F.col("du")).alias("ddst"))
    wedges = pairs_within_groups(oriented.select("src", "dst", "ddst"), "src", "dst",
                                 order=F.struct("ddst", "dst"), a="y", b="z")
    closing = oriented.select(F.col("src").alias("y"), F.col("dst").alias("z"))
    tri = wedges.join(closing, ["y", "z"])
    corners = tri.select(F.explode(F.array("src", "y", "z")).alias("name"))
    return corners.groupBy("name").agg(F.count(F.lit(1)).alias("triangles"))


def similar_pairs(edges: DataFrame, threshold: float = 0.5, bands: int = 15, rows: int = 3,
                  seed: int = 17) -> DataFrame:
    """Pairs person_a < person_b whose friend sets have Jaccard similarity at
    least ``threshold``, with that similarity as ``est_jaccard``.

    Candidates come from MinHash with banding: ``bands`` bands of ``rows``
    min-hashes each. A pair with similarity J shares a band with probability
    1 - (1 - J^rows)^bands (0.97 at J = 0.6 with the defaults). Candidates are
    then scored exactly from the edge table.
    """
    k = bands * rows
    sig = edges.groupBy("person").agg(
        *[F.min(F.xxhash64(F.col("friend"), F.lit(seed + i))).alias(f"_h{i}") for i in range(k)])
    band_keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"_h{b * rows + j}") for j in range(rows)])
                          for b in range(bands)])
    members = sig.select("person", F.explode(band_keys).alias("_band")).distinct()
    cand = pairs_within_groups(members, "_band", "person", a="person_a", b="person_b").select(
        "person_a", "person_b").distinct()
    mine = edges.select(F.col("person").alias("person_a"), "friend")
    theirs = edges.select(F.col("person").alias("person_b"), "friend")
    inter = cand.join(mine, "person_a").join(theirs, ["person_b", "friend"]).groupBy(
        "person_a", "person_b").agg(F.count(F.lit(1)).alias("_i"))
    size = edges.groupBy("person").agg(F.count(F.lit(1)).alias("_n"))
    scored = (inter.join(size.select(F.col("person").alias("person_a"), F.col("_n").alias("_na")),
                         "person_a")
              .join(size.select(F.col("person").alias("person_b"), F.col("_n").alias("_nb")),
                    "person_b"))
    j = F.col("_i") / (F.col("_na") + F.col("_nb") - F.col("_i"))
    return scored.select("person_a", "person_b", j.alias("est_jaccard")).where(
        F.col("est_jaccard") >= threshold)
