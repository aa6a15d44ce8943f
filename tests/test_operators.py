"""Operators on small made-up tables, checked against brute force or the
published cases, and with the skew paths forced on."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.operators import changes, graph, membership, pairs, sequences
from loglens.operators.enrich import enrich, lookup_misses
from loglens.operators.ordering import with_global_position
from loglens.operators.sessions import sessionize
from loglens.operators.traffic import flow_totals, sort_by_total_flow

FLOWS = [("13700000004", 3000000000, 0), ("13500000001", 10, 20), ("13500000001", 5, 5),
         ("13900000002", 40, 0), ("8000003", 1, 2)]


def test_totals_and_ranking_keep_ties_and_big_values(spark):
    df = spark.createDataFrame(FLOWS, "phone string, up_flow long, down_flow long")
    ranked = [tuple(r) for r in sort_by_total_flow(flow_totals(df)).collect()]
    assert ranked == [(1, "13700000004", 3000000000, 0, 3000000000),
                      (2, "13500000001", 15, 25, 40), (3, "13900000002", 40, 0, 40),
                      (4, "8000003", 1, 2, 3)]


def test_totals_overflow_is_an_error(spark):
    df = spark.createDataFrame([("p", 2**62, 0), ("p", 2**62, 0), ("p", 2**62, 0)],
                               "phone string, up_flow long, down_flow long")
    with pytest.raises(Exception, match="overflow"):
        flow_totals(df).collect()


def test_global_position_spans_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    got = with_global_position(df, [F.desc("v")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001))
    assert [r.v for r in got] == list(range(4999, -1, -1))


def test_top_n_scores_ties_and_small_groups(spark):
    from loglens.plans.scores import top_scores
    rows = [("art", "p1", 90.2), ("art", "p2", 90.7), ("art", "p3", 80.0), ("art", "p4", 80.0),
            ("bio", "p1", 50.0)]
    df = spark.createDataFrame(rows, "subject string, name string, score double")
    got = [(r.subject, r.name, r.score) for r in top_scores(df, 3).collect()]
    assert got == [("bio", "p1", 50.0), ("art", "p2", 90.7), ("art", "p1", 90.2), ("art", "p3", 80.0)]


def test_enrichment_unknown_ambiguous_and_leading_zero(spark):
    movies = spark.createDataFrame([("1", '"Q", Part 2', "Drama|War"), ("2", "a", "x"), ("2", "b", "y")],
                                   "movie_id string, movie_name string, movie_type string")
    rates = spark.createDataFrame([("7", "1", 5, 1000), ("8", "01", 4, 1), ("9", "2", None, 2)],
                                  "user_id string, movie_id string, rate int, ts long")
    got = [tuple(r) for r in enrich(rates, movies, "movie_id", ["movie_name", "movie_type"]).select(
        "movie_id", "user_id", "rate", "movie_name", "movie_type", "ts").collect()]
    assert got == [("1", "7", 5, '"Q", Part 2', "Drama|War", 1000)]
    miss = {(r.movie_id, r.reason) for r in lookup_misses(rates, movies, "movie_id").collect()}
    assert miss == {("01", "unknown"), ("2", "ambiguous")}
    with pytest.raises(Exception, match="no single dimension row"):
        enrich(rates, movies, "movie_id", ["movie_name"], on_missing="error").collect()


def test_enrichment_is_a_broadcast_join(spark):
    movies = spark.createDataFrame([("1", "n", "t")], "movie_id string, movie_name string, movie_type string")
    rates = spark.createDataFrame([("7", "1", 5, 1)], "user_id string, movie_id string, rate int, ts long")
    plan = enrich(rates, movies, "movie_id", ["movie_name"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


ADJ = [("p", ["x", "y", "q"]), ("q", ["x", "y"]), ("r", ["y", "y", None, ""]), ("s", ["z"]),
       ("t", None), ("u", [])]


def _edges(spark):
    df = spark.createDataFrame(ADJ, "person string, friends array<string>")
    return df, graph.explode_adjacency(df)


def test_inverted_lists_and_common_friends(spark):
    lists, e = _edges(spark)
    inv = {r.friend: r.persons for r in graph.invert_adjacency(e).collect()}
    assert inv == {"q": ["p"], "x": ["p", "q"], "y": ["p", "q", "r"], "z": ["s"]}
    common = {(r.person_a, r.person_b): r.friends
              for r in graph.collect_common_friends(graph.shared_friend_pairs(e)).collect()}
    assert common == {("p", "q"): ["x", "y"], ("p", "r"): ["y"], ("q", "r"): ["y"]}


def _random_edges(spark, n_people=60, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_people):
        k = int(rng.integers(0, 12))
        friends = [f"n{int(j)}" for j in rng.integers(0, n_people, k)]
        if i % 9 == 0:
            friends += ["celeb"]
        rows.append((f"n{i}", friends))
    df = spark.createDataFrame(rows, "person string, friends array<string>")
    return rows, graph.explode_adjacency(df)


def test_grid_split_pairs_equal_plain_self_join(spark):
    _, e = _random_edges(spark)
    plain = {tuple(r) for r in pairs.pairs_within_groups(e, "friend", "person").collect()}
    split = {tuple(r) for r in pairs.pairs_within_groups(e, "friend", "person", chunk=2).collect()}
    assert plain == split and len(plain) > 0


def test_common_friends_equal_brute_force_intersection(spark):
    rows, e = _random_edges(spark)
    targets = {}
    for p, fs in rows:
        targets.setdefault(p, set()).update(f for f in fs if f)
    want = {}
    for a, b in itertools.combinations(sorted(targets), 2):
        both = targets[a] & targets[b]
        if both:
            want[(a, b)] = sorted(both)
    got = {(r.person_a, r.person_b): r.friends
           for r in graph.collect_common_friends(graph.shared_friend_pairs(e)).collect()}
    assert got == want


def test_components_equal_union_find(spark):
    rows, e = _random_edges(spark, n_people=80, seed=5)
    lists = spark.createDataFrame(rows, "person string, friends array<string>")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for p, fs in rows:
        find(p)
        for f in fs:
            a, b = find(p), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    want = {x: min(g) for g in groups.values() for x in g}
    got = {r.name: r.component for r in graph.connected_components(
        graph.graph_nodes(lists, e), e).collect()}
    assert got == want


def test_pagerank_rounds_carry_no_names(spark, monkeypatch):
    kept, checkpointed = [], graph._checkpointed
    monkeypatch.setattr(graph, "_checkpointed", lambda df: kept.append(df.dtypes) or checkpointed(df))
    e = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "person string, friend string")
    scores = {r.name: r.rank_score for r in graph.pagerank(graph.graph_nodes(e, e), e).collect()}
    assert abs(sum(scores.values()) - 1) < 1e-6 and scores["a"] > scores["b"] > scores["c"]
    assert kept and "string" not in {kind for columns in kept for _, kind in columns}


def test_pagerank_equals_dense_power_iteration(spark):
    rows, e = _random_edges(spark, n_people=40, seed=7)
    lists = spark.createDataFrame(rows, "person string, friends array<string>")
    got = {r.name: r.rank_score for r in graph.pagerank(graph.graph_nodes(lists, e), e).collect()}
    names = sorted(got)
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for r in e.collect():
        if r.person != r.friend:
            m[idx[r.friend], idx[r.person]] = 1.0
    out = m.sum(axis=0)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.where(out > 0, rank / np.where(out > 0, out, 1), 0.0)
        rank = 0.15 / n + 0.85 * (m @ share + rank[out == 0].sum() / n)
    for name in names:
        assert math.isclose(got[name], rank[idx[name]], rel_tol=1e-6)


def test_triangles_equal_brute_force(spark):
    rows, e = _random_edges(spark, n_people=30, seed=11)
    und = {frozenset((r.person, r.friend)) for r in e.collect() if r.person != r.friend}
    nodes = sorted({x for pair in und for x in pair})
    want = {}
    for a, b, c in itertools.combinations(nodes, 3):
        if {frozenset((a, b)), frozenset((a, c)), frozenset((b, c))} <= und:
            for x in (a, b, c):
                want[x] = want.get(x, 0) + 1
    got = {r.name: r.triangles for r in graph.triangle_counts(e).collect()}
    assert got == want


def test_similar_pairs_recall_and_precision(spark):
    rows = [(f"a{i}", [f"f{j}" for j in range(10)] + [f"own{i}"]) for i in range(6)]
    rows += [(f"b{i}", [f"g{i}_{j}" for j in range(8)]) for i in range(6)]
    df = spark.createDataFrame(rows, "person string, friends array<string>")
    e = graph.explode_adjacency(df)
    got = {(r.person_a, r.person_b): r.est_jaccard for r in graph.similar_pairs(e).collect()}
    want = {(f"a{i}", f"a{j}") for i in range(6) for j in range(i + 1, 6)}
    assert set(got) == want
    assert all(abs(v - 10 / 12) < 1e-9 for v in got.values())


def test_change_labels_published_case_and_hot_key_split(spark):
    vals = ["a", "a", "b", None, None, "c"]
    rows = [("k", i + 1, v) for i, v in enumerate(vals)] + [("k", 3, "b")]
    df = spark.createDataFrame(rows, "key string, seq long, value string")
    got = [(r.seq, r.change) for r in changes.change_labels(df).orderBy("seq").collect()]
    assert got == [(1, "add"), (2, "update"), (3, "update"), (4, "delete"), (6, "add")]
    split = [(r.seq, r.change, r.previous_value) for r in changes.change_labels(
        df, rows_per_bucket=2).orderBy("seq").collect()]
    plain = [(r.seq, r.change, r.previous_value) for r in changes.change_labels(df).orderBy(
        "seq").collect()]
    assert split == plain


def test_previous_row_with_hot_keys_equals_plain_window(spark):
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        ((F.col("id") * 104729) % 100003).alias("seq"), F.col("id").alias("v"))
    plain = {tuple(r) for r in sequences.with_previous(df, ["k"], "seq", ["v"]).collect()}
    split = {tuple(r) for r in sequences.with_previous(df, ["k"], "seq", ["v"], rows_per_bucket=50).collect()}
    assert plain == split


def test_snapshot_diff_published_case(spark):
    old = spark.createDataFrame([("j", "1"), ("k", "1"), ("m", "1"), ("z", None)], "key string, value string")
    new = spark.createDataFrame([("k", "2"), ("m", "1"), ("n", "1"), ("z", None)], "key string, value string")
    got = {(r.key, r.change) for r in changes.snapshot_diff(old, new).collect()}
    assert got == {("j", "delete"), ("k", "update"), ("n", "add")}


def test_membership_live_flaps_and_intervals(spark):
    import datetime as dt
    t = [dt.datetime(2026, 3, 1, h, tzinfo=dt.timezone.utc) for h in range(6)]
    rows = [("a", 1, True, t[0]), ("a", 2, False, t[1]), ("a", 3, True, t[2]), ("a", 4, True, t[3]),
            ("b", 1, True, t[0]), ("b", 2, False, t[1]), ("b", 2, False, t[1]), ("c", 1, None, t[0])]
    ev = spark.createDataFrame(rows, "node string, seq long, is_up boolean, ts timestamp")
    assert {r.node for r in membership.live_members(ev).collect()} == {"a"}
    flaps = {r.node: (r.events, r.downs, r.ups) for r in membership.flaps(ev).collect()}
    assert flaps == {"a": (4, 1, 1), "b": (2, 1, 0)}
    iv = {(r.node, r.start_ts.hour, None if r.end_ts is None else r.end_ts.hour)
          for r in membership.up_intervals(ev).collect()}
    assert iv == {("a", 0, 1), ("a", 2, None), ("b", 0, 1)}


def test_sessions_with_bucket_split_equal_plain_gaps(spark):
    rng = np.random.default_rng(1)
    ts = np.sort(rng.integers(0, 50 * 3_600_000, 400))
    rows = [("p", int(x), 1) for x in ts] + [("q", int(x), 2) for x in ts[::7]]
    df = spark.createDataFrame(rows, "phone string, t long, up long")
    got = {(r.phone, r.session_start_ms, r.session_end_ms, r.lines, r.up)
           for r in sessionize(df, "phone", "t", 30 * 60_000, ["up"], bucket_ms=600_000).collect()}
    want = set()
    for phone, step in (("p", 1), ("q", 2)):
        xs = [x for (ph, x, _) in rows if ph == phone]
        start = prev = xs[0]
        n = 0
        for x in xs:
            if x - prev > 30 * 60_000:
                want.add((phone, start, prev, n, n * step))
                start, n = x, 0
            prev = x
            n += 1
        want.add((phone, start, prev, n, n * step))
    assert got == want


def test_bucketed_merge_is_applied_once_even_after_a_stop_between_steps(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from loglens.operators.upsert import BucketedTable, add_merge
    schema = StructType([StructField("phone", StringType()), StructField("up_flow", LongType())])
    t = BucketedTable(spark, str(tmp_path / "t"), ["phone"], schema, buckets=4)
    add = add_merge(["phone"], ["up_flow"])
    day1 = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    day2 = spark.createDataFrame([("a", 10), ("c", 5)], schema)
    assert t.merge("d1", day1, add)
    assert not t.merge("d1", day1, add)
    # stop after staging day 2: its staged buckets exist but were not published
    publish = t._publish
    t._publish = lambda stage: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        t.merge("d2", day2, add, ledger={})
    t._publish = publish
    assert t.merge("d2", day2, add)
    assert not t.merge("d2", day2, add)
    assert {(r.phone, r.up_flow) for r in t.table().collect()} == {("a", 11), ("b", 2), ("c", 5)}


def test_enrichment_falls_back_to_a_shuffle_join_for_a_large_dimension(spark):
    movies = spark.createDataFrame([("1", "n" * 100, "t")], "movie_id string, movie_name string, movie_type string")
    rates = spark.createDataFrame([("7", "1", 5, 1)], "user_id string, movie_id string, rate int, ts long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = enrich(rates, movies, "movie_id", ["movie_name"])
        large = enrich(rates, movies, "movie_id", ["movie_name"], max_bytes=10)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
        assert [r.movie_name for r in large.collect()] == ["n" * 100]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
