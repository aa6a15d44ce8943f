"""Pseudonyms, archives of small files, events around changes and circles of friends, against
plain Python on rows made up for the tests."""

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter, defaultdict

import pytest

from loglens.operators.communities import communities
from loglens.operators.graph import distances_to, most_listed
from loglens.operators.impact import events_around
from loglens.operators.packing import pack_neighbours
from loglens.plans.delivery import delivery_report, pseudonymise, pseudonymised_log_job

LINES = "file_path string, line_no int, line string"


@pytest.fixture
def many_ranges(spark):
    """Keep small sorted ranges apart, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("sizes", [[1] * 40, [100] * 9, [60, 41] * 20, [], [5], None])
def test_archives_are_full_and_keep_neighbours(spark, many_ranges, sizes):
    rng = random.Random(3)
    sizes = [rng.choice([1, 2, 30, 55, 99, 100]) for _ in range(300)] if sizes is None else sizes
    files = [(f"/d{rng.randrange(9)}/{'é' if i % 7 == 0 else 'f'}{i}", s) for i, s in enumerate(sizes)]
    plan = pack_neighbours(spark.createDataFrame(files, "path string, size long"), 100).collect()
    assert sorted((r.path, r.size) for r in plan) == sorted(files)
    numbers = [r.archive for r in sorted(plan, key=lambda r: r.path.encode())]
    assert numbers == sorted(numbers) and set(numbers) == set(range(1, len(set(numbers)) + 1))
    used = Counter()
    for r in plan:
        used[r.archive] += r.size
    assert all(u <= 100 for u in used.values())
    assert all(used[a] + used[a + 1] > 100 for a in range(1, len(used)))


def test_events_around_changes_equal_comparing_all(spark, many_ranges):
    rng = random.Random(4)
    at = lambda s: dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    changes = [(rng.choice("aab"), rng.randrange(300)) for _ in range(80)] + [("far", 10_000)]
    events = [rng.randrange(300) for _ in range(120)] + [50] * 60
    got = events_around(spark.createDataFrame([(k, at(s)) for k, s in changes], "key string, ts timestamp"),
                        spark.createDataFrame([(at(s),) for s in events], "ts timestamp"), dt.timedelta(seconds=20))
    want = {(k, sum(c == k for c, _ in changes), sum(0 < s - e <= 20 for c, s in changes if c == k for e in events),
             sum(0 < e - s <= 20 for c, s in changes if c == k for e in events)) for k in "ab"} | {("far", 1, 0, 0)}
    assert {(r.key, r.changes, r.before, r.after) for r in got.collect()} == want


def test_pseudonyms_hide_phones_and_keep_the_rest(spark, tmp_path):
    line = lambda phone, end: "\t".join(["1", phone, "ap", "10.0.0.1", "", "", "2", "3", "40", "50"]) + end
    rows = [("f", 1, line("136", "\t200\r")), ("f", 2, line("136 ", "")), ("g", 1, line("136", "\t\t")),
            ("g", 2, line("", "\t200")), ("g", 3, "136\tbroken")]
    log = spark.createDataFrame(rows, LINES)
    for secret in (b"made up", b"x" * 100):
        got = {(r.file_path, r.line_no): r for r in pseudonymise(log, secret).collect()}
        assert len(got) == 4
        for path, no, text in rows[:4]:
            f = text.split("\t")
            f[1], f[3] = hmac.new(secret, f[1].encode(), hashlib.sha256).hexdigest(), ""
            assert (got[path, no].subscriber, got[path, no].line) == (f[1], "\t".join(f))
    with pytest.raises(ValueError):
        pseudonymise(log, b"")
    copy = pseudonymised_log_job(log, b"made up", str(tmp_path))
    stored = spark.read.option("lineSep", "\n").text(f"{tmp_path}/lines")
    assert sorted(r.value for r in stored.collect()) == sorted(r.line for r in copy.collect())


def test_delivery_report_of_other_paths_only_is_empty(spark, tmp_path):
    rows = [("/logs/flow/2026-02-30/00/gw/a", 1, "x"), ("/logs/flow/2026-02-03/24/gw/a", 1, "x"),
            ("/logs/flow/2026-02-03/00/gw/sub/a", 1, "x")]
    assert delivery_report(spark.createDataFrame(rows, LINES), str(tmp_path)).isEmpty()


def test_distances_end_at_names_without_a_way(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "a"), ("c", "b"), ("d", "c"), ("a", "e"), ("d", "d"), ("x", "y")],
                                  "person string, friend string")
    names = spark.createDataFrame([(n,) for n in "abcdexyz"], "name string")
    got = {r.name: r.hops for r in distances_to(names, edges, most_listed(edges)).collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": 2, "e": None, "x": None, "y": None, "z": None}
    none = edges.where("false")
    assert {r.hops for r in distances_to(names, none, most_listed(none)).collect()} == {None}


def _modularity(links, place):
    inside, degree = Counter(), Counter()
    for a, b in links:
        degree[place[a]] += 1
        degree[place[b]] += 1
        inside[place[a]] += place[a] == place[b]
    return sum(inside[p] / len(links) - (d / 2 / len(links)) ** 2 for p, d in degree.items())


def _one_by_one(links, names):
    """The Louvain method, moving one node at a time."""
    weight = defaultdict(Counter)
    for a, b in links:
        weight[a][b] += 1
        weight[b][a] += 1
    label, total = {n: n for n in names}, 2 * len(links)
    while True:
        degree = {n: sum(w.values()) for n, w in weight.items()}
        place, size, moved = {n: n for n in weight}, Counter(degree), True
        while moved:
            moved = False
            for n in weight:
                near = Counter({place[n]: 0})
                for other, w in weight[n].items():
                    near[place[other]] += w if other != n else 0
                size[place[n]] -= degree[n]
                gain = lambda p: near[p] - degree[n] * size[p] / total
                best = max(near, key=gain)
                if gain(best) > gain(place[n]) + 1e-9:
                    place[n], moved = best, True
                size[place[n]] += degree[n]
        if all(n == p for n, p in place.items()) or len(set(place.values())) == len(place):
            return label
        label = {n: place.get(p, p) for n, p in label.items()}
        merged = defaultdict(Counter)
        for a, near in weight.items():
            for b, w in near.items():
                merged[place[a]][place[b]] += w
        weight = merged


def test_communities_are_as_good_as_moving_one_by_one(spark):
    rng = random.Random(5)
    names = [f"n{i:03}" for i in range(120)]
    links = {tuple(sorted(rng.sample(names[g:g + 20], 2))) for g in range(0, 120, 20) for _ in range(70)}
    links |= {tuple(sorted(rng.sample(names, 2))) for _ in range(90)}
    links |= {("n000", n) for n in names[1::2]}  # one name is known to half of all others
    links |= {("p", "q")}
    edges = [(a, b) if rng.random() < .5 else (b, a) for a, b in links] + [("alone", "alone"), ("q", "p"), ("p", "q")]
    people = sorted({n for e in edges for n in e})
    got = {r.name: r.community for r in communities(
        spark.createDataFrame([(n,) for n in people], "name string"),
        spark.createDataFrame(edges, "person string, friend string")).collect()}
    assert sorted(got) == people and got["alone"] == "alone" and {n for n in got if got[n] == "p"} == {"p", "q"}
    assert all(c == min(n for n in got if got[n] == c) for c in got.values())
    assert _modularity(links, got) >= .9 * _modularity(links, _one_by_one(links, people))


def test_communities_without_links(spark):
    names = spark.createDataFrame([("a",), ("b",)], "name string")
    edges = spark.createDataFrame([("a", "a")], "person string, friend string")
    assert {tuple(r) for r in communities(names, edges).collect()} == {("a", "a"), ("b", "b")}
    assert communities(names.where("false"), edges.where("false")).isEmpty()
