"""Jobs whose hot keys are spread over tasks, against plain Python on small made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

from pyspark.sql import functions as F

from loglens.operators.changes import value_periods
from loglens.operators.graph import two_hop_reach
from loglens.operators.membership import uptime_by_day
from loglens.operators.pairs import gathered_pairs, spread_join
from loglens.operators.similarity import fraction_order, most_similar_sets
from loglens.operators.traffic import quota_crossings
from loglens.plans.flow import bucket_ranking_job, clean_table_job
from loglens.session import checkpoint_root

UTC = dt.timezone.utc
LINES = "file_path string, line_no int, line string"


def _most_similar(sets, n):
    out = set()
    for a, x in sets.items():
        shares = [(Fraction(len(x & y), len(x | y)), len(x & y), b) for b, y in sets.items() if b != a and x & y]
        ranked = sorted(shares, key=lambda s: (-s[0], -s[1], s[2]))[:n]
        out |= {(a, i, b, shared, float(share)) for i, (share, shared, b) in enumerate(ranked, 1)}
    return out


def test_similar_sets_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    for n_members, share in ((30, .3), (300, .05)):
        # A few members are in nearly every set, as the most active users are.
        sets = {f"s{i}": {m for m in range(n_members) if rng.random() < (.9 if m < 5 else share * rng.random() * 2)}
                for i in range(60)}
        sets |= {"alone": {-1}, "copy": set(sets["s3"]), "s": {0}, "t": {0}}
        rows = [(s, m) for s, members in sets.items() for m in members]
        for n in (1, 4):
            found = most_similar_sets(spark.createDataFrame(rows, "set string, member long"), n, chunk=7)
            assert {tuple(r) for r in found.collect()} == _most_similar(sets, n)


def test_similar_sets_store_no_pairs(spark):
    rows = [(f"s{i:03d}", m) for i in range(200) for m in (-1, -2, i)]
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "loglens"
    before = set(root.glob("similar_sets-*/*"))
    found = most_similar_sets(spark.createDataFrame(rows, "set string, member long"), 2, chunk=100)
    assert {(r.set, r.rank, r.similar) for r in found.where("set < 's003'").collect()} == {
        ("s000", 1, "s001"), ("s000", 2, "s002"), ("s001", 1, "s000"), ("s001", 2, "s002"), ("s002", 1, "s000"), ("s002", 2, "s001")}
    stored = set(root.glob("similar_sets-*/*")) - before
    assert stored and all(spark.read.parquet(str(p)).count() <= len(rows) for p in stored)


def test_fractions_are_ordered_exactly(spark):
    big = 2**32 - 1
    rows = [(1, 3), (2, 6), (big - 1, big), (big - 2, big - 1), (1, big), (1, big - 1), (big // 2, big), (5, 5), (2**31, big)]
    found = spark.createDataFrame(rows, "a long, b long").orderBy(*fraction_order(F.col("a"), F.col("b")), "a").collect()
    assert [tuple(r) for r in found] == sorted(rows, key=lambda r: (-Fraction(*r), r[0]))


def test_gathered_pairs_of_a_member_lie_in_one_partition(spark):
    groups = {"hot": range(30), "small": (3, 1), "one": (7,)}
    rows = spark.createDataFrame([(g, m) for g, members in groups.items() for m in members], "g string, m long")
    extra = spark.createDataFrame([(3, 99)], "a long, b long")
    for both in (False, True):
        found = gathered_pairs(rows, "g", "m", "a", "b", both, extra, chunk=50).withColumn("at", F.spark_partition_id()).collect()
        pairs = [(a, b, g) for g, members in groups.items() for a in members for b in members if a < b or both and a != b]
        assert sorted((r.a, r.b, r.g or "") for r in found) == sorted([*pairs, (3, 99, "")])
        assert len({(r.a, r.part, r["at"]) for r in found}) == len({r.a for r in found})
        assert len({r["at"] for r in found}) > 1


def test_spread_join_gives_every_match_once(spark):
    left = spark.createDataFrame([("hot", i) for i in range(50)] + [("b", 1), ("only left", 1), (None, 1)], "k string, l long")
    right = spark.createDataFrame([("hot", i) for i in range(4)] + [("b", 7), ("b", 7), (None, 1)], "k string, r long")
    found = [tuple(r) for r in spread_join(left, right, "k", "l", chunk=8).select("k", "l", "r").collect()]
    assert sorted(found) == sorted([("hot", i, j) for i in range(50) for j in range(4)] + [("b", 1, 7)] * 2)


def test_two_hop_reach_through_a_hub(spark):
    edges = {(f"p{i}", "hub") for i in range(40)} | {("hub", f"q{i}") for i in range(30)} | {
        ("q0", "p0"), ("p0", "q0"), ("p1", "p1"), ("hub", "hub")}
    people = [(p,) for p in ["lonely", "hub", "q0", *(f"p{i}" for i in range(40)), "p3"]]
    found = two_hop_reach(spark.createDataFrame(people, "person string"),
                          spark.createDataFrame(sorted(edges), "person string, friend string"), chunk=5)
    lists = defaultdict(set)
    for a, b in edges:
        lists[a].add(b)
    want = {p: len(set().union(*(lists[m] for m in lists[p]))) for (p,) in people}
    assert sorted(map(tuple, found.collect())) == sorted(want.items())


def test_quota_counts_equal_times_together_and_may_be_reached_again(spark):
    start = int(dt.datetime(2026, 3, 31, 22, tzinfo=UTC).timestamp() * 1000)
    rng = random.Random(3)
    rows = [("hot", start + rng.randrange(0, 4 * 3_600_000, 60_000), rng.choice([30, 50, -20])) for _ in range(600)]
    rows += [("even", start, 60), ("even", start, 40), ("even", start, 7), ("less", start, 99),
             ("dips", start, 90), ("dips", start + 1, -50), ("dips", start + 3_600_000, 60), ("dips", start + 3_600_001, 500)]
    want = {}
    for phone in {r[0] for r in rows}:
        used = defaultdict(int)
        for at in sorted({r[1] for r in rows if r[0] == phone}):
            month = dt.datetime.fromtimestamp(at / 1000, UTC).date().replace(day=1)
            used[month] += sum(r[2] for r in rows if r[:2] == (phone, at))
            if used[month] >= 100:
                want.setdefault((phone, month), (at, used[month]))
    found = quota_crossings(spark.createDataFrame(rows, "phone string, t_ms long, bytes long"), 100)
    assert {(r.phone, r.month): (r.at, r.used_bytes) for r in found.withColumn("at", F.unix_millis("crossed_at")).collect()} == want
    assert want["even", dt.date(2026, 3, 1)] == (start, 107) and ("less", dt.date(2026, 3, 1)) not in want


def test_uptime_counts_late_events_at_their_own_time(spark):
    rng = random.Random(4)
    first = dt.datetime(2026, 2, 27, tzinfo=UTC)
    events = [(f"n{rng.randrange(3)}", seq, rng.choice([True, False, None]), first + dt.timedelta(minutes=10 * rng.randrange(1000)))
              for seq in range(150)]
    events += events[:20] + [("after", 900, True, first + dt.timedelta(days=30)), ("before", 901, True, first)]
    found = uptime_by_day(spark.createDataFrame(events, "node string, seq long, is_up boolean, ts timestamp"), dt.date(2026, 3, 1), 4)
    up = defaultdict(float)
    for node in {e[0] for e in events if e[2] is not None}:
        for step in range(4 * 144):
            at = dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=10 * step)
            known = [e[1:3] for e in events if e[0] == node and e[2] is not None and e[3] <= at]
            up[node, at.date()] += 600.0 * bool(known and max(known)[1])
    assert {(r.node, r.day): r.up_seconds for r in found.collect()} == up


def _log_line(ms, phone, up=1):
    return f"{ms}\t{phone}\tap\tip\thost\tclass\t1\t1\t{up}\t0\t200"


def test_bucket_folders_hold_rows_in_order_of_position(spark, tmp_path):
    rows = [("f", i, _log_line(i, f"{135 + i % 3}{i:08d}", i % 40)) for i in range(300)] + [("f", 999, _log_line(1, "9"))]
    ranked = bucket_ranking_job(spark.createDataFrame(rows, LINES), str(tmp_path)).collect()
    folders = {p.name for p in (tmp_path / "ranked").iterdir() if p.is_dir()}
    assert folders == {"bucket=0", "bucket=1", "bucket=2", "bucket=5"}
    for folder in folders:
        text = "".join(p.read_text() for p in sorted((tmp_path / "ranked" / folder).glob("part-*")))
        lines = [line.split("\t")[:2] for line in text.splitlines()]
        want = sorted((r.position, r.phone) for r in ranked if f"bucket={r.bucket}" == folder)
        assert [(int(position), phone) for position, phone in lines] == want
        assert [position for position, _ in want] == list(range(1, len(want) + 1))
    assert bucket_ranking_job(spark.createDataFrame([], LINES), str(tmp_path / "none")).count() == 0


def test_a_rerun_replaces_the_clean_table_whole(spark, tmp_path):
    day = 86_400_000
    old = [("f", i, _log_line(i * day, "1")) for i in range(3)] + [("f", 5, _log_line(0, "1") + "\r"), ("g", 1, "no log line")]
    new = [("f", 1, _log_line(day, "2")), ("f", 2, _log_line(-day * 800_000, "2"))]
    read = lambda df: sorted((r.file_path, r.line_no, str(r.day), r.phone) for r in df.collect())
    want = [("f", 0, "1970-01-01", "1"), ("f", 1, "1970-01-02", "1"), ("f", 2, "1970-01-03", "1")]
    for _ in range(2):
        first = clean_table_job(spark.createDataFrame(old, LINES), str(tmp_path))
        assert read(first) == want
    # A run that failed on the way left files, but no current version.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{tmp_path}/clean/data/3")
    assert read(clean_table_job(spark.createDataFrame(new, LINES), str(tmp_path))) == [("f", 1, "1970-01-02", "2")]
    assert read(first) == want


def test_periods_reach_over_the_ranges_of_a_hot_key(spark):
    rng, at = random.Random(5), dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [("hot" if seq % 4 else f"k{seq % 3}", seq, rng.choice([None, "", "a", "a", "a", "b"]), at + dt.timedelta(hours=seq))
            for seq in range(400)]
    want, held = set(), {}
    for key, seq, value, ts in rows:
        before = held.get(key)
        if before and before[2] == value or not before and value is None:
            continue
        if before:
            want.add((*before, ts))
        held[key] = None if value is None else (key, seq, value, ts)
    want |= {(*h, None) for h in held.values() if h}
    log = spark.createDataFrame(rows + rows[:50], "key string, seq long, value string, ts timestamp")
    utc = lambda t: t and t.astimezone(UTC)
    for size in (3, 1000):
        found = {(r.key, r.from_seq, r.value, utc(r.valid_from), utc(r.valid_to)) for r in value_periods(log, size).collect()}
        assert found == want
