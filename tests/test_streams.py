"""Streams whose rows arrive late, repeated and across restarts equal the batch result."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from loglens.operators.changes import change_labels
from loglens.streaming import jobs
from loglens.streaming.ordered_state import FeedCorrector, OrderedWrites, change_of

WRITES = "key string, seq long, value string, ts timestamp"
UTC = dt.timezone.utc


class _Runs(dict):
    """What the streaming state offers for a map, kept in memory."""

    containsKey = dict.__contains__
    getValue = dict.__getitem__
    updateValue = dict.__setitem__


def test_ordered_writes_know_their_neighbours_in_any_order():
    rng, stored, bounds, known = random.Random(1), _Runs(), [], {}
    for _ in range(60):
        writes = OrderedWrites(bounds, stored, most=4)
        for seq in rng.sample(range(-200, 200), 9):
            value = rng.choice([None, "a", "b"])
            assert writes.insert(seq, value) == (seq not in known)
            known.setdefault(seq, value)
        order = sorted(known)
        for i, seq in enumerate(order):
            want = known[order[i - 1]] if i else None, known[seq], order[i + 1] if i + 1 < len(order) else None
            assert writes.around(seq) == want
        writes.save()
        bounds = writes.bounds
    assert all(1 <= len(seqs) <= 4 for seqs, _ in stored.values()) and len(stored) == len(bounds)


def _feed_by_hand(rows):
    state, out = {}, set()
    for key, seq, value in sorted({r[:3] for r in rows}, key=lambda r: r[1]):
        if change := change_of(state.get(key), value):
            out.add((key, seq, change, value, state.get(key)))
        state[key] = value
    return out


class _Handle:
    """The states of one group, kept in memory; a missing value is None, as in a stream."""

    def getMapState(self, *_):
        state = _Runs()
        state.getValue = state.get
        return state

    def getValueState(self, *_):
        return _Value()


class _Value:
    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_the_writes_of_many_keys_are_labelled_in_one_frame():
    rng = random.Random(3)
    rows = [(f"k{rng.randrange(90)}" if seq % 40 else "", seq, rng.choice([None, "", "x", "y"])) for seq in range(600)]
    rng.shuffle(rows)
    corrector, newest = FeedCorrector(), {}
    corrector.init(_Handle())
    for part in (rows[:300], rows[280:]):
        frames = list(corrector.handleInputRows((5,), iter([pd.DataFrame(part, columns=["key", "seq", "value"])]), None))
        assert len(frames) == 1
        newest |= {(r.key, r.seq): tuple(r)[:5] for r in frames[0].itertuples(index=False)}
    assert {r for r in newest.values() if r[2]} == _feed_by_hand(rows)


def test_a_missing_key_is_a_key_of_its_own(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    for rows in [(None, 2, "b", at), ("", 3, "c", at)], [(None, 1, "a", at), ("k", 4, None, at)]:
        _append(spark, rows, WRITES, source)
        found = {tuple(r) for r in jobs.change_feed_stream(spark, source, work).collect()}
    assert found == {(None, 1, "add", "a", None), (None, 2, "update", "b", "a"), ("", 3, "add", "c", None)}


def _append(spark, rows, schema, source):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)


def test_change_feed_corrects_itself_whatever_the_order_of_arrival(spark, tmp_path):
    rng = random.Random(2)
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = [(f"k{seq % 7 if seq % 3 else 0}", seq, rng.choice([None, None, "", "x", "y"]), at) for seq in range(400)]
    rng.shuffle(rows)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    seen = []
    for part in (rows[:150], rows[140:300], rows[300:]):
        _append(spark, part, WRITES, source)
        seen += part
        found = jobs.change_feed_stream(spark, source, work)
        assert {tuple(r) for r in found.collect()} == _feed_by_hand(seen)
    assert found.count() == change_labels(spark.createDataFrame(rows, WRITES)).count()
    # Rows were corrected in the sink, and some withdrawn.
    log = spark.read.parquet(f"{work}/feed_log")
    assert log.count() > found.count() and log.where("change IS NULL").count() > 0


def test_a_late_older_write_changes_the_next_one(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    _append(spark, [("k", 2, None, at), ("k", 3, "c", at)], WRITES, source)
    assert [tuple(r) for r in jobs.change_feed_stream(spark, source, work).collect()] == [("k", 3, "add", "c", None)]
    _append(spark, [("k", 1, "a", at - dt.timedelta(days=300))], WRITES, source)
    found = {tuple(r) for r in jobs.change_feed_stream(spark, source, work).collect()}
    assert found == {("k", 1, "add", "a", None), ("k", 2, "delete", None, "a"), ("k", 3, "add", "c", None)}


def _line(when, up, phone="13500000000"):
    return f"{int(when.timestamp() * 1000)}\t{phone}\tap\tip\thost\tclass\t1\t1\t{up}\t{2 * up}\t200"


def test_hours_are_emitted_when_past_and_again_when_a_late_line_changes_them(spark, tmp_path):
    first = dt.datetime(2026, 3, 1, 10, 15, tzinfo=UTC)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    emitted = lambda: sorted(tuple(r) for r in spark.read.parquet(f"{work}/hours").select(
        F.date_format("hour_start", "dd HH"), "lines", "up_flow", "batch_id").collect())
    steps = [
        # Nothing is 72 hours past yet; a line without numbers never counts.
        ([_line(first, 1), _line(first, 1), "\t" * 10], []),
        # 72 hours after the end of the first hour, less a minute.
        ([_line(first + dt.timedelta(hours=72, minutes=44), 5)], []),
        ([_line(first + dt.timedelta(hours=72, minutes=45), 5)], [("01 10", 2, 2, 2)]),
        # Twenty days on, all earlier hours are past; no line changes them.
        ([_line(first + dt.timedelta(days=20), 7)], [("01 10", 2, 2, 2), ("04 10", 1, 5, 3), ("04 11", 1, 5, 3)]),
        # A line twenty days late, and one for an hour nobody has seen.
        ([_line(first, 100), _line(first - dt.timedelta(days=400), 3)],
         [("01 10", 2, 2, 2), ("01 10", 3, 102, 4), ("04 10", 1, 5, 3), ("04 11", 1, 5, 3), ("25 10", 1, 3, 4)]),
    ]
    lines = []
    for new, want in steps:
        _append(spark, [("f", len(lines) + i, text) for i, text in enumerate(new)],
                "file_path string, line_no int, line string", source)
        lines += new
        found = jobs.flow_hourly_stream(spark, source, work)
        assert emitted() == want
        totals = {}
        for text in lines:
            fields = text.split("\t")
            if fields[8]:
                hour = dt.datetime.fromtimestamp(int(fields[0]) // 3_600_000 * 3600, UTC)
                n, up, down = totals.get(hour, (0, 0, 0))
                totals[hour] = n + 1, up + int(fields[8]), down + int(fields[9])
        assert sorted(found.select(F.unix_seconds("hour_start"), "lines", "up_flow", "down_flow").collect()) == sorted(
            (int(h.timestamp()), *t) for h, t in totals.items())
