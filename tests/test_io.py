"""Readers, sinks, the tree listing and the streaming jobs on made-up files."""

import os

import pytest
from loglens.sources.sinks import write_partitioned, write_routed
from loglens.streaming import jobs


def _folders(path):
    return sorted(f for f in os.listdir(path) if not f.startswith((".", "_")))


def test_partitioned_output_has_a_sorted_folder_per_bucket(spark, tmp_path):
    rows = [("13500000009", 0), ("13500000001", 0), ("8000003", 5), ("13900000002", 4)]
    df = spark.createDataFrame(rows, "phone string, bucket int")
    out = str(tmp_path / "out")
    write_partitioned(df, out, "bucket", ["phone"], ["phone"])
    assert _folders(out) == ["bucket=0", "bucket=4", "bucket=5"]
    lines = []
    for name in sorted(os.listdir(f"{out}/bucket=0")):
        if name.startswith("part-"):
            lines += open(f"{out}/bucket=0/{name}").read().splitlines()
    assert lines == ["13500000001", "13500000009"]


def test_routed_output_strips_the_route_and_skips_empty_routes(spark, tmp_path):
    df = spark.createDataFrame([("a", 60, "pass"), ("b", 61, "pass"), ("b", 61, "pass")],
                               "name string, avg long, route string")
    out = str(tmp_path / "routed")
    write_routed(df, out, "route", ["name", "avg"])
    assert _folders(out) == ["route=pass"]
    text = "".join(open(f"{out}/route=pass/{f}").read() for f in os.listdir(f"{out}/route=pass")
                   if f.startswith("part-"))
    assert sorted(text.splitlines()) == ["a\t60", "b\t61", "b\t61"]


def _make_files(root):
    # made-up file contents for the test
    files = {"/a/one.log": b"x\r\ny\n\nz", "/a/b c/two.log": b"p\tq\n\r\n", "/zero.log": b"",
             "/a/+plus.log": b"1\r\r\n"}
    for rel, data in files.items():
        path = root + rel
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return [("/a/one.log", "x"), ("/a/one.log", "y"), ("/a/one.log", ""), ("/a/one.log", "z"),
            ("/a/b c/two.log", "p\tq"), ("/a/b c/two.log", ""), ("/a/+plus.log", "1\r")]


def _write_chunk(spark, rows, schema, dest, stamp):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(dest)
    newest = max((f for f in os.listdir(dest) if f.endswith(".parquet")),
                 key=lambda f: os.path.getmtime(os.path.join(dest, f)))
    os.utime(os.path.join(dest, newest), (stamp, stamp))


def test_stream_totals_survive_a_restart(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    schema = "file_path string, line_no int, line string"
    line = "1\t{p}\tm\ti\th\tc\t1\t2\t{u}\t{d}\t200"
    _write_chunk(spark, [("/f", 1, line.format(p="a", u=1, d=2)), ("/f", 2, "junk")], schema, src, 1e9)
    first = {r.phone: r.sum_flow for r in jobs.flow_totals_stream(spark, src, work).collect()}
    assert first == {"a": 3}
    _write_chunk(spark, [("/g", 1, line.format(p="a", u=10, d=20)), ("/g", 2, line.format(p="b", u=5, d=5))],
                 schema, src, 1e9 + 10)
    again = {r.phone: r.sum_flow for r in jobs.flow_totals_stream(spark, src, work).collect()}
    assert again == {"a": 33, "b": 10}
    rerun = {r.phone: r.sum_flow for r in jobs.flow_totals_stream(spark, src, work).collect()}
    assert rerun == again
    assert spark.read.parquet(f"{work}/rejected").count() == 1


def test_stream_change_feed_equals_batch_with_late_rows(spark, tmp_path):
    import datetime as dt
    from loglens.operators.changes import change_labels
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    schema = "key string, seq long, value string, ts timestamp"
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def w(k, s, v):
        return (k, s, v, t0 + dt.timedelta(hours=s))
    batches = [[w("k", 1, "a"), w("k", 3, "b")], [w("k", 2, None), w("j", 4, "x")],
               [w("k", 100, None), w("k", 100, None), w("j", 101, "y")], [w("k", 102, "c")]]
    for i, b in enumerate(batches):
        _write_chunk(spark, b, schema, src, 1e9 + i)
    got = {tuple(r) for r in jobs.change_feed_stream(spark, src, work).select(
        "key", "seq", "change", "value", "previous_value").collect()}
    allrows = spark.createDataFrame([x for b in batches for x in b], schema)
    want = {tuple(r) for r in change_labels(allrows).collect()}
    assert got == want
    rerun = {tuple(r) for r in jobs.change_feed_stream(spark, src, work).select(
        "key", "seq", "change", "value", "previous_value").collect()}
    assert rerun == want


def test_stream_members_keep_newest_state(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    schema = "node string, seq long, is_up boolean"
    _write_chunk(spark, [("a", 2, True), ("b", 1, True)], schema, src, 1e9)
    _write_chunk(spark, [("a", 1, False), ("b", 3, False), ("c", 1, None)], schema, src, 1e9 + 1)
    got = {(r.node, r.is_up, r.seq) for r in jobs.live_members_stream(spark, src, work).collect()}
    assert got == {("a", True, 2), ("b", False, 3)}


def test_ranked_text_is_in_global_order_across_part_files(spark, data_root, tmp_path):
    from loglens.plans import flow
    out = str(tmp_path / "rank")
    ranked = flow.ranking_job(flow.flow_lines(spark, f"{data_root}/sf0.01"), out)
    rows = []
    for name in sorted(f for f in os.listdir(f"{out}/ranked") if f.startswith("part-")):
        for line in open(f"{out}/ranked/{name}", encoding="utf-8", newline="").read().split("\n")[:-1]:
            phone, up, down, total = line.split("\t")
            rows.append((-int(total), phone.encode("utf-8")))
    assert len(rows) == ranked.count() and rows == sorted(rows)


def test_day_by_day_merges_rerun_without_adding_anything(spark, data_root, tmp_path):
    from loglens.plans import flow, ratings, upserts
    d = f"{data_root}/sf0.001"
    lines = flow.flow_lines(spark, d)
    target = str(tmp_path / "totals")
    first = {tuple(r) for r in upserts.merge_flow_days(lines, target).collect()}
    again = {tuple(r) for r in upserts.merge_flow_days(lines, target).collect()}
    want = {tuple(r) for r in flow.phone_totals(lines).select(
        "phone", "up_flow", "down_flow", "sum_flow").collect()}
    assert first == want and again == want
    rates = ratings.ratings(spark, d)
    rtarget = str(tmp_path / "ratings")
    upserts.merge_rating_days(rates, rtarget)
    rerun = {tuple(r) for r in upserts.merge_rating_days(rates, rtarget).collect()}
    assert rerun == {tuple(r) for r in ratings.latest_by_key(rates).collect()}
