"""Readers parse text rendered from the sample tables back into the same rows."""

import pytest
from pyspark.sql import functions as F

from loglens.functions.flowlog import parse_strict
from loglens.plans.ratings import rating_files_job
from loglens.plans.tables import table
from loglens.sources import records
from loglens.sources.sinks import write_delimited, write_adjacency


def _text(df, path):
    df.select(F.col("value")).write.mode("overwrite").text(path)


def test_flow_log_text_round_trip(spark, data_root, tmp_path):
    lines = table(spark, f"{data_root}/sf0.01", "flow_lines")
    path = str(tmp_path / "flow")
    _text(lines.select(F.col("line").alias("value")), path)
    got = records.read_flow_log(spark, path, on_malformed="drop").select(
        "phone", "up_flow", "down_flow")
    want = parse_strict(lines).where("is_valid").select("phone", "up_flow", "down_flow")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    with pytest.raises(Exception, match="malformed flow log line"):
        records.read_flow_log(spark, path).collect()


def test_ragged_flow_log_reads_flows_from_the_end(spark, tmp_path):
    path = tmp_path / "flow"
    path.mkdir()
    # made-up log lines for the test: an 11-field line and one that lost field 5
    (path / "a.log").write_text("1 \t13600000005\tm\ti\t\t1\t1\t7\t8\t200\n"
                                "1\t13500000001\tm\ti\th\tc\t1\t2\t10\t20\t200\r\n")
    got = {(r.phone, r.up_flow, r.down_flow)
           for r in records.read_flow_log_ragged(spark, str(path)).collect()}
    assert got == {("13600000005", 7, 8), ("13500000001", 10, 20)}


def test_scores_text_round_trip(spark, data_root, tmp_path):
    scores = table(spark, f"{data_root}/sf0.01", "score_records").where(F.col("score").isNotNull())
    path = str(tmp_path / "scores")
    write_delimited(scores, path, ["subject", "name", "score"], sep=",")
    got = records.read_scores(spark, path).select("subject", "name", "score")
    assert got.exceptAll(scores).isEmpty() and scores.exceptAll(got).isEmpty()


def test_adjacency_text_round_trip(spark, data_root, tmp_path):
    lists = table(spark, f"{data_root}/sf0.01", "friend_lists").where(
        (F.size("friends") > 0) & F.forall("friends", lambda x: x.isNotNull() & (x != "")))
    path = str(tmp_path / "adj")
    write_adjacency(lists, path, ["person"], "friends")
    got = records.read_adjacency(spark, path).select("person", "friends")
    assert got.exceptAll(lists).isEmpty() and lists.exceptAll(got).isEmpty()


def test_movie_tables_round_trip(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    movies = table(spark, d, "movies")
    ratings = table(spark, d, "ratings").where(F.col("rate").isNotNull())
    mp, rp = str(tmp_path / "movies"), str(tmp_path / "ratings")
    write_delimited(movies, mp, sep="::")
    write_delimited(ratings, rp, sep="::")
    m, r = records.read_movie_tables(spark, mp, rp)
    cols = ["movie_id", "movie_name", "movie_type"]
    assert m.select(cols).exceptAll(movies).isEmpty() and movies.exceptAll(m.select(cols)).isEmpty()
    rc = ["user_id", "movie_id", "rate", "ts"]
    assert r.select(rc).exceptAll(ratings).isEmpty() and ratings.exceptAll(r.select(rc)).isEmpty()


def test_exam_text_reader_rejects_and_keeps(spark, tmp_path):
    path = tmp_path / "exams"
    path.mkdir()
    # made-up exam sheets for the test
    (path / "a.csv").write_text("art,p1,59,60\r\nart,p7,80,,70\n\nart,p6,80,,\n")
    kept = records.read_exams(spark, str(path), on_malformed="keep")
    assert {(r.name, r.reason) for r in kept.collect()} == {
        ("p1", None), ("p7", "bad_score"), (None, "too_few_fields"), ("p6", None)}
    good = records.read_exams(spark, str(path), on_malformed="drop")
    assert sorted((r.name, r.scores) for r in good.collect()) == [("p1", [59, 60]), ("p6", [80])]


def _read_kept(reader, spark, tmp_path, text, columns):
    """The lines of ``text`` that a reader accepts, and the text of those it does not."""
    (tmp_path / "in").write_text(text)
    rows = reader(spark, str(tmp_path / "in"), on_malformed="keep").collect()
    return [tuple(r[c] for c in columns) for r in rows if r.is_valid], [r.line for r in rows if not r.is_valid]


def test_scores_are_decimal_numbers_and_nothing_else(spark, tmp_path):
    # made-up score lines for the test
    good = ["1", "-2.50", "+.5", "7.", "1e3", "2E-1"]
    text = "".join(f"art,p{i},{s},more\n" for i, s in enumerate([*good, "Infinity", "-Infinity"]))
    bad = ["art,p,1.5d", "art,p,0x1p3", "art,p,inf", "art,p, 1", "art,p,", "art,p", "", "art,p,.", "art,p,1e"]
    found, rejected = _read_kept(records.read_scores, spark, tmp_path, text + "\n".join(bad) + "\n", ["name", "score"])
    assert found == [(f"p{i}", float(s)) for i, s in enumerate([*good, "inf", "-inf"])] and rejected == bad


def test_lists_leave_out_empty_names_and_lines_without_any(spark, tmp_path):
    text = "a:b,,c,b:ignored\r\n:d\nnobody:\nnobody:,,\njust text\n"
    found, rejected = _read_kept(records.read_adjacency, spark, tmp_path, text, ["person", "friends"])
    assert found == [("a", ["b", "c", "b"]), ("", ["d"])] and rejected == ["nobody:", "nobody:,,", "just text"]


def test_the_last_line_of_a_movie_wins_in_a_file_of_many_parts(spark, tmp_path):
    (tmp_path / "movies").write_text("".join(f"{i % 50}::name {i}::type {i}::more\n" for i in range(2000)) + "7::no type\n")
    (tmp_path / "ratings").write_text("".join(f"u::{i}::{i}::{-i}\n" for i in range(60)) + "u::7::::5\nu::7::3\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert records.read_placed_lines(spark, str(tmp_path / "movies")).rdd.getNumPartitions() > 20
        found = rating_files_job(spark, str(tmp_path / "movies"), str(tmp_path / "ratings"), str(tmp_path / "out"))
        assert {tuple(r) for r in found.collect()} == {
            (str(i), "u", i, f"name {1950 + i}", f"type {1950 + i}", -i) for i in range(50)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rejected = {(r.line, r.reason) for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()}
    assert rejected == {("7::no type", "malformed"), ("u::7::::5", "malformed"), ("u::7::3", "malformed")} | {
        (f"u::{i}::{i}::{-i}", "unknown_movie") for i in range(50, 60)}
    text = "\n".join(p.read_text() for p in (tmp_path / "out" / "enriched").glob("part-*"))
    assert "7\tu\t7\tname 1957\ttype 1957\t-7\n" in text
