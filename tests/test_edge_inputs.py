"""Jobs on valid but unusual rows; the expected results are written by hand."""

import datetime as dt

import pytest

from loglens import session
from loglens.operators.graph import connected_components
from loglens.plans.exams import grade_exams
from loglens.plans.flow import anomaly_days, bucket_totals_job, flow_usage_clusters
from loglens.plans.friends import friend_pagerank, friend_two_hop_reach
from loglens.plans.ratings import rating_recommendation, similar_movies
from loglens.plans.upserts import merge_flow_days, merge_rating_days
from loglens.sources.records import read_exams, read_movie_tables
from loglens.streaming.jobs import change_feed_stream

LINES = "file_path string, line_no int, line string"


def test_grades_keep_tabs_and_allow_no_valid_sheet(spark, tmp_path):
    rows = grade_exams(spark.createDataFrame([("f", 1, "a\tb,ann,60,61")], LINES), f"{tmp_path}/a").collect()
    assert [tuple(r) for r in rows] == [("a\tb", "ann", 61, "pass")]
    assert grade_exams(spark.createDataFrame([("f", 1, "broken")], LINES), f"{tmp_path}/b").collect() == []


def test_bucket_totals_without_a_valid_line(spark, tmp_path):
    assert bucket_totals_job(spark.createDataFrame([("f", 1, "broken")], LINES), f"{tmp_path}/a").collect() == []


def test_a_spike_on_a_phone_with_six_days_is_reported(spark):
    daily = [("p", dt.date(2026, 3, d), 1, 100 + d) for d in range(1, 6)] + [("p", dt.date(2026, 3, 6), 1, 9000)]
    found = anomaly_days(spark.createDataFrame(daily, "phone string, day date, lines long, sum_flow long")).collect()
    assert [(r.day.day, r.mean_daily) for r in found] == [(6, pytest.approx(103.0))]


def test_components_fail_rather_than_stop_early(spark):
    edges = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(60)], "person string, friend string")
    nodes = edges.selectExpr("person AS name")
    with pytest.raises(RuntimeError, match="did not settle"):
        connected_components(nodes, edges, max_rounds=1)


def test_change_feed_stream_orders_writes_by_seq_and_not_by_time(spark, tmp_path):
    at = lambda ms: dt.datetime(2026, 3, 3) + dt.timedelta(milliseconds=ms)
    hour = 3_600_000
    rows = [("end", 9, "x", at(10 * hour)), ("near", 1, "v", at(8 * hour - 1)),
            ("late", 2, "b", at(10 * hour)), ("late", 3, "c", at(5 * hour))]
    source = f"{tmp_path}/in"
    spark.createDataFrame(rows, "key string, seq long, value string, ts timestamp").coalesce(1).write.parquet(source)
    feed = change_feed_stream(spark, source, f"{tmp_path}/work").collect()
    assert sorted((r.key, r.seq, r.change) for r in feed) == [
        ("end", 9, "add"), ("late", 2, "add"), ("late", 3, "update"), ("near", 1, "add")]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = {}, Context()

    with pytest.raises(ValueError, match="shar"):
        session.checkpoint_root(Session())


@pytest.mark.parametrize("paths", [["/other/a.log", "/other/b.log"], ["/logs/flow/2024-01-02/a.log", "/other/b.log"]])
def test_log_files_without_a_date_are_merged_too(spark, tmp_path, paths):
    line = "1\t13700000001\tmac\tip\thost\ttype\t1\t2\t10\t20\t200"
    lines = spark.createDataFrame([(p, i, line) for i, p in enumerate(paths)], "file_path string, line_no long, line string")
    one = merge_flow_days(lines.limit(1), f"{tmp_path}/one").collect()
    both = merge_flow_days(lines, f"{tmp_path}/both").collect()
    assert [r.phone for r in both] == [r.phone for r in one] == ["13700000001"]
    assert both[0].sum_flow == 2 * one[0].sum_flow > 0


def test_late_ratings_of_a_merged_day_reach_the_table(spark, tmp_path):
    schema = "user_id string, movie_id string, rate int, ts long"
    first, late = [("u", "m", 3, 100)], [("u", "m", 5, 200), ("v", "m", 1, 50)]
    merge_rating_days(spark.createDataFrame(first, schema), str(tmp_path))
    table = merge_rating_days(spark.createDataFrame(first + late, schema), str(tmp_path))
    assert {tuple(r) for r in table.collect()} == set(late)


def test_readers_drop_one_carriage_return_only(spark, tmp_path):
    (tmp_path / "exams").write_bytes(b"art,p1,70\r\nart,p2,70\r\r\n")
    found = {r.name: (r.line, r.is_valid) for r in read_exams(spark, f"{tmp_path}/exams", "keep").collect()}
    assert found["p1"] == ("art,p1,70", True)
    assert [valid for _, valid in found.values()].count(False) == 1
    (tmp_path / "movies").write_bytes(b"1::A::B\r\n")
    (tmp_path / "ratings").write_bytes(b"u::1::3::5\r\n")
    movies, ratings = read_movie_tables(spark, f"{tmp_path}/movies", f"{tmp_path}/ratings")
    assert [tuple(r)[2:5] for r in movies.collect()] == [("1", "A", "B")]
    assert [tuple(r)[2:] for r in ratings.collect()] == [("u", "1", 3, 5)]


def test_jobs_that_fit_a_model_or_a_rank_take_empty_tables(spark, tmp_path):
    empty = {"flow_lines": "file_path string, line_no int, line string", "movies": "movie_id string, movie_name string, movie_type string",
             "ratings": "user_id string, movie_id string, rate int, ts long", "friend_lists": "person string, friends array<string>"}
    for name, schema in empty.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (flow_usage_clusters, rating_recommendation, friend_pagerank, similar_movies, friend_two_hop_reach):
        assert job(spark, str(tmp_path)).collect() == []


def test_undated_log_files_that_come_later_are_merged(spark, tmp_path):
    line = "1\t9\tap\tip\th\tc\t1\t1\t5\t6\t200"
    files = [("/a/one.log", 1, line), ("/logs/flow/2026-03-01/00/gw1/01.log", 1, line), ("/a/two.log", 1, line)]
    for n in (1, 2, 3, 3):
        found = merge_flow_days(spark.createDataFrame(files[:n], LINES), str(tmp_path), buckets=1)
        assert [tuple(r) for r in found.collect()] == [("9", 5 * n, 6 * n, 11 * n)]
