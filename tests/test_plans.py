"""Physical plans have the shape the jobs are designed for."""

from pyspark.sql import functions as F

from loglens.plans import config, flow, friends, scores


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_top_n_uses_a_per_group_limit(spark, data_root):
    df = scores.top_scores(scores.scored(spark, f"{data_root}/sf0.01"), 5)
    assert "WindowGroupLimit" in _plan(df)


def test_pair_building_has_no_cartesian_product(spark, data_root):
    for df in (friends.shared_friend_pairs(spark, f"{data_root}/sf0.01"),
               friends.friend_recommendations(spark, f"{data_root}/sf0.01"),
               friends.friend_triangles(spark, f"{data_root}/sf0.01")):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_totals_read_only_the_line_column_and_aggregate_partially(spark, data_root):
    df = flow.phone_totals(flow.flow_lines(spark, f"{data_root}/sf0.01"))
    plan = _plan(df)
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_try_sum" in plan


def test_parsed_row_filter_stays_above_the_parse(spark, data_root):
    df = flow.valid_flows(flow.flow_lines(spark, f"{data_root}/sf0.01")).where(
        F.col("event_time").isNotNull())
    optimized = _optimized(df)
    assert "Generate inline" in optimized
    assert optimized.index("Filter") < optimized.index("Generate")


def test_filters_on_stored_columns_reach_the_scan(spark, data_root):
    lines = flow.flow_lines(spark, f"{data_root}/sf0.01").where(
        F.col("file_path").startswith("/logs/flow/2026-03-02/"))
    plan = _plan(flow.valid_flows(lines).select("phone"))
    assert "PushedFilters: [IsNotNull(file_path), StringStartsWith(file_path,/logs/flow/2026-03-02/)]" in plan
