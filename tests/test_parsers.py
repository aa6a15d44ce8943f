"""Record parsers on made-up lines, including malformed ones."""

from pyspark.sql import functions as F

from loglens.functions.flowlog import parse_ragged, parse_strict, prefix_bucket, with_prefix_bucket
from loglens.functions.grading import parse_exam, with_mean_score, with_pass_fail

T = "\t"


def _strict(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [(r.phone, r.up_flow, r.down_flow, r.reason)
            for r in parse_strict(df).select("phone", "up_flow", "down_flow", "reason").collect()]


def test_strict_parser_reads_fields_8_and_9(spark):
    eleven = T.join(["1 ", "13500000001", "m:n", "1.2.3.4", "", "", "1", "2", "10", "20", "200"])
    assert _strict(spark, [eleven]) == [("13500000001", 10, 20, None)]
    # carriage return and trailing tabs are dropped before splitting
    assert _strict(spark, [eleven + "\r"]) == [("13500000001", 10, 20, None)]
    assert _strict(spark, [eleven + T + T]) == [("13500000001", 10, 20, None)]


def test_strict_parser_reasons(spark):
    base = ["1", " 135", "m", "i", "h", "c", "1", "2"]
    got = _strict(spark, ["", "   ", "# comment", T.join(base + ["12k", "5"]),
                          T.join(base + ["1e3", "5"]), T.join(base + ["9223372036854775808", "5"]),
                          T.join(base + [" 7", "5"]), T.join(base + ["+7", "-5"])])
    assert [g[3] for g in got] == ["short", "short", "short", "not_integer", "not_integer",
                                   "not_integer", "not_integer", None]
    assert got[-1][:3] == (" 135", 7, -5)


def test_ten_field_line_shifts_under_strict_but_not_ragged(spark):
    line = "1 \t13600000005\tm\ti\t\t1\t1\t7\t8\t200"
    df = spark.createDataFrame([(line,)], "line string")
    s = parse_strict(df).first()
    r = parse_ragged(df).first()
    assert (s.up_flow, s.down_flow) == (8, 200)
    assert (r.phone, r.up_flow, r.down_flow) == ("13600000005", 7, 8)


def test_prefix_buckets_and_default(spark):
    df = spark.createDataFrame([(p,) for p in ["13500000001", "13900000002", "8000003", "13",
                                              " 135", "137"]], "phone string")
    got = [r.b for r in df.select(prefix_bucket("phone").alias("b")).collect()]
    assert got == [0, 4, 5, 5, 5, 2]


def test_exam_rounding_routes_and_rejects(spark):
    lines = ["art,p1,59,60", "art,p2,59,59,60", "art,p3", "art,p4,-2,-3", "art,p5,60,61",
             "art,p6,80,,", "art,p7,80,,70", "art,p8,abs", "", "solo", "art,p9, 70\r",
             "art,p10,99999999999"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = with_pass_fail(with_mean_score(parse_exam(df).where("is_valid")))
    got = {r.name: (r.avg_score, r.route) for r in out.collect()}
    assert got == {"p1": (60, "pass"), "p2": (59, "fail"), "p3": (0, "fail"),
                   "p4": (-2, "fail"), "p5": (61, "pass"), "p6": (80, "pass")}
    bad = {r.line: r.reason for r in parse_exam(df).where(~F.col("is_valid")).collect()}
    assert bad == {"art,p7,80,,70": "bad_score", "art,p8,abs": "bad_score", "": "too_few_fields",
                   "solo": "too_few_fields", "art,p9, 70\r": "bad_score",
                   "art,p10,99999999999": "bad_score"}


def test_with_prefix_bucket_adds_the_column(spark):
    df = with_prefix_bucket(spark.createDataFrame([("13800000000",)], "phone string"))
    assert df.first().bucket == 3
