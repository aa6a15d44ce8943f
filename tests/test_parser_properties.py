"""The Spark flow-log parsers agree with a plain-Python statement of the rules on
generated lines full of odd fields."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens.functions.flowlog import parse_ragged, parse_strict

INT = re.compile(r"[+-]?[0-9]+")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def as_long(s):
    if s is None or not INT.fullmatch(s):
        return None
    v = int(s)
    return v if LONG_MIN <= v <= LONG_MAX else None


def strict_rule(line):
    body = line[:-1] if line.endswith("\r") else line
    f = body.rstrip("\t").split("\t")
    if len(f) < 10:
        return None, None, None, "short"
    up, down = as_long(f[8]), as_long(f[9])
    if up is None or down is None:
        return None, None, None, "not_integer"
    return f[1], up, down, None


def ragged_rule(line):
    body = line[:-1] if line.endswith("\r") else line
    f = [x for x in body.split("\t") if x != ""]
    if len(f) < 3:
        return None, None, None
    up, down = as_long(f[-3]), as_long(f[-2])
    if up is None or down is None:
        return None, None, None
    return f[1], up, down


field = st.one_of(
    st.sampled_from(["", " ", "0", "-5", "+7", " 7", "12k", "1e3", "NaN", "-", "9223372036854775807",
                     "9223372036854775808", "-9223372036854775808", "13500000000", " 135", "ä", "#x"]),
    st.text(alphabet="0123456789 +-\r", max_size=6))
line = st.lists(field, min_size=0, max_size=13).map("\t".join).flatmap(
    lambda s: st.sampled_from([s, s + "\r", s + "\t", s + "\t\r", s + "\r\r"]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=50, max_size=120))
def test_parsers_match_the_rules(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "id int, line string")
    strict = {r.id: (r.phone, r.up_flow, r.down_flow, r.reason)
              for r in parse_strict(df).select("id", "phone", "up_flow", "down_flow", "reason").collect()}
    ragged = {r.id: (r.phone, r.up_flow, r.down_flow)
              for r in parse_ragged(df).select("id", "phone", "up_flow", "down_flow").collect()}
    for i, x in enumerate(lines):
        assert strict[i] == strict_rule(x), repr(x)
        assert ragged[i] == ragged_rule(x), repr(x)


def exam_rule(line):
    import math
    body = line[:-1] if line.endswith("\r") else line
    f = body.rstrip(",").split(",")
    if len(f) < 2:
        return None, None, None, "too_few_fields"
    raw = f[2:]
    vals = []
    for x in raw:
        v = int(x) if INT.fullmatch(x) else None
        if v is None or not -(2**31) <= v < 2**31:
            return None, None, None, "bad_score"
        vals.append(v)
    avg = math.floor(sum(vals) / len(vals) + 0.5) if vals else 0
    return f[0], f[1], avg, None


score = st.one_of(st.sampled_from(["", " 5", "abs", "60", "59", "-2", "-3", "2147483648", "+1"]),
                  st.integers(-200, 200).map(str))
sheet = st.tuples(st.sampled_from(["art", "", "a b"]), st.sampled_from(["p1", ""]),
                  st.lists(score, max_size=6)).map(lambda t: ",".join([t[0], t[1], *t[2]])).flatmap(
    lambda s: st.sampled_from([s, s + ",", s + ",,\r", s + "\r", "", "solo"]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sheet, min_size=50, max_size=120))
def test_exam_parser_matches_the_rule(spark, lines):
    from loglens.functions.grading import parse_exam, with_mean_score
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "id int, line string")
    parsed = with_mean_score(parse_exam(df))
    got = {r.id: (r.course, r.name, r.avg_score, r.reason) if r.is_valid else (None, None, None, r.reason)
           for r in parsed.select("id", "course", "name", "avg_score", "reason", "is_valid").collect()}
    for i, x in enumerate(lines):
        assert got[i] == exam_rule(x), repr(x)
