"""Parsers for gateway traffic log lines.

A line holds tab-separated fields: 0 epoch milliseconds, 1 phone, 2 access point
``MAC:SSID``, 3 IP address, 4 host, 5 site class, 6/7 packet counts, 8 ``up_flow``
bytes, 9 ``down_flow`` bytes, 10 status code. Two parsers exist:

- strict: split on tab keeping inner empty fields; phone is field 1, flows are
  fields 8 and 9. A line that lost field 5 reads shifted flows.
- ragged: drop every empty field; phone is position 1, flows are the third- and
  second-last fields, which survive a missing inner field.

Both first drop one trailing carriage return. The parsers only add columns, so
Catalyst prunes what a job does not use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import (
    parse_long,
    parsed_columns,
    split_dropping_empty,
    split_dropping_trailing,
    strip_one_cr,
)
from loglens.functions.timeutil import YEARS_1_TO_9999, millis_to_timestamp, utc_day_of_millis

# Phone-prefix buckets of the bucketed totals job: the first three characters
# of the phone map to these bucket numbers, anything else to DEFAULT_BUCKET.
PREFIX_BUCKETS = {"135": 0, "136": 1, "137": 2, "138": 3, "139": 4}
DEFAULT_BUCKET = 5
STRICT_OUTPUTS = ["is_valid", "reason", "phone", "up_flow", "down_flow", "access_point", "ip",
                  "host", "status", "t_ms", "event_time"]


def strict_fields(line: Column | str = "line") -> Column:
    return split_dropping_trailing(strip_one_cr(line), "\t")


def ragged_fields(line: Column | str = "line") -> Column:
    return split_dropping_empty(strip_one_cr(line), "\t")


def parse_strict(df: DataFrame, line: str = "line", isolate: bool = True) -> DataFrame:
    """Add the strict parse of ``line``.

    Adds ``phone``, ``up_flow``, ``down_flow`` (null unless the line is valid),
    ``is_valid``, ``reason`` ('short' when field 8 or 9 is missing, 'not_integer'
    when either is not an integer within bigint, else null), ``access_point``,
    ``ip``, ``host``, ``status`` (null when there is no field 10), ``t_ms`` (field 0
    without spaces as epoch milliseconds) and ``event_time``.

    Each intermediate is its own column, so the split and the number checks run
    once per line however many outputs use them. With ``isolate`` the outputs
    leave through ``parsed_columns`` so that later row filters do not repeat the
    parse; without it, unused outputs are pruned, which suits jobs that only
    aggregate and filter the aggregated rows.
    """
    source = list(df.columns)
    f = F.col("_strict_fields")
    parsed = (
        df.withColumn("_strict_fields", strict_fields(line))
        .withColumn("_up", parse_long(F.get(f, 8)))
        .withColumn("_down", parse_long(F.get(f, 9)))
        .withColumn("_has_flows", F.size(f) >= 10)
    )
    ok = F.col("_has_flows") & F.col("_up").isNotNull() & F.col("_down").isNotNull()
    parsed = parsed.withColumn("is_valid", ok)
    valid = F.col("is_valid")
    parsed = (
        parsed
        .withColumn("reason", F.when(~F.col("_has_flows"), F.lit("short"))
                    .when(~valid, F.lit("not_integer")))
        .withColumn("phone", F.when(valid, F.get(f, 1)))
        .withColumn("up_flow", F.when(valid, F.col("_up")))
        .withColumn("down_flow", F.when(valid, F.col("_down")))
        .withColumn("access_point", F.get(f, 2))
        .withColumn("ip", F.get(f, 3))
        .withColumn("host", F.get(f, 4))
        .withColumn("status", F.get(f, 10))
        .withColumn("t_ms", parse_long(F.regexp_replace(F.get(f, 0), " ", "")))
        .withColumn("event_time", millis_to_timestamp(F.col("t_ms")))
    )
    if not isolate:
        return parsed.drop("_strict_fields", "_up", "_down", "_has_flows")
    return parsed_columns(parsed, source, STRICT_OUTPUTS)


FULL_OUTPUTS = ["is_good", "event_time", "day", "phone", "access_point", "ip", "host", "site_class", "up_packets",
                "down_packets", "up_flow", "down_flow", "status"]


def parse_full(df: DataFrame, line: str = "line") -> DataFrame:
    """Add every field of ``line`` with its type, and ``is_good``.

    A line of 10 fields lost the site class and is read with an empty one. A line is good
    if it then has 11 fields, with integers within bigint for the counts and flows, and a
    time in the years 1 to 9999. Text fields stay as written, an empty one empty.
    """
    f = F.split(strip_one_cr(line), "\t", -1)
    f = F.when(F.size(f) == 10, F.concat(F.slice(f, 1, 5), F.array(F.lit("")), F.slice(f, 6, 5))).otherwise(f)
    parsed = df.withColumn("_f", f)
    texts = {1: "phone", 2: "access_point", 3: "ip", 4: "host", 5: "site_class", 10: "status"}
    numbers = {6: "up_packets", 7: "down_packets", 8: "up_flow", 9: "down_flow"}
    parsed = parsed.withColumns({name: F.get("_f", F.lit(i)) for i, name in texts.items()}
                                | {name: parse_long(F.get("_f", F.lit(i))) for i, name in numbers.items()}
                                | {"_ms": parse_long(F.replace(F.get("_f", F.lit(0)), F.lit(" "), F.lit("")))})
    parsed = parsed.withColumn("event_time", F.when(F.col("_ms").between(*YEARS_1_TO_9999), F.timestamp_millis("_ms")))
    filled = [F.col(c).isNotNull() for c in (*numbers.values(), "event_time")]
    parsed = parsed.withColumn("day", utc_day_of_millis(F.when(F.col("event_time").isNotNull(), F.col("_ms")))).withColumn(
        "is_good", (F.size("_f") == 11) & reduce(Column.__and__, filled))
    return parsed_columns(parsed, df.columns, FULL_OUTPUTS)


def parse_ragged(df: DataFrame, line: str = "line", isolate: bool = True) -> DataFrame:
    """Add the ragged parse of ``line``: ``phone``, ``up_flow``, ``down_flow`` and
    ``is_valid`` (at least three non-empty fields and integer flows)."""
    source = list(df.columns)
    fc = F.col("_ragged_fields")
    parsed = df.withColumn("_ragged_fields", ragged_fields(line)).withColumn("_n", F.size(fc))
    n = F.col("_n")
    parsed = (parsed.withColumn("_up", parse_long(F.get(fc, n - 3)))
              .withColumn("_down", parse_long(F.get(fc, n - 2))))
    ok = (n >= 3) & F.col("_up").isNotNull() & F.col("_down").isNotNull()
    parsed = parsed.withColumn("is_valid", ok)
    valid = F.col("is_valid")
    parsed = (parsed.withColumn("phone", F.when(valid, F.get(fc, 1)))
              .withColumn("up_flow", F.when(valid, F.col("_up")))
              .withColumn("down_flow", F.when(valid, F.col("_down"))))
    if not isolate:
        return parsed.drop("_ragged_fields", "_n", "_up", "_down")
    return parsed_columns(parsed, source, ["is_valid", "phone", "up_flow", "down_flow"])


def prefix_bucket(phone: Column | str = "phone", mapping: dict[str, int] | None = None,
                  default: int = DEFAULT_BUCKET, length: int = 3) -> Column:
    """Bucket number of the first ``length`` characters of ``phone``; ``default``
    when the prefix is not in ``mapping`` (short phones included)."""
    mapping = PREFIX_BUCKETS if mapping is None else mapping
    c = F.col(phone) if isinstance(phone, str) else phone
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    prefix = F.when(F.length(c) >= length, F.substring(c, 1, length))
    return F.coalesce(F.try_element_at(lookup, prefix), F.lit(default)).cast("int")


def with_prefix_bucket(df: DataFrame, col: str = "phone", mapping: dict[str, int] | None = None,
                       default: int = DEFAULT_BUCKET, length: int = 3) -> DataFrame:
    """Add ``bucket``, the prefix bucket of ``col``."""
    return df.withColumn("bucket", prefix_bucket(col, mapping, default, length))
