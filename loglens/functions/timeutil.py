"""UTC time helpers that do not depend on the session time zone.

Days and hours are computed from epoch numbers with integer arithmetic, so the
results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# timestamp_millis overflows beyond this many milliseconds from the epoch.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775
# First and last epoch millisecond of the years 1 to 9999.
YEARS_1_TO_9999 = (-62_135_596_800_000, 253_402_300_799_999)


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when out of the representable range."""
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def floor_millis(ms: Column, unit_ms: int) -> Column:
    return ms - F.pmod(ms, F.lit(unit_ms))


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    days = (floor_millis(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int")
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.date_from_unix_date(days))


def utc_hour_of_millis(ms: Column) -> Column:
    """Start of the UTC hour of epoch milliseconds, as a timestamp."""
    return millis_to_timestamp(floor_millis(ms, MS_PER_HOUR))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_day_of_millis(F.unix_millis(ts))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return utc_hour_of_millis(F.unix_millis(ts))


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO-8601 UTC instant such as '2026-03-15T00:00:00Z'."""
    moment = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(moment.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
