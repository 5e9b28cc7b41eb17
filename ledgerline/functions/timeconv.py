"""Moving between wall-clock timestamps (no zone) and instants, independent of the session zone.

Landed timestamps carry no time zone. Event-time watermarks need instants;
reading the wall clock as UTC through epoch microseconds keeps hours exact
even when the session zone has daylight-saving jumps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_to_instant(ts: Column) -> Column:
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ts))


def instant_to_wall_clock(ts: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
