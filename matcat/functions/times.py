"""Timestamp helpers.

Input times are wall-clock UTC timestamps without a zone.  Ages are exact
microsecond differences with both sides as TIMESTAMP_NTZ, so the session
time zone never shifts them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_literal(value: _dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime or ISO text."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def age_micros(ts: Column | str, as_of: Column) -> Column:
    """as_of - ts in microseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", ts.cast("timestamp_ntz"), as_of.cast("timestamp_ntz"))


def utc_instant(ts: Column | str) -> Column:
    """A zone-less UTC wall-clock time as a TIMESTAMP instant, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ts.cast("timestamp_ntz")).cast("timestamp")


def with_instants(df, *names: str):
    """``df`` with the named zone-less time columns turned into instants, in place."""
    return df.withColumns({n: utc_instant(n) for n in names})
