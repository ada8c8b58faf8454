"""Time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (null if either is null), with no zone involved."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def millis_between(start: Column, end: Column) -> Column:
    """Elapsed milliseconds as a double: exact microseconds / 1000."""
    return micros_between(start, end) / F.lit(1000.0)


def seconds_rounded(start: Column, end: Column, digits: int = 2) -> Column:
    """Elapsed seconds rounded to ``digits`` decimals half away from zero, on exact microseconds."""
    d = micros_between(start, end)
    unit = 10 ** (6 - digits)
    steps = F.signum(d).cast("long") * F.floor((F.abs(d) + F.lit(unit // 2)) / F.lit(unit)).cast("long")
    return steps / F.lit(float(10**digits))


def endpoint(host: Column, port: Column) -> Column:
    """The ``host:port`` label of a server instance."""
    return F.concat(host, F.lit(":"), port.cast("string"))


def hour_start(ts: Column) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in, built from its own fields (no zone shift)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
