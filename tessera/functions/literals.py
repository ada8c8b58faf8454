"""Typed literals that do not depend on the session or process time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def typed_literal(value: object, dtype: T.DataType) -> Column:
    """``value`` as a literal of ``dtype``; a naive ``datetime`` is taken as wall-clock time, unshifted."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType()).cast(dtype)
    return F.lit(value).cast(dtype)
