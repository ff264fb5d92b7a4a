"""Logical column types shown in column profiles.

The first matching rule wins: a name ending in a period word, a date or timestamp, a
count or integer, a float, a boolean, a statistic name, else text.
"""

from __future__ import annotations

from pyspark.sql import types as T

PERIOD_SUFFIXES = ("year", "month", "week")
STATISTIC_NAMES = ("median", "average", "std_dev", "percentage")
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def logical_type(name: str, dtype: T.DataType) -> str:
    for suffix in PERIOD_SUFFIXES:
        if name.endswith(suffix):
            return suffix
    if name.endswith("day") or isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "day"
    if name.startswith("cnt") or isinstance(dtype, INTEGER_TYPES) or (
        isinstance(dtype, T.DecimalType) and dtype.scale == 0
    ):
        return "integer"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "float"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if name in STATISTIC_NAMES:
        return "double"
    return "string"


def is_measure(name: str) -> bool:
    """Count columns carry measures, not values worth profiling."""
    return name.startswith("cnt")
