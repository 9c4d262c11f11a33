"""Epoch time conversions and calendar fields. Timestamps are TIMESTAMP_NTZ, interpreted as UTC."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import any_of

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
_TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def period_start(millis: Column, period_ms: int) -> Column:
    """Truncate epoch milliseconds to the start of their period."""
    return millis - F.pmod(millis, F.lit(period_ms))


def millis_to_timestamp(millis: Column, precision_ms: int = 1) -> Column:
    """Convert epoch milliseconds to a timestamp floored to `precision_ms`; null if out of range."""
    truncated_ms = millis if precision_ms == 1 else period_start(millis, precision_ms)
    timestamp = F.expr(_EPOCH) + truncated_ms * F.expr("INTERVAL '0.001' SECOND")
    return F.when(millis.between(*_TIMESTAMP_RANGE_MS), timestamp)


def date_of(millis: Column) -> Column:
    """Convert epoch milliseconds to a date; null if out of range."""
    epoch_days = F.floor(millis / DAY_MS).cast("int")
    return F.when(
        millis.between(*_TIMESTAMP_RANGE_MS), F.date_from_unix_date(epoch_days)
    )


def within_days(millis: Column, dates: Iterable[dt.date]) -> Column:
    """Check if epoch milliseconds fall on any of `dates`, using ranges for predicate pushdown."""
    epoch_days = {(date - dt.date(1970, 1, 1)).days for date in dates}
    starts = sorted(day for day in epoch_days if day - 1 not in epoch_days)
    ends = sorted(day for day in epoch_days if day + 1 not in epoch_days)
    return any_of(
        millis.between(a * DAY_MS, (b + 1) * DAY_MS - 1) for a, b in zip(starts, ends)
    )


def millis_to_hour(millis: Column) -> Column:
    """Extract the hour of the day (0 to 23) from epoch milliseconds."""
    return F.floor(F.pmod(millis, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def timestamp_to_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    seconds = (timestamp - F.expr(_EPOCH)).cast("decimal(18,6)")
    return F.floor(seconds * SECOND_MS).cast("bigint")


def weekday(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return hour, day of month, ISO week, month, calendar year and weekday, in that order."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp),
    }
