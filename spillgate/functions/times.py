"""Helpers for UTC days, hours and durations that do not depend on the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing `ts`, counted from the Unix epoch and negative before it."""
    return call_function(
        "div", unix_micros(period_start(ts, period)), lit(to_micros(period))
    )


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Floor `ts` to the start of its period, such as the start of the UTC hour."""
    return timestamp_micros(
        unix_micros(ts) - pmod(unix_micros(ts), lit(to_micros(period)))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole milliseconds from `start` to a later `end`."""
    return call_function("div", micros_between(start, end), lit(to_micros(MILLISECOND)))


def shift_timestamp(
    ts: Column | str, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Shift `ts` by `duration * multiplier` of elapsed time, regardless of local clock changes such as DST."""
    return timestamp_micros(
        unix_micros(ts) + lit(to_micros(duration)).cast("bigint") * multiplier
    )
