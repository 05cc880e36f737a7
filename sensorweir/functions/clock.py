"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from sensorweir.functions.columns import ColumnOrName
from sensorweir.functions.numbers import ceil_div, floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def shift_time(ts: ColumnOrName, delta: timedelta) -> Column:
    """Shift `ts` by a fixed duration. Adding an interval would count days in the session zone."""
    return timestamp_micros(unix_micros(ts) + to_micros(delta))


def periods_since_epoch(ts: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and `ts`."""
    return floor_div(unix_micros(ts), to_micros(period))


def floor_time(ts: ColumnOrName, period: timedelta) -> Column:
    """Round `ts` down to a multiple of `period`."""
    return timestamp_micros(periods_since_epoch(ts, period) * to_micros(period))


def ceil_time(ts: ColumnOrName, period: timedelta) -> Column:
    """Round `ts` up to a multiple of `period`."""
    return timestamp_micros(
        ceil_div(unix_micros(ts), to_micros(period)) * to_micros(period)
    )


def minute_start(ts: ColumnOrName = "ts") -> Column:
    return floor_time(ts, MINUTE).alias("minute_start")


def hour_start(ts: ColumnOrName) -> Column:
    return floor_time(ts, HOUR).alias("hour_start")


def to_local_date(ts: ColumnOrName, zone: str) -> Column:
    """Return the local date of `ts` in `zone`."""
    return date_from_unix_date(
        periods_since_epoch(from_utc_timestamp(ts, zone), DAY).cast("int")
    )


def to_local_hour(ts: ColumnOrName, zone: str) -> Column:
    """Return the local hour (0-23) of `ts` in `zone`."""
    return pmod(periods_since_epoch(from_utc_timestamp(ts, zone), HOUR), lit(24)).cast(
        "int"
    )
