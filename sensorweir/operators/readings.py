"""Convert between messages and readings. All transformations support batch and streaming input."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from sensorweir.deployment import (
    DEVICE_PREFIX,
    MAX_BATTERY_LEVEL,
    MIN_BATTERY_LEVEL,
    SITE_TIMEZONE,
)
from sensorweir.functions.clock import to_micros
from sensorweir.functions.columns import evaluate_once
from sensorweir.functions.payload import encode_payload, parse_payload, decode_utf8
from sensorweir.functions.timetext import (
    MAX_OFFSET,
    parse_event_date,
    parse_event_hour,
    parse_event_timestamp,
    format_iso_timestamp,
)

FLEET_SIZE = 50


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return each message's `key` and `value` as unparsed strings, with its record `timestamp`."""
    return messages.select(
        decode_utf8("msg_key").alias("key"),
        decode_utf8("msg_value").alias("value"),
        col("ingest_ts").alias("timestamp"),
    )


def flatten_readings(
    messages: DataFrame,
    keep: Sequence[str] = (),
    payload: str = "msg_value",
    skip_mistyped: bool = False,
) -> DataFrame:
    """Parse each message into one reading, passing through the columns in `keep`.

    Malformed payloads produce null fields. The fields are expanded with the `inline` generator so
    the payload is parsed only once, however many of them are used in downstream filters.
    """
    reading = parse_payload(payload, skip_mistyped=skip_mistyped)
    return messages.select(*keep, inline(array(reading)))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode readings as null-key messages, normalizing timestamps to UTC (null if invalid)."""
    normalized = with_event_ts(readings).withColumn(
        "timestamp", format_iso_timestamp("event_ts")
    )
    return normalized.select(
        lit(None).cast("binary").alias("msg_key"), encode_payload().alias("msg_value")
    )


def with_partition_columns(
    readings: DataFrame, time_zone: str = SITE_TIMEZONE, local_dates: bool = False
) -> DataFrame:
    """Add the `date` and `hour` partition columns; both are null if the timestamp is invalid.

    The deployed layout takes the date as written in the timestamp string, usually UTC, but the
    hour in `time_zone`. For example, 2024-01-01T03:00:00Z is stored under date=2024-01-01/hour=21.
    Set `local_dates` to use `time_zone` for both.
    """
    return readings.withColumns(
        {
            "date": parse_event_date("timestamp", time_zone if local_dates else None),
            "hour": parse_event_hour("timestamp", time_zone),
        }
    )


def with_event_ts(readings: DataFrame) -> DataFrame:
    """Add `event_ts` by parsing the `timestamp` string; invalid strings produce null."""
    return readings.withColumn(
        "event_ts", evaluate_once(parse_event_timestamp("timestamp"))
    )


def device_events(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null device ID and a valid timestamp, parsed as `event_ts`."""
    device_readings = readings.filter(col("device_id").isNotNull())
    return with_event_ts(device_readings).filter(col("event_ts").isNotNull())


def filter_time_range(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter date-partitioned readings to the interval [`start`, `end`) and add `event_ts`.

    The `date` partition is the date as written in the timestamp string, whose UTC offset can be up
    to 18 hours in either direction. Partitions outside that margin are pruned.
    """
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("start and end need a time zone or offset")
    start = start.astimezone(timezone.utc)
    end = end.astimezone(timezone.utc)
    partition_filter = col("date").between(
        (start - MAX_OFFSET).date(), (end + MAX_OFFSET).date()
    )
    event_ts = col("event_ts")
    return with_event_ts(readings.filter(partition_filter)).filter(
        (event_ts >= start) & (event_ts < end)
    )


def synthetic_readings(
    spark: SparkSession,
    num_readings: int,
    num_devices: int = FLEET_SIZE,
    seed: int = 0,
    start: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
    interval: timedelta = timedelta(milliseconds=200),
) -> DataFrame:
    """Generate `num_readings` random readings in time order, one per `interval` from `start`."""
    interval_micros = to_micros(interval)
    ts_micros = (
        unix_micros(lit(start))
        + col("row_id") * interval_micros
        + _seeded_random_int(seed, "ts", 0, interval_micros - 1)
    )
    timestamps = (
        spark.range(num_readings)
        .toDF("row_id")
        .withColumn("ts", timestamp_micros(ts_micros))
    )
    return random_readings(timestamps, num_devices, seed)


def random_readings(
    timestamps: DataFrame, num_devices: int = FLEET_SIZE, seed: int = 0
) -> DataFrame:
    """Generate a random reading for each `row_id` and `ts`.

    Each value is derived from a hash of the seed, row ID and field name, so the output is
    deterministic regardless of partitioning or task retries.
    """
    device_number = _seeded_random_int(seed, "device_id", 1, num_devices)
    battery_level = _seeded_random_int(
        seed, "battery_level", MIN_BATTERY_LEVEL, MAX_BATTERY_LEVEL
    )
    return timestamps.select(
        "row_id",
        concat(lit(DEVICE_PREFIX), device_number.cast("string")).alias("device_id"),
        battery_level.cast("int").alias("battery_level"),
        (_seeded_random_int(seed, "motion_detected", 0, 1) == 1).alias(
            "motion_detected"
        ),
        format_iso_timestamp("ts").alias("timestamp"),
    )


def _seeded_random_int(seed: int, field: str, min_value: int, max_value: int) -> Column:
    hash_value = xxhash64(lit(seed), lit(field), "row_id")
    return pmod(hash_value, lit(max_value - min_value + 1)) + min_value
