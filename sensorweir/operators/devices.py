"""Device activity, motion session and battery analytics computed from sensor readings.

`events` are readings with a device ID and a timestamp, as returned by `readings.device_events`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    when,
)

from sensorweir.deployment import MAX_BATTERY_LEVEL, MIN_BATTERY_LEVEL, SITE_TIMEZONE
from sensorweir.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    to_local_date,
    to_local_hour,
    to_micros,
    micros_between,
    periods_since_epoch,
)
from sensorweir.functions.numbers import floor_div
from sensorweir.operators.ordered import (
    Ordering,
    before,
    get_max_timestamp,
    runs,
    so_far,
    with_lead,
    with_group_aggregate,
    with_lag,
)
from sensorweir.operators.readings import device_events
from sensorweir.session import checkpointed

LOW_BATTERY_THRESHOLD = 30
RECHARGED_THRESHOLD = 50
SESSION_GAP = timedelta(minutes=5)
PROFILE_HOURS = 6
PROFILE_START_HOURS = {f"share_{hour:02}": hour for hour in range(0, 24, PROFILE_HOURS)}


def compute_hourly_summary(landed_readings: DataFrame) -> DataFrame:
    """Aggregate readings, devices, motion events and minimum battery level per hourly partition."""
    return landed_readings.groupBy("date", "hour").agg(
        count("*").alias("readings"),
        count_distinct("device_id").alias("devices"),
        count_if("motion_detected").alias("motion_events"),
        F.min("battery_level").alias("min_battery"),
    )


def compute_daily_summary(
    readings: DataFrame, timezone: str = SITE_TIMEZONE
) -> DataFrame:
    """Aggregate per device and local date, ignoring duplicates and out-of-range battery levels."""
    valid_level = when(_is_valid_battery_level(), col("battery_level"))
    grouped = device_events(readings.distinct()).groupBy(
        "device_id", to_local_date("event_ts", timezone).alias("local_date")
    )
    return grouped.agg(
        count("*").alias("readings"),
        count_if("motion_detected").alias("motion_events"),
        F.min(valid_level).alias("min_battery"),
        F.max(valid_level).alias("max_battery"),
        avg(valid_level).alias("avg_battery"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def find_reporting_gaps(
    events: DataFrame, gap_threshold: timedelta = 6 * HOUR
) -> DataFrame:
    """Find each device's gaps over `gap_threshold`. Open gaps run to the fleet's latest reading."""
    event_times = checkpointed(events.select("device_id", "event_ts").distinct())
    latest_ts = get_max_timestamp(event_times, "event_ts")
    gaps = with_lead(
        event_times, _device_time_ordering(), resumed_at="event_ts"
    ).withColumn(
        "silent_us", micros_between("event_ts", coalesce("resumed_at", latest_ts))
    )
    return gaps.filter(col("silent_us") > to_micros(gap_threshold)).select(
        "device_id",
        col("event_ts").alias("silent_from"),
        "resumed_at",
        floor_div("silent_us", to_micros(SECOND)).alias("silent_seconds"),
    )


def deduplicate_readings(events: DataFrame) -> DataFrame:
    """Deduplicate by device and timestamp, preferring highest battery, then motion, nulls last."""
    preferred_reading = F.max(struct("battery_level", "motion_detected")).alias("best")
    dedup_keys = ["device_id", "event_ts"]
    return (
        events.groupBy(*dedup_keys).agg(preferred_reading).select(*dedup_keys, "best.*")
    )


def to_device_states(events: DataFrame) -> DataFrame:
    """Convert each reading to a single-reading device state for `merge_states`."""
    return events.select(
        "device_id",
        col("event_ts").alias("first_seen"),
        col("event_ts").alias("last_seen"),
        "battery_level",
        "motion_detected",
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states per device, keeping the latest reading. Idempotent and order-independent."""
    return (
        states.groupBy("device_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(struct("last_seen", "battery_level", "motion_detected")).alias(
                "latest"
            ),
        )
        .select("device_id", "first_seen", "latest.*")
    )


def aggregate_motion_bursts(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate motion events per device in `gap`-sized buckets, which cannot span two sessions."""
    time_buckets = events.filter("motion_detected").groupBy(
        "device_id", periods_since_epoch("event_ts", gap).alias("cell")
    )
    return time_buckets.agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        count("*").alias("events"),
    ).drop("cell")


def merge_sessions(intervals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each device's bursts and sessions that overlap or are at most `gap` apart.

    Regardless of event volume, a device has at most one burst and one session per `gap` interval.
    """
    device_window = Window.partitionBy("device_id").orderBy(
        "session_start", "session_end", "events"
    )
    idle_us = micros_between(
        F.max("session_end").over(before(device_window)), "session_start"
    )
    flagged = intervals.withColumn(
        "opens", when(idle_us <= to_micros(gap), 0).otherwise(1)
    )
    numbered = flagged.withColumn("session", F.sum("opens").over(so_far(device_window)))
    sessions = numbered.groupBy("device_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
    )
    return sessions.drop("session")


def get_min_battery_levels(events: DataFrame) -> DataFrame:
    """Return the minimum battery level per device and timestamp."""
    return events.groupBy("device_id", "event_ts").agg(
        F.min("battery_level").alias("battery_level")
    )


def get_low_or_recharged_levels(
    events: DataFrame,
    low_threshold: int = LOW_BATTERY_THRESHOLD,
    recharged_threshold: int = RECHARGED_THRESHOLD,
) -> DataFrame:
    """Return the minimum level per device and timestamp if low or recharged, adding `is_low`."""
    level = col("battery_level")
    low_or_recharged = get_min_battery_levels(events).filter(
        (level <= low_threshold) | (level >= recharged_threshold)
    )
    return low_or_recharged.withColumn("is_low", level <= low_threshold)


def battery_alerts(
    events: DataFrame,
    low_threshold: int = LOW_BATTERY_THRESHOLD,
    recharged_threshold: int = RECHARGED_THRESHOLD,
) -> DataFrame:
    """Build alerts with hysteresis: open at `low_threshold`, clear only at `recharged_threshold`.

    Levels between the thresholds are ignored, so an alert is a run of consecutive low levels.
    """
    low_or_recharged = get_low_or_recharged_levels(
        events, low_threshold, recharged_threshold
    )
    state_runs = runs(
        low_or_recharged, _device_time_ordering(), "is_low", {"battery_level": F.min}
    )
    return state_runs.filter("is_low").select(
        "device_id",
        col("first_ts").alias("opened_at"),
        col("next_ts").alias("cleared_at"),
        col("battery_level").alias("min_battery"),
    )


def forecast_battery_depletion(
    events: DataFrame,
    recharge_delta: int = 10,
    max_gap: timedelta = DAY,
    min_points: int = 5,
    min_drain_per_hour: float = 0.01,
) -> DataFrame:
    """Forecast hours to minimum battery by linear regression on each device's current discharge.

    A discharge cycle starts at an increase above `recharge_delta` or after a gap over `max_gap`.
    """
    points = get_min_battery_levels(events.filter(_is_valid_battery_level()))
    lagged = with_lag(
        points,
        _device_time_ordering(),
        previous_ts="event_ts",
        previous_level="battery_level",
    )
    is_same_cycle = (col("battery_level") - col("previous_level") <= recharge_delta) & (
        micros_between("previous_ts", "event_ts") <= to_micros(max_gap)
    )
    cycle_start = when(is_same_cycle, None).otherwise(col("event_ts"))
    current_cycle = with_group_aggregate(
        points, _device_time_ordering(), F.max, source=lagged, began=cycle_start
    ).filter(col("event_ts") >= col("began"))

    elapsed_hours = micros_between("began", "event_ts") / to_micros(HOUR)
    regressions = current_cycle.groupBy("device_id").agg(
        count("*").alias("points"),
        F.max("event_ts").alias("last_seen"),
        (-regr_slope("battery_level", elapsed_hours)).alias("drain_per_hour"),
        (regr_intercept("battery_level", elapsed_hours) - MIN_BATTERY_LEVEL).alias(
            "usable_at_start"
        ),
        F.max(elapsed_hours).alias("hours_so_far"),
    )
    lifetime_hours = try_divide("usable_at_start", "drain_per_hour")
    is_reliable = (col("points") >= min_points) & (
        col("drain_per_hour") >= min_drain_per_hour
    )
    return regressions.filter(is_reliable).select(
        "device_id",
        "points",
        "last_seen",
        "drain_per_hour",
        greatest(lifetime_hours - col("hours_so_far"), lit(0.0)).alias("hours_left"),
    )


def build_activity_profiles(events: DataFrame, min_readings: int = 20) -> DataFrame:
    """Compute each device's share of readings with motion per six-hour bucket of the UTC day.

    A bucket with no readings falls back to the device's overall share.
    """
    motion = col("motion_detected").cast("int")
    hour = to_local_hour("event_ts", "UTC")
    shares = [
        coalesce(
            avg(when(hour.between(start_hour, start_hour + PROFILE_HOURS - 1), motion)),
            avg(motion),
        ).alias(name)
        for name, start_hour in PROFILE_START_HOURS.items()
    ]
    profiles = events.groupBy("device_id").agg(count(motion).alias("readings"), *shares)
    return profiles.filter(col("readings") >= min_readings).drop("readings")


def _device_time_ordering() -> Ordering:
    return Ordering.by_time(["device_id"], "event_ts", 3 * HOUR)


def _is_valid_battery_level() -> Column:
    return col("battery_level").between(MIN_BATTERY_LEVEL, MAX_BATTERY_LEVEL)
