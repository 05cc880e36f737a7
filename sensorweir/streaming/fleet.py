"""Live device tables. Both merge each batch into their existing rows and store no raw readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sensorweir.functions.clock import DAY, periods_since_epoch, shift_time
from sensorweir.operators import devices
from sensorweir.operators.joins import build_overlap_predicate
from sensorweir.operators.readings import device_events, flatten_readings
from sensorweir.session import checkpointed
from sensorweir.sinks.batch_log import KeyedTable
from sensorweir.streaming.live_table import LiveTable

_BEFORE_FIRST_BATCH = -1


class DeviceStates(LiveTable):
    """Each device's latest reading, updated from a stream of messages."""

    def __init__(self, path: str):
        self.result = KeyedTable(
            path,
            "device_id string, first_seen timestamp, last_seen timestamp, battery_level int, "
            "motion_detected boolean",
            keys=["device_id"],
        )

    def load(self, readings: DataFrame) -> None:
        """Bootstrap a new table from archived readings. An existing table is left unchanged."""
        self.apply(
            devices.to_device_states(device_events(readings)), _BEFORE_FIRST_BATCH
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return devices.to_device_states(device_events(flatten_readings(stream)))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.result.has_batch(batch.sparkSession, batch_id):
            return
        new_states = checkpointed(devices.merge_states(batch))
        existing_states = self.result.look_up(new_states)
        self.result.upsert(
            batch_id, devices.merge_states(new_states.unionByName(existing_states))
        )


class MotionSessions(LiveTable):
    """Motion sessions per device, updated from a stream of readings.

    New bursts are merged with existing sessions within the session gap. A late reading can move a
    session's start or merge two sessions, so affected sessions are replaced rather than updated.
    Each session stores the day range it spans, so a batch reads only the days it overlaps.
    """

    def __init__(self, path: str):
        self.result = KeyedTable(
            path,
            "device_id string, session_start timestamp, session_end timestamp, events bigint, "
            "first_day bigint, last_day bigint",
            keys=["device_id", "session_start"],
            cluster_by="first_day",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.result.read(spark).drop("first_day", "last_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        motion_events = device_events(stream.filter("motion_detected"))
        return motion_events.select("device_id", "event_ts", "motion_detected")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        padded_start = shift_time("session_start", -devices.SESSION_GAP)
        padded_end = shift_time("session_end", devices.SESSION_GAP)
        bursts = checkpointed(devices.aggregate_motion_bursts(batch))
        time_bounds = bursts.groupBy("device_id").agg(
            F.min(padded_start).alias("since"), F.max(padded_end).alias("until")
        )
        batch_days = bursts.select(
            periods_since_epoch("session_start", DAY).alias("day")
        )
        affected_sessions = (
            self.result.read(
                batch.sparkSession,
                where=build_overlap_predicate(batch_days, "first_day", "last_day"),
            )
            .join(time_bounds, "device_id")
            .filter(col("session_end") >= col("since"))
            .filter(col("session_start") <= col("until"))
            .drop("since", "until")
        )
        sessions = devices.merge_sessions(
            bursts.unionByName(affected_sessions.select(*bursts.columns))
        )
        day_bounds = {
            "first_day": periods_since_epoch(padded_start, DAY),
            "last_day": periods_since_epoch(padded_end, DAY),
        }
        self.result.upsert(
            batch_id, sessions.withColumns(day_bounds), replacing=affected_sessions
        )
