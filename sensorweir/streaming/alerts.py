"""Live alert tables that handle late-arriving data.

A late row can move an alert's start earlier, end it, split it or merge two alerts. Observations are
therefore clustered by hour, and alerts are stored as change points within each hour. A micro-batch
recomputes those for only the affected keys and hours, and a read combines them across hours.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag

from sensorweir.deployment import MAX_BATTERY_LEVEL
from sensorweir.functions.clock import HOUR, periods_since_epoch
from sensorweir.operators import devices, series
from sensorweir.operators.availability import AlertRule, find_threshold_alerts
from sensorweir.operators.joins import build_pruning_predicate, null_safe_join
from sensorweir.operators.ordered import so_far
from sensorweir.operators.readings import device_events, flatten_readings
from sensorweir.sinks.batch_log import BatchLog, KeyedTable
from sensorweir.streaming.live_table import LiveTable


class _AlertTable(LiveTable):
    keys: Sequence[str]
    observed_at: str

    def __init__(self, path: str, observation_schema: str):
        schema = f"{observation_schema}, hour bigint"
        self.observations = BatchLog(f"{path}/observations", schema, cluster_by="hour")
        self.result = KeyedTable(
            f"{path}/turning_points",
            schema,
            [*self.keys, self.observed_at],
            cluster_by="hour",
        )

    @abstractmethod
    def detect(self, observations: DataFrame) -> DataFrame:
        """Detect alerts in `observations`, which must have one row per key and timestamp."""

    @abstractmethod
    def turning_points(self, observations: DataFrame) -> DataFrame:
        """Reduce observations to change points per key and hour, preserving `detect`'s result."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self.detect(self.result.read(spark).drop("hour"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        join_keys = [*self.keys, "hour"]
        hour = periods_since_epoch(self.observed_at, HOUR)
        self.observations.append(batch_id, batch.withColumn("hour", hour))

        affected_keys = (
            self.observations.read_batch(spark, batch_id).select(join_keys).distinct()
        )
        existing_points = self.result.read(
            spark, where=build_pruning_predicate(affected_keys, "hour")
        )
        self.result.upsert(
            batch_id,
            self.turning_points(self.observations.read_matching(affected_keys)),
            replacing=null_safe_join(
                existing_points, affected_keys, join_keys, "left_semi"
            ),
        )


class BatteryAlerts(_AlertTable):
    """Open and cleared low-battery alerts, updated from a stream of messages."""

    keys, observed_at = ("device_id",), "event_ts"

    def __init__(self, path: str):
        super().__init__(
            path, "device_id string, event_ts timestamp, battery_level int"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = flatten_readings(stream).filter(
            col("battery_level").between(0, MAX_BATTERY_LEVEL)
        )
        return device_events(readings).select("device_id", "event_ts", "battery_level")

    def detect(self, observations: DataFrame) -> DataFrame:
        return devices.battery_alerts(observations)

    def turning_points(self, observations: DataFrame) -> DataFrame:
        """Collapse each run of low or recharged levels to its first timestamp and minimum level."""
        hour_window = Window.partitionBy("device_id", "hour").orderBy("event_ts")
        state_changed = (lag("is_low").over(hour_window) != col("is_low")).alias(
            "turns"
        )
        return (
            devices.get_low_or_recharged_levels(observations)
            .withColumn("hour", periods_since_epoch("event_ts", HOUR))
            .select("*", state_changed)
            .withColumn("run", count_if("turns").over(so_far(hour_window)))
            .groupBy("device_id", "hour", "run")
            .agg(*[F.min(name).alias(name) for name in ("event_ts", "battery_level")])
            .drop("run")
        )


class GaugeAlerts(_AlertTable):
    """Threshold alerts for each series of one metric, updated from a stream of samples."""

    keys, observed_at = ("target_id", "series"), "ts"

    def __init__(self, path: str, metric: str, rule: AlertRule):
        super().__init__(
            path, "target_id bigint, series string, ts timestamp, value double"
        )
        self.metric, self.rule = metric, rule

    def prepare(self, stream: DataFrame) -> DataFrame:
        return series.finite_samples(series.select_metrics(stream, self.metric)).drop(
            "metric"
        )

    def detect(self, observations: DataFrame) -> DataFrame:
        return find_threshold_alerts(observations, self.rule)

    def turning_points(self, observations: DataFrame) -> DataFrame:
        """Keep all samples above the threshold and the first of each run of normal samples."""
        is_normal = col("value") <= self.rule.threshold
        prev_is_normal = lag(is_normal, 1, False).over(
            Window.partitionBy(*self.keys, "hour").orderBy("ts")
        )
        samples = series.max_per_timestamp(observations)
        return (
            samples.withColumn("quiet", is_normal & prev_is_normal)
            .filter("NOT quiet")
            .drop("quiet")
        )
