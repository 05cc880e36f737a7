"""Jobs that replay historical data into a live table in checkpointed micro-batches.

Rerunning a job with the same `out_dir` processes any new input files. To consume from a broker
instead, pass its stream to the table's `start` method. For jobs that accept a `watermark`, such as
"1 day", setting it drops rows that arrive later than that threshold.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorweir.deployment import ERROR_RATE_METRIC
from sensorweir.operators.availability import AlertRule
from sensorweir.operators.series import select_metrics
from sensorweir.session import resolve_output_dir
from sensorweir.sources.replay import ReplaySource
from sensorweir.sources.tables import as_readings, read_archive
from sensorweir.sources.topics import Subscription, stored_topics
from sensorweir.streaming.alerts import BatteryAlerts, GaugeAlerts
from sensorweir.streaming.control import StreamSpec
from sensorweir.streaming.fleet import DeviceStates, MotionSessions
from sensorweir.streaming.live_table import LiveTable
from sensorweir.streaming.rates import (
    ClientWindowStats,
    ClosedWindowStats,
    SlidingTopicRates,
)
from sensorweir.streaming.retries import (
    DeduplicatedMessages,
    FailedSends,
    WatermarkDeduplicatedMessages,
)
from sensorweir.streaming.rollups import MetricRollups


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Track message rate, errors, drops and mean delay per topic, client and 10-second window."""
    sends = ReplaySource(spark, data_dir, "sends")
    table_factory = partial(ClientWindowStats, watermark=watermark)
    return _replay_history(sends, table_factory, "window_stats", out_dir)


def stream_closed_window_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness_seconds: int = 60,
) -> DataFrame:
    """Emit final per-client statistics when each 10-second window closes, dropping late sends."""
    deliveries = ReplaySource(
        spark, data_dir, "send_deliveries", in_order_of="delivered_at"
    )
    table_factory = partial(
        ClosedWindowStats, lateness=timedelta(seconds=lateness_seconds)
    )
    return _replay_history(deliveries, table_factory, "closed_windows", out_dir)


def stream_sliding_topic_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Track message and byte rates per topic in 15-minute windows that slide every 5 minutes."""
    messages = ReplaySource(
        spark,
        data_dir,
        "messages",
        lambda df: df.select("topic", "ingest_ts", "msg_value"),
    )
    table_factory = partial(SlidingTopicRates, watermark=watermark)
    return _replay_history(messages, table_factory, "topic_rates", out_dir)


def stream_dedupe_retries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Deduplicate a send stream, emitting each message once however late its retries arrive."""
    sends = ReplaySource(spark, data_dir, "sends")
    watermarked_factory = partial(WatermarkDeduplicatedMessages, watermark=watermark)
    return _replay_history(
        sends,
        watermarked_factory if watermark else DeduplicatedMessages,
        "distinct_messages",
        out_dir,
    )


def stream_failed_send_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify failed sends as either recovered by a retry within the timeout or lost."""
    return _replay_history(
        ReplaySource(spark, data_dir, "sends"), FailedSends, "failed_sends", out_dir
    )


def stream_motion_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each device's motion readings with a 5-minute inactivity gap."""
    readings = ReplaySource(spark, data_dir, "readings", as_readings)
    return _replay_history(readings, MotionSessions, "motion_sessions", out_dir)


def stream_low_battery_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Open an alert when a device's battery falls to 30, and clear it when it recovers to 50."""
    messages = ReplaySource(
        spark, data_dir, "messages", lambda df: df.select("msg_value")
    )
    return _replay_history(messages, BatteryAlerts, "battery_alerts", out_dir)


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 0.2,
    hold_seconds: int = 30,
) -> DataFrame:
    """Alert when a client's errors per second stay above `threshold` for `hold_seconds`."""
    rule = AlertRule(threshold, timedelta(seconds=hold_seconds))
    table_factory = partial(GaugeAlerts, metric=ERROR_RATE_METRIC, rule=rule)
    samples = ReplaySource(
        spark,
        data_dir,
        "metric_samples",
        lambda df: select_metrics(df, ERROR_RATE_METRIC),
    )
    return _replay_history(samples, table_factory, "error_alerts", out_dir)


def stream_metric_rollups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one-minute rollups of all series so long-range queries can skip raw samples."""
    samples = ReplaySource(spark, data_dir, "metric_samples")
    return _replay_history(samples, MetricRollups, "metric_rollups", out_dir)


def upsert_device_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each device's latest reading from the archive, then upsert updates from the topics."""
    base_dir = resolve_output_dir(spark, out_dir)
    states = DeviceStates(f"{base_dir}/device_states")
    states.load(read_archive(spark, data_dir))
    messages = stored_topics(data_dir).subscribe(spark, Subscription())
    spec = StreamSpec("device_states", f"{base_dir}/checkpoints/device_states")
    states.start(messages, spec).awaitTermination()
    return states.read(spark)


def _replay_history(
    source: ReplaySource,
    table_factory: Callable[[str], LiveTable],
    name: str,
    out_dir: str | None,
) -> DataFrame:
    spark = source.spark
    base_dir = resolve_output_dir(spark, out_dir)
    table = table_factory(f"{base_dir}/{name}")
    spec = StreamSpec(name, f"{base_dir}/checkpoints/{name}")
    source.replay(
        lambda stream: table.start(stream, spec), f"{base_dir}/instalments/{name}"
    )
    return table.read(spark)
