"""Tests that live tables are unaffected by row order, batch boundaries, restarts and replays."""

import random
from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, timestamp_seconds, to_json, when

from sensorweir import schemas
from sensorweir.functions.clock import SECOND
from sensorweir.functions.timetext import format_iso_timestamp
from sensorweir.operators.availability import AlertRule
from sensorweir.plans import live
from sensorweir.sinks.batch_log import BatchLog
from sensorweir.sources.tables import stream_parquet
from sensorweir.streaming.alerts import BatteryAlerts, GaugeAlerts
from sensorweir.streaming.control import CheckpointMismatchError, StreamSpec
from sensorweir.streaming.fleet import DeviceStates, MotionSessions
from sensorweir.streaming.rates import ClientWindowStats, ClosedWindowStats
from sensorweir.streaming.retries import (
    DeduplicatedMessages,
    FailedSends,
    WatermarkDeduplicatedMessages,
)
from sensorweir.streaming.rollups import MetricRollups
from tests import awkward_tables
from tests.support import (
    append_parquet_file,
    at,
    delete_last_commit,
    make_dataframe,
    message,
    collect_sorted_rows,
    format_timestamp,
    write_tables,
)


class LiveTableHarness:
    """Feeds a live table one micro-batch at a time, restarting the query for each batch."""

    def __init__(self, spark, folder: Path, table_factory, schema: str):
        self.spark, self.folder = spark, folder
        self.schema = schemas.TABLE_SCHEMAS.get(schema, schema)
        self.table = table_factory(str(folder / "table"))

    def feed(self, *rows) -> list[tuple]:
        append_parquet_file(self.folder / "input", self.schema, rows)
        return self.run()

    def replay_last_batch(self) -> list[tuple]:
        delete_last_commit(self.folder / "checkpoint")
        return self.run()

    def run(self, checkpoint: str = "checkpoint") -> list[tuple]:
        stream = stream_parquet(self.spark, str(self.folder / "input"), self.schema)
        spec = StreamSpec("live", str(self.folder / checkpoint))
        self.table.start(stream, spec).awaitTermination()
        return collect_sorted_rows(self.table.read(self.spark))


@pytest.fixture
def harness(spark, tmp_path):
    return partial(LiveTableHarness, spark, tmp_path)


def make_send_row(seq: int, second: float, is_error: bool | None = False) -> dict:
    return {
        "run_id": 1,
        "topic": "t",
        "seq": seq,
        "ts": at(second),
        "is_error": is_error,
    }


def sample(second: float, value: float) -> tuple:
    return (1, "errors", None, at(second), value)


def make_motion_row(second: float) -> tuple:
    return ("a", 50, True, format_timestamp(second))


def test_very_late_send_updates_its_window(harness):
    windows = harness(ClientWindowStats, "sends")
    windows.feed(make_send_row(0, 1), make_send_row(1, 90_000))
    updated = windows.feed(make_send_row(2, 9.999999, is_error=True))
    assert [row[2:5] for row in updated] == [(at(0), 2, 1), (at(90_000), 1, 0)]
    assert windows.replay_last_batch() == updated
    assert windows.feed(make_send_row(3, 2))[0][3] == 3
    with pytest.raises(CheckpointMismatchError):
        windows.run("another checkpoint")


def test_window_state_uses_one_partition_per_core_and_preserves_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    table_factory = partial(ClientWindowStats, watermark="1 day")
    LiveTableHarness(session, tmp_path, table_factory, "sends").feed(
        make_send_row(0, 1)
    )
    partitions = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_drops_only_rows_older_than_watermark(harness):
    windows = harness(partial(ClientWindowStats, watermark="1 minute"), "sends")
    windows.feed(make_send_row(0, 1), make_send_row(1, 1000))
    counts = {
        row[2]: row[3]
        for row in windows.feed(make_send_row(2, 2), make_send_row(3, 990))
    }
    assert counts == {at(0): 1, at(990): 1, at(1000): 1}


def test_deduplicates_retries_across_batches_and_restarts(harness):
    messages = harness(DeduplicatedMessages, "sends")
    messages.feed(make_send_row(0, 5), make_send_row(0, 1, is_error=True))
    deduplicated = messages.feed(
        make_send_row(0, 0), make_send_row(0, 10**6), make_send_row(1, 2)
    )
    assert deduplicated == [
        (1, None, 0, "t", at(1), True),
        (1, None, 1, "t", at(2), False),
    ]
    assert messages.replay_last_batch() == deduplicated


def test_deduplication_keeps_exactly_one_input_row_per_message(spark, tmp_path):
    sends = awkward_tables.build_tables(seed=4)["sends"]
    deduplicated = collect_sorted_rows(
        live.stream_dedupe_retries(spark, write_tables(tmp_path, sends=sends))
    )
    attempts = {(s[0], s[3], s[4], s[1], s[5], s[6]) for s in sends}
    assert set(deduplicated) <= attempts
    assert Counter(row[:3] for row in deduplicated) == Counter(
        {attempt[:3] for attempt in attempts}
    )


def test_deduplicates_retries_within_watermark(harness):
    messages = harness(
        partial(WatermarkDeduplicatedMessages, watermark="1 minute"), "sends"
    )
    messages.feed(make_send_row(0, 1), make_send_row(0, 2))
    deduplicated = messages.feed(make_send_row(0, 30), make_send_row(1, 31))
    assert [row[2] for row in deduplicated] == [0, 1]
    assert messages.replay_last_batch() == deduplicated


def test_earlier_failure_can_reclassify_recovered_message_as_lost(harness):
    failures = harness(FailedSends, "sends")
    assert (
        failures.feed(make_send_row(0, 100), make_send_row(0, 50, is_error=None)) == []
    )
    assert failures.feed(make_send_row(0, 40, is_error=True)) == [
        (1, None, 0, at(40), at(100), False)
    ]
    assert failures.feed(make_send_row(0, 39, is_error=True)) == [
        (1, None, 0, at(39), None, True)
    ]


def test_late_reading_merges_two_sessions(harness):
    sessions = harness(MotionSessions, schemas.READING_SCHEMA)
    assert (
        len(
            sessions.feed(
                make_motion_row(0), make_motion_row(600), make_motion_row(900.000001)
            )
        )
        == 3
    )
    merged = sessions.feed(
        make_motion_row(300), make_motion_row(300), make_motion_row(-300)
    )
    last_ts = at(900.000001)
    assert set(merged) == {("a", at(-300), at(600), 5), ("a", last_ts, last_ts, 1)}
    assert sessions.replay_last_batch() == merged


def test_sessions_merge_across_midnight_in_either_arrival_order(harness):
    sessions = harness(MotionSessions, schemas.READING_SCHEMA)
    sessions.feed(make_motion_row(-300), make_motion_row(86_400 + 299))
    merged = sessions.feed(make_motion_row(0), make_motion_row(86_400 - 1))
    assert set(merged) == {("a", at(-300), at(0), 2), ("a", at(86_399), at(86_699), 2)}


def test_late_readings_split_and_merge_battery_alerts(harness):
    alerts = harness(BatteryAlerts, "messages")

    def feed_battery_levels(*levels: tuple[int, int]) -> set[tuple]:
        rows = [message(hour * 3600, battery_level=level) for hour, level in levels]
        return {row[1:] for row in alerts.feed(*rows)}

    assert feed_battery_levels((0, 30), (1, 49), (3, 10)) == {(at(0), None, 10)}
    assert feed_battery_levels((2, 50)) == {
        (at(0), at(7200), 30),
        (at(10_800), None, 10),
    }
    assert feed_battery_levels((2, 40), (4, 90)) == {(at(0), at(14_400), 10)}
    assert len(alerts.replay_last_batch()) == 1


def test_late_samples_fire_and_retract_gauge_alerts(harness):
    rule = AlertRule(0.2, 30 * SECOND)
    alerts = harness(partial(GaugeAlerts, metric="errors", rule=rule), "metric_samples")
    assert alerts.feed(sample(-29, 1), sample(0, 1)) == []
    assert alerts.feed(sample(60, 2)) == [(1, "", at(-29), at(60), at(60), 2.0)]
    assert alerts.feed(sample(10, 0.2)) == []
    assert alerts.feed(sample(10, 3)) == [(1, "", at(-29), at(10), at(60), 3.0)]


def test_rollups_deduplicate_samples_keeping_max_value(harness):
    rollups = harness(MetricRollups, "metric_samples")
    rollups.feed(sample(0, 1), sample(30, 5), sample(60, 7))
    updated = rollups.feed(sample(0, 2), sample(30, 5), sample(30, 4))
    assert {row[3:] for row in updated} == {
        (at(0), 2, 2.0, 5.0, 7.0, 5.0),
        (at(60), 1, 7.0, 7.0, 7.0, 7.0),
    }
    assert rollups.replay_last_batch() == updated


def test_live_folders_include_history_and_result_directories(spark, harness, tmp_path):
    rollups = harness(MetricRollups, "metric_samples")
    rollups.feed(sample(0, 1))
    batch_dirs = sorted(map(str, tmp_path.glob("table/*/batch-*")))
    assert len(batch_dirs) == 2
    assert sorted(rollups.table.live_folders(spark)) == batch_dirs


def test_older_reading_does_not_overwrite_device_state(spark, harness):
    states = harness(DeviceStates, "messages")
    archive_df = make_dataframe(
        spark,
        schemas.READING_SCHEMA,
        [("iot_device_1", 80, None, format_timestamp(100))],
    )
    states.table.load(archive_df)
    assert states.feed(message(5)) == [("iot_device_1", at(5), at(100), 80, None)]
    updated = states.feed(message(200, battery_level=None))
    assert updated == [("iot_device_1", at(5), at(200), None, True)]
    states.table.load(archive_df)
    assert states.replay_last_batch() == updated


def test_rerun_resumes_from_checkpoint(spark, tmp_path):
    sends = [make_send_row(seq, random.Random(seq).uniform(0, 50)) for seq in range(30)]
    data_dir = write_tables(tmp_path / "data", sends=sends)
    out_dir = tmp_path / "out"
    first_run_rows = collect_sorted_rows(
        live.stream_window_stats(spark, data_dir, str(out_dir))
    )
    assert (
        collect_sorted_rows(live.stream_window_stats(spark, data_dir, str(out_dir)))
        == first_run_rows
    )
    assert len(list((out_dir / "checkpoints/window_stats/commits").glob("[0-9]"))) == 3


def test_windows_without_watermark_do_not_use_state_store(harness, tmp_path):
    assert harness(ClientWindowStats, "sends").feed(make_send_row(0, 1))
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_closed_windows_are_final_and_each_delivery_advances_watermark(harness):
    windows = harness(ClosedWindowStats, "send_deliveries")

    def feed_deliveries(*sends: tuple[int, float]) -> dict:
        rows = [
            {**make_send_row(0, event_second), "delivered_at": at(delivery_second)}
            for delivery_second, event_second in sends
        ]
        return {row[2]: row[3] for row in windows.feed(*rows)}

    assert feed_deliveries((1, 0), (1, 69.999999)) == {}
    assert feed_deliveries((2, 70), (2, 9), (3, 8), (3, 10)) == {at(0): 2}
    assert len(windows.replay_last_batch()) == 1
    assert feed_deliveries((4, 1), (4, 19), (4, 130)) == {
        at(0): 2,
        at(10): 2,
        at(60): 1,
    }
    assert (
        windows.spark.read.parquet(
            windows.table.live_folders(windows.spark)[-1]
        ).count()
        == 2
    )


def event_time() -> Column:
    """Return event times five seconds apart, with an occasional clock reset to the Unix epoch."""
    epoch_seconds = when(col("id") % 5000 == 0, 0).otherwise(
        1_730_592_000 + 5 * col("id")
    )
    return timestamp_seconds(epoch_seconds)


def endless_messages(numbers: DataFrame) -> DataFrame:
    reading = struct(
        lit("a").alias("device_id"),
        (col("id") % 100).alias("battery_level"),
        format_iso_timestamp(event_time()).alias("timestamp"),
    )
    return numbers.select(to_json(reading).alias("msg_value"))


def endless_samples(numbers: DataFrame) -> DataFrame:
    series_exprs = ["1L AS target_id", "'errors' AS metric", "map('a', 'b') AS labels"]
    return numbers.withColumn("ts", event_time()).selectExpr(
        *series_exprs, "ts", "id % 9D AS value"
    )


def endless_run(numbers: DataFrame) -> DataFrame:
    client_exprs = ["1L AS run_id", "'t' AS topic", "'c' AS client_id"]
    timestamped_df = numbers.withColumn("ts", event_time())
    return timestamped_df.selectExpr(
        *client_exprs, "id AS seq", "ts", "id % 7 = 0 AS is_error"
    )


@pytest.mark.parametrize(
    ("table_at", "source"),
    [
        (BatteryAlerts, endless_messages),
        (
            partial(GaugeAlerts, metric="errors", rule=AlertRule(1, 10 * SECOND)),
            endless_samples,
        ),
        (MetricRollups, endless_samples),
        (DeduplicatedMessages, endless_run),
        (FailedSends, endless_run),
    ],
    ids=["battery", "gauge", "rollups", "distinct", "failed"],
)
def test_rows_scanned_per_batch_stay_bounded_when_history_grows_tenfold(
    spark, tmp_path, monkeypatch, table_at, source
):
    table = table_at(str(tmp_path))
    original_read_near = BatchLog.read_near
    rows_scanned = []

    def read_near_with_metrics(log: BatchLog, batch_df: DataFrame) -> DataFrame:
        history_df = original_read_near(log, batch_df)
        history_df.collect()
        scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned.append(scan.metrics().apply("numOutputRows").value())
        return history_df

    monkeypatch.setattr(BatchLog, "read_near", read_near_with_metrics)
    # Each small batch spans 60 minutes of event time and includes one reading from 1970.
    for batch_id, (start, end) in enumerate(
        pairwise([0, 10_000, 10_720, 110_000, 110_720])
    ):
        table.apply(
            table.prepare(source(spark.range(start, end, numPartitions=1))), batch_id
        )
    assert rows_scanned[3] < 2 * rows_scanned[1] + 2000 < 12_000
