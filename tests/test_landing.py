"""Tests for landing streams: output files, restarts and failure recovery."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sensorweir import schemas
from sensorweir.plans import landing as jobs
from sensorweir.plans.maintenance import compact_landed_table
from sensorweir.sinks.batch_log import BatchLog
from sensorweir.sinks.file_table import landed_table
from sensorweir.sources.topics import FolderTopics, Subscription
from sensorweir.streaming import landing
from sensorweir.streaming.control import (
    CheckpointMismatchError,
    StreamSpec,
    run_together,
)
from tests.support import (
    append_parquet_file,
    at,
    delete_last_commit,
    message,
    collect_sorted_rows,
)


@pytest.fixture
def topic(spark, tmp_path) -> Path:
    return tmp_path / "messages.parquet"


def subscribe_to_topic(spark, topic: Path):
    return FolderTopics(str(topic)).subscribe(spark, Subscription())


def list_partition_dirs(table_dir: Path) -> set[str]:
    return {
        str(file.parent.relative_to(table_dir)) for file in table_dir.rglob("part-*")
    }


def test_services_use_separate_formats_directories_and_checkpoints(
    spark, topic, tmp_path
):
    timestamps = ["2024-01-01T03:00:00Z", "soon"]
    rows = [
        message(offset, topic_name, timestamp=timestamp, battery_level=None)
        for topic_name in ("topic-json", "topic-parq", "test-topic")
        for offset, timestamp in enumerate(timestamps)
    ]
    append_parquet_file(topic, "messages", rows)
    out_dir = tmp_path / "out"
    jobs.run_landing_services(spark, str(tmp_path), str(out_dir))

    null_partition = "__HIVE_DEFAULT_PARTITION__"
    for sink in ("json", "parquet"):
        assert list_partition_dirs(out_dir / sink) == {
            "date=2024-01-01/hour=21",
            f"date={null_partition}/hour={null_partition}",
        }
        assert {file.suffix for file in (out_dir / sink).rglob("part-*")} == {
            f".{sink}"
        }
        assert (
            out_dir / "checkpoints" / f"{sink}-checkpoint" / "commits" / "0"
        ).exists()
    (json_file,) = (out_dir / "json" / "date=2024-01-01").rglob("part-*")
    assert list(json.loads(json_file.read_text())) == [
        "device_id",
        "motion_detected",
        "timestamp",
    ]


@pytest.mark.parametrize(
    "job, after_mistyped",
    [
        (jobs.land_readings_parquet, (5, True)),
        (jobs.land_readings_unpartitioned, (None, None)),
    ],
)
def test_duplicate_json_key_with_type_mismatch_in_last_value(
    spark, topic, tmp_path, job, after_mistyped
):
    cases = {
        '"battery_level":"x","motion_detected":1': after_mistyped,
        '"battery_level":null,"motion_detected":null': (None, None),
        '"battery_level":"x","battery_level":7,"motion_detected":false': (7, False),
    }
    valid_fields = '"battery_level":5,"motion_detected":true'
    rows = [
        {
            **message(n, "topic-parq"),
            "msg_value": f'{{{valid_fields},{duplicate_fields},"device_id":"{n}"}}'.encode(),
        }
        for n, duplicate_fields in enumerate(cases)
    ]
    append_parquet_file(topic, "messages", rows)
    landed_df = job(spark, str(tmp_path)).orderBy("device_id")
    assert landed_df.select("battery_level", "motion_detected").collect() == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "job, name",
    [
        (jobs.land_readings_parquet, "topic-parq"),
        (jobs.land_readings_json, "topic-json"),
        (jobs.land_readings_unpartitioned, "topic-parq"),
        (jobs.archive_raw_messages, "topic-json"),
        (jobs.tail_topic_console, "test-topic"),
    ],
)
def test_rerun_appends_only_new_messages(spark, topic, tmp_path, job, name):
    def run_and_count() -> int:
        return job(spark, str(tmp_path), str(tmp_path / "out")).count()

    append_parquet_file(topic, "messages", [message(0, name), message(1, name)])
    assert run_and_count() == 2
    assert run_and_count() == 2
    (checkpoint,) = (tmp_path / "out" / "checkpoints").iterdir()
    delete_last_commit(checkpoint)
    append_parquet_file(topic, "messages", [message(2, name)])
    assert run_and_count() == 3


def test_contiguously_stored_topic_is_split_into_micro_batches(spark, topic, tmp_path):
    rows = [message(offset, "topic-json") for offset in range(50)] + [
        *map(message, range(4))
    ]
    append_parquet_file(topic, "messages", rows)
    assert jobs.resume_landing(spark, str(tmp_path), f"{tmp_path}/out").count() == 4
    assert landed_table(f"{tmp_path}/out/resumed").last_batch(spark) == 1


def test_read_ignores_uncommitted_files(spark, topic, tmp_path):
    append_parquet_file(topic, "messages", [message(0)])
    table = landed_table(str(tmp_path / "table"))
    spec = StreamSpec("landing", str(tmp_path / "checkpoint"))
    landing.land_readings(
        subscribe_to_topic(spark, topic), table, spec
    ).awaitTermination()
    (partition_dir,) = list_partition_dirs(tmp_path / "table")
    append_parquet_file(
        tmp_path / "table" / partition_dir,
        schemas.READING_SCHEMA,
        [("uncommitted", 1, True, "")],
    )
    assert collect_sorted_rows(table.read(spark).select("device_id")) == [
        ("iot_device_1",)
    ]


def test_streaming_table_rejects_writes_without_matching_checkpoint(
    spark, topic, tmp_path
):
    append_parquet_file(topic, "messages", [message(0)])
    table = landed_table(str(tmp_path / "table"))
    original_spec, mismatched_spec = (
        StreamSpec("landing", str(tmp_path / name)) for name in ("kept", "lost")
    )
    landing.land_readings(
        subscribe_to_topic(spark, topic), table, original_spec
    ).awaitTermination()
    with pytest.raises(CheckpointMismatchError):
        landing.land_readings(subscribe_to_topic(spark, topic), table, mismatched_spec)
    with pytest.raises(CheckpointMismatchError):
        landing.land_readings(
            subscribe_to_topic(spark, topic),
            landed_table(f"{tmp_path}/other"),
            original_spec,
        )
    with pytest.raises(ValueError, match="belongs to a stream"):
        table.replace_folders(table.read(spark))


def test_jobs_write_to_any_hadoop_file_system(spark, topic, tmp_path):
    (tmp_path / "bucket").mkdir()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.store.link./bucket", (tmp_path / "bucket").as_uri()
    )
    append_parquet_file(
        topic,
        "messages",
        [message(0), message(1), message(2), message(3, "topic-json")],
    )
    out_dir = "viewfs://store/bucket/out"
    assert jobs.run_landing_services(spark, str(tmp_path), out_dir).count() == 2
    assert collect_sorted_rows(compact_landed_table(spark, str(tmp_path), out_dir))[0][
        2:
    ] == (3, 150, 3, 1)


def test_services_run_concurrently_as_named_queries(
    spark, topic, tmp_path, monkeypatch
):
    query_names = []

    def record_names_and_stop(pending_queries):
        queries = list(pending_queries)
        query_names.extend(query.name for query in spark.streams.active)
        for query in queries:
            query.stop()

    monkeypatch.setattr(landing, "run_together", record_names_and_stop)
    source = FolderTopics(str(topic))
    landing.run_services(
        spark, source, f"{tmp_path}/out", f"{tmp_path}/checkpoints", "1 hour"
    )
    assert sorted(query_names) == ["topic-json_sink", "topic-parq_sink"]


def test_query_failure_stops_other_query_and_raises(spark, topic, tmp_path):
    corrupt_dir = tmp_path / "broken"
    corrupt_dir.mkdir()
    (corrupt_dir / "part.parquet").write_text("made up for the test: no Parquet")

    def start_query(source: Path):
        spec = StreamSpec(source.stem, f"{source}-checkpoint", "1 hour")
        return landing.land_readings(
            subscribe_to_topic(spark, source), landed_table(f"{source}-table"), spec
        )

    with pytest.raises(StreamingQueryException):
        run_together(map(start_query, [topic, corrupt_dir]))
    assert not spark.streams.active


def test_edge_case_strings_round_trip_through_json_files(spark, topic, tmp_path):
    # Synthetic data: control characters, line separators and a 21 MB value.
    device_ids = ['\0\r\u2028\x85\\"', "\ufeff𝄞", " ", "null", "x" * 21_000_000]
    rows = [
        message(n, "topic-json", device_id=device_id)
        for n, device_id in enumerate(device_ids)
    ]
    append_parquet_file(topic, "messages", rows)

    def sorted_hashes(values) -> list[int]:
        return sorted(hash(value) for value in values)

    landed_ids = jobs.land_readings_json(spark, str(tmp_path)).toArrow()["device_id"]
    assert sorted_hashes(landed_ids.to_pylist()) == sorted_hashes(device_ids)
    archived_values = jobs.archive_raw_messages(spark, str(tmp_path)).toArrow()["value"]
    assert sorted_hashes(archived_values.to_pylist()) == sorted_hashes(
        row["msg_value"].decode() for row in rows
    )


def test_console_output_is_not_truncated(spark, topic, tmp_path, capsys):
    append_parquet_file(
        topic, "messages", [message(0, "test-topic", device_id="x" * 500)]
    )
    jobs.tail_topic_console(spark, str(tmp_path))
    assert "x" * 500 in capsys.readouterr().out


def test_messages_are_accepted_or_quarantined_exactly_once_after_crash(
    spark, topic, tmp_path
):
    tables = landing.ValidatedLanding(str(tmp_path / "tables"))
    spec = StreamSpec("validated", str(tmp_path / "checkpoint"))
    # Synthetic payload that is not valid UTF-8.
    append_parquet_file(
        topic, "messages", [message(0), {**message(1), "msg_value": b"\xff\x00"}]
    )
    tables.start(subscribe_to_topic(spark, topic), spec).awaitTermination()
    delete_last_commit(tmp_path / "checkpoint")
    low_battery_message = message(3, battery_level=19, timestamp="soon")
    append_parquet_file(
        topic, "messages", [message(2, battery_level=20), low_battery_message]
    )
    tables.start(subscribe_to_topic(spark, topic), spec).awaitTermination()

    assert collect_sorted_rows(
        tables.accepted(spark).select("battery_level", "hour")
    ) == [(20, 19), (50, 19)]
    assert collect_sorted_rows(
        tables.quarantine(spark).select("msg_offset", "reason", "msg_value")
    ) == [
        (1, "unreadable", b"\xff\x00"),
        (3, "bad_battery", low_battery_message["msg_value"]),
    ]


def test_catch_up_stores_offsets_and_resumes_from_them(spark, topic, tmp_path):
    def format_offset_log(next_offset: int) -> str:
        return f'v1\n{{"batchTimestampMs":1}}\n{{"topic-parq":{{"0":{next_offset}}}}}'

    checkpoint_files = [
        ("c/offsets/0", at(0), format_offset_log(2)),
        ("c/commits/0", at(0), "v1"),
        ("c/offsets/1", at(0), format_offset_log(4)),
    ]
    append_parquet_file(
        tmp_path / "checkpoint_files.parquet", "checkpoint_files", checkpoint_files
    )
    backlog = [*map(message, range(4)), message(9, partition=1)]
    out_dir = str(tmp_path / "out")

    def run_catch_up() -> list[tuple]:
        result_df = jobs.catch_up_from_checkpoint(spark, str(tmp_path), out_dir)
        return collect_sorted_rows(result_df.select("msg_partition", "msg_offset"))

    append_parquet_file(topic, "messages", backlog)
    assert run_catch_up() == [(0, 2), (0, 3), (1, 9)]
    offsets_df = BatchLog(f"{out_dir}/positions", schemas.POSITIONS_SCHEMA).read(spark)
    assert collect_sorted_rows(offsets_df) == [
        ("topic-parq", 0, 4),
        ("topic-parq", 1, 10),
    ]
    append_parquet_file(topic, "messages", [*backlog, message(4)])
    assert run_catch_up() == [(0, 2), (0, 3), (0, 4), (1, 9)]
