"""Tests that writes are idempotent and leave tables complete and readable if interrupted."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from sensorweir import session
from sensorweir.operators.readings import flatten_readings, with_partition_columns
from sensorweir.plans import maintenance, metrics, producers
from sensorweir.sinks.batch_log import BatchLog, KeyedTable
from sensorweir.sinks.commit_log import CommitLog
from sensorweir.sinks.compaction import CompactedTable, RowsChangedError
from sensorweir.sinks.file_table import landed_table
from sensorweir.sources.topics import FolderTopics, Subscription
from sensorweir.streaming.control import StreamSpec
from sensorweir.streaming.landing import land_readings
from tests.support import (
    append_parquet_file,
    at,
    make_dataframe,
    message,
    get_physical_plan,
    collect_sorted_rows,
    format_timestamp,
    write_tables,
)


def die(*_):
    raise InterruptedError


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    log = BatchLog(str(tmp_path), "id bigint")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", die)
        log.append(0, spark.range(3))
    assert log.read(spark).count() == 0
    log.append(0, spark.range(3))
    log.append(0, spark.range(3))
    assert log.read(spark).count() == 3


def test_batch_log_compaction_limits_directory_count_and_preserves_rows(
    spark, tmp_path
):
    log = BatchLog(str(tmp_path), "id bigint", cluster_by="id", merge_every=2)
    for batch_id in range(9):
        log.append(batch_id, spark.range(batch_id, batch_id + 2))
    assert len(log.live_folders(spark)) == 2
    assert collect_sorted_rows(log.read(spark)) == sorted(
        (b + n,) for b in range(9) for n in range(2)
    )
    assert collect_sorted_rows(log.read_batch(spark, 3)) == [(3,), (4,)]
    assert collect_sorted_rows(log.read_near(spark.range(4, 5))) == [(4,), (4,)]


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(str(tmp_path), schema, ["key"], merge_every=2)
    changes = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["a"]),
        ({None: 3}, ["b"]),
        ({"c": 4}, []),
        ({}, ["c"]),
        ({"b": 6}, []),
    ]
    expected = {}
    for batch_id, (upserts, deleted_keys) in enumerate(changes):
        deletes_df = make_dataframe(spark, schema, [(key, 0) for key in deleted_keys])
        table.upsert(
            batch_id, make_dataframe(spark, schema, upserts.items()), deletes_df
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(
            expected.items()
        )


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def make_readings_df(*rows):
        return with_partition_columns(
            flatten_readings(make_dataframe(spark, "messages", rows))
        )

    table = landed_table(str(tmp_path / "table"))
    table.replace_folders(
        make_readings_df(message(0), message(86_400), message(1, timestamp=None))
    )
    table.replace_folders(make_readings_df(message(86_401, battery_level=7)))
    assert set(
        collect_sorted_rows(table.read(spark).select("date", "battery_level"))
    ) == {
        (None, 50),
        (date(2024, 11, 3), 50),
        (date(2024, 11, 4), 7),
    }


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("few"),
        messages=[
            message(0, "topic-json"),
            message(7, "topic-json", timestamp=None),
            message(9),
        ],
        readings=[
            ("iot_device_1", 1, None, format_timestamp(day * 86_400))
            for day in (-5, 0, 0, 1, 5)
        ],
        metric_samples=[
            (1, "up", None, at(0), 1.0),
            (1, "up", {"a": "b"}, at(86_400), 0.0),
        ],
        sends=[
            (1, "", "kpython", None, 0, at(s), False, False, 1250)
            for s in (0, 10.005, 21)
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.replay_raw_archive,
        maintenance.backfill_partitioned_readings,
        maintenance.repair_partition_dates,
        maintenance.merge_new_readings,
        maintenance.compact_landed_table,
        metrics.ingest_scraped_samples,
        producers.producer_stats_csv,
    ],
)
def test_job_is_idempotent(spark, few_rows, tmp_path, job):
    first_run_rows = collect_sorted_rows(job(spark, few_rows, str(tmp_path)))
    assert first_run_rows
    assert collect_sorted_rows(job(spark, few_rows, str(tmp_path))) == first_run_rows


def test_ingestion_keeps_max_sample_value_across_loads(spark, tmp_path):
    def ingest_samples(*values: float) -> list[tuple]:
        samples = [(1, "up", None, at(0), value) for value in values]
        data_dir = write_tables(tmp_path / str(sum(values)), metric_samples=samples)
        stored_df = metrics.ingest_scraped_samples(spark, data_dir, f"{tmp_path}/out")
        return collect_sorted_rows(stored_df.select("value"))

    assert [
        ingest_samples(1.0),
        ingest_samples(1.0, 9.0),
        ingest_samples(5.0, 9.0),
    ] == [[(1.0,)], [(9.0,)], [(9.0,)]]
    assert spark.read.parquet(f"{tmp_path}/out/metrics").count() == 2


def test_readings_with_extreme_timestamps_are_preserved(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00+18:00",
        "1582-10-10",
        "9999-12-31T23:59:59-18:00",
    ]
    data_dir = write_tables(
        tmp_path,
        readings=[("iot_device_1", 1, None, ts) for ts in timestamps],
        messages=[
            message(offset, timestamp=ts) for offset, ts in enumerate(timestamps)
        ],
    )
    backfilled_df = maintenance.backfill_partitioned_readings(spark, data_dir)
    assert collect_sorted_rows(backfilled_df.select("date")) == [
        (date.fromisoformat(ts[:10]),) for ts in timestamps
    ]
    merged_df = maintenance.merge_new_readings(spark, data_dir)
    assert collect_sorted_rows(merged_df.select("source")) == [("archive",)] * 3


def test_statistics_files_have_a_header_and_fixed_decimals(spark, few_rows, tmp_path):
    result = producers.producer_stats_csv(spark, few_rows, str(tmp_path))
    assert collect_sorted_rows(result.select("topic").distinct()) == [("",)]
    (file,) = tmp_path.glob("statistics/topic=*/run_id=1/*.csv")
    assert file.read_text().splitlines() == [
        "elapsed_seconds,rate,msg_count,error_count,dropped_count,avg_delay",
        "10.01,0.20,2,0,0,0.0013",
        "21.00,0.09,1,0,0,0.0013",
    ]


def test_topic_names_round_trip_as_partition_values(spark, tmp_path):
    topics = [
        "007",
        "a/b=c",
        "50% *",
        " padded ",
        "Topic",
        "topic",
        "été",
        "_x",
        "2024-11-03",
    ]
    sends = [
        (-1, t, "kpython", None, 0, at(s), None, None, None)
        for t in topics
        for s in (0, 10)
    ]
    result = producers.producer_stats_csv(spark, write_tables(tmp_path, sends=sends))
    assert collect_sorted_rows(result.select("run_id", "topic")) == collect_sorted_rows(
        (-1, topic) for topic in topics
    )


def test_time_range_read_prunes_date_partitions(spark, few_rows, tmp_path):
    result = maintenance.read_landed_time_range(spark, few_rows, str(tmp_path))
    for file in tmp_path.glob("backfilled/date=2024-1[01]-[20][98]/*/part-*"):
        file.write_text("made unreadable for the test")
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(result)
    assert collect_sorted_rows(result.select("event_ts")) == [(at(86_400),)]


class TestCompaction:
    @pytest.fixture
    def table(self, request, tmp_path) -> CompactedTable:
        source_table = landed_table(
            f"{tmp_path}/landed files", getattr(request, "param", "parquet")
        )
        return CompactedTable(source_table, f"{tmp_path}/merged files")

    @pytest.fixture
    def land(self, spark, tmp_path, table):
        def ingest_batches(*batches):
            for rows in batches:
                append_parquet_file(tmp_path / "topic", "messages", rows)
            subscription = Subscription(options={"maxFilesPerTrigger": "1"})
            stream = FolderTopics(f"{tmp_path}/topic").subscribe(spark, subscription)
            spec = StreamSpec("landing", f"{tmp_path}/checkpoint")
            land_readings(stream, table.landed, spec).awaitTermination()

        return ingest_batches

    def test_only_partitions_with_new_files_are_rewritten(self, spark, table, land):
        def compact() -> list[tuple]:
            return collect_sorted_rows(table.compact(spark).drop("date"))

        land(*[[message(0), message(1, timestamp=None)]] * 3)
        assert compact() == [(19, 3, 1), (None, 3, 1)]
        land([message(2), message(3600)])
        assert table.read(spark).count() == 8
        assert compact() == [(19, 2, 1), (20, 1, 1), (None, 1, 1)]
        assert compact() == [(19, 1, 1), (20, 1, 1), (None, 1, 1)]
        assert len(list(Path(table.path).glob("generation=*/*/*/part-*"))) == 4
        assert len(table.read(spark).inputFiles()) == 3
        assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(
            table.landed.read(spark)
        )

    def test_source_files_are_not_reread_after_compaction(self, spark, table, land):
        land([message(0)], [message(1)])
        table.compact(spark)
        for file in Path(table.landed.path).rglob("part-*"):
            file.write_text("made unreadable for the test")
        land([message(2)])
        assert table.read(spark).count() == 3
        assert collect_sorted_rows(table.compact(spark).drop("date")) == [(19, 2, 1)]

    @pytest.mark.parametrize("table", ["json"], indirect=True)
    def test_preserves_json_format(self, spark, table, land):
        land([message(0)], [message(1, device_id=None)])
        table.compact(spark)
        (file,) = table.read(spark).inputFiles()
        assert file.endswith(".json")
        assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(
            table.landed.read(spark)
        )

    def test_large_partition_is_compacted_into_multiple_files(self, spark, table, land):
        land(*[[message(offset)] for offset in range(12)])
        ((_, _, files_before, files_after),) = collect_sorted_rows(
            table.compact(spark, target_bytes=4000)
        )
        assert 1 < files_after < files_before

    def test_interrupted_compaction_leaves_table_unchanged(
        self, spark, table, land, monkeypatch
    ):
        land([message(0)], [message(1)])
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(CommitLog, "commit", die)
            table.compact(spark)
        assert (table.read(spark).count(), len(table.read(spark).inputFiles())) == (
            2,
            2,
        )
        table.compact(spark)
        assert (table.read(spark).count(), len(table.read(spark).inputFiles())) == (
            2,
            1,
        )

    def test_rewrite_that_changes_rows_is_not_committed(
        self, spark, table, land, monkeypatch
    ):
        original_rewrite = CompactedTable._rewrite

        def rewrite_with_corruption(self, df, *args):
            return original_rewrite(self, df.withColumn("battery_level", lit(0)), *args)

        land([message(0)], [message(1)])
        monkeypatch.setattr(CompactedTable, "_rewrite", rewrite_with_corruption)
        with pytest.raises(RowsChangedError):
            table.compact(spark)
        assert collect_sorted_rows(table.read(spark).select("battery_level")) == [
            (50,),
            (50,),
        ]


def test_duplicate_commit_id_is_rejected(spark, tmp_path):
    commit_log = CommitLog(str(tmp_path))
    commit_log.commit(spark, 10, "first")
    commit_log.commit(spark, 9, "older")
    with pytest.raises(FileExistsError):
        commit_log.commit(spark, 10, "second")
    assert (
        commit_log.latest(spark)
        == json.loads((tmp_path / "_commits/10").read_text())
        == "first"
    )


def test_output_dir_defaults_to_unique_path_under_shared_dir(spark):
    assert session.resolve_output_dir(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert session.resolve_output_dir(spark, None) != session.resolve_output_dir(
        spark, None
    )


def test_shared_dir_must_be_configured_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.unset.for.the.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors can reach"):
        session.get_shared_dir(spark)
