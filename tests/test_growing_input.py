"""Tests that rerunning a streaming job processes new input, regardless of the initial input."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from sensorweir.cli import jobs
from sensorweir.plans import landing
from tests.support import (
    append_parquet_file,
    at,
    message,
    collect_sorted_rows,
    format_timestamp,
)

JOBS = jobs()


def sends(number: int) -> list[dict]:
    ts = at(3600 * number)
    attempt = {"run_id": 1, "topic": "t", "seq": number, "ts": ts, "is_error": True}
    return [{**attempt, "delivered_at": ts}]


def messages(number: int) -> list[dict]:
    return [
        message(3600 * number + second, battery_level=80 * second) for second in (0, 1)
    ]


def samples(number: int) -> list[tuple]:
    return [
        (1, "kafka_producer_error_rate", None, at(3600 * number + s), 1.0)
        for s in (0, 30)
    ]


def readings(number: int) -> list[tuple]:
    return [("a", 50, True, format_timestamp(3600 * number))]


# Job name -> (input table, row factory for the nth file, expected row count after four files).
CASES = {
    "stream_window_stats": ("sends", sends, 4),
    "stream_closed_window_stats": ("send_deliveries", sends, 3),
    "stream_sliding_topic_rate": ("messages", messages, 12),
    "stream_dedupe_retries": ("sends", sends, 4),
    "stream_failed_send_recovery": ("sends", sends, 4),
    "stream_motion_sessions": ("readings", readings, 4),
    "stream_low_battery_alerts": ("messages", messages, 4),
    "stream_error_alerts": ("metric_samples", samples, 4),
    "stream_metric_rollups": ("metric_samples", samples, 4),
    "resume_landing": ("messages", messages, 8),
    "compact_landed_table": ("messages", messages, 4),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> dict[tuple, Future]:
    """Run the selected cases concurrently, since a single case would leave most cores idle."""

    def run_incrementally(data_dir: Path, job: str, initial_file_count: int) -> int:
        table, make_rows, _ = CASES[job]
        for file_numbers in (range(initial_file_count), range(initial_file_count, 4)):
            for number in file_numbers:
                append_parquet_file(
                    data_dir / f"{table}.parquet", table, make_rows(number)
                )
            result_df = JOBS[job](
                spark.newSession(), str(data_dir), str(data_dir / "out")
            )
        return result_df.count()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        (test.callspec.params["job"], test.callspec.params["first_files"])
        for test in tests
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(
                run_incrementally, tmp_path_factory.mktemp("grown"), *case
            )
            for case in cases
        }


@pytest.mark.parametrize("first_files", [1, 2, 3])
@pytest.mark.parametrize("job", CASES)
def test_processes_files_added_between_runs(outcomes, job, first_files):
    assert outcomes[job, first_files].result() == CASES[job][2]


def test_reads_all_rows_from_files_with_special_names_or_old_mtimes(spark, tmp_path):
    table_dir = tmp_path / "messages.parquet"
    append_parquet_file(table_dir, "messages", map(message, range(6)))
    (table_dir / "0.parquet").rename(table_dir / "été 50%20 {a,b}.parquet")
    assert (
        landing.resume_landing(spark, str(tmp_path), str(tmp_path / "out")).count() == 6
    )
    append_parquet_file(table_dir, "messages", [message(6)])
    os.utime(table_dir / "1.parquet", (1, 1))
    assert (
        landing.resume_landing(spark, str(tmp_path), str(tmp_path / "out")).count() == 7
    )


def test_live_subscription_skips_backlog_and_lands_new_messages_exactly_once(
    spark, tmp_path
):
    def append_and_land(*offsets: int) -> list[tuple]:
        append_parquet_file(
            tmp_path / "messages.parquet", "messages", map(message, offsets)
        )
        landed_df = landing.subscribe_live_topic(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_rows(landed_df.select("msg_offset"))

    assert append_and_land(0, 1) == []
    assert append_and_land(2, 3) == [(2,), (3,)]
    assert append_and_land(4) == [(2,), (3,), (4,)]
    assert all(entry.is_file() for entry in (tmp_path / "messages.parquet").iterdir())
