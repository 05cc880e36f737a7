"""Edge-case tests for each job, with hand-calculated expected results."""

import json
import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from sensorweir.cli import jobs
from sensorweir.deployment import MESSAGE_RATE_METRIC, TARGET_RATE_METRIC
from sensorweir.operators.infrastructure import CPU_SECONDS_METRIC, MEMORY_BYTES_METRIC
from tests.support import assert_same_rows, at, message, format_timestamp, write_tables

JOBS = jobs()
TOPIC = "topic-parq"
TICK = 1e-6
HOUR = 3600

EXAMPLES: dict[str, tuple[dict, list]] = {}


def example(job: str, gives: list[tuple], **tables: list) -> None:
    EXAMPLES[job] = (tables, gives)


def sends(
    *seconds: float, run=1, impl="ckafka", client="p1", **overrides
) -> list[dict]:
    base_row = {
        "run_id": run,
        "topic": "t",
        "impl": impl,
        "client_id": client,
        "seq": 0,
        **overrides,
    }
    return [{**base_row, "ts": at(second)} for second in seconds]


def make_edit_row(
    change_id: int, second: float, rate=None, threads=None, run=1
) -> tuple:
    return change_id, run, at(second), rate, threads


def record(
    offset: int, second: float, value: bytes | None, partition=0, **overrides
) -> dict:
    return dict(
        message(offset, partition=partition),
        msg_value=value,
        ingest_ts=at(second),
        **overrides,
    )


def batch(
    batch_id: int, second: int, offsets: dict, committed_at: int | None = None
) -> list[tuple]:
    header = json.dumps({"batchTimestampMs": int(at(second).timestamp()) * 1000})
    offset_file = (
        f"c/offsets/{batch_id}",
        at(second),
        f"v1\n{header}\n{json.dumps({TOPIC: offsets})}",
    )
    return [offset_file] + [
        (f"c/commits/{batch_id}", at(committed_at or 0), "v1")
    ] * bool(committed_at)


def series(metric: str, values: dict, target_id=1, **labels) -> list[tuple]:
    return [
        (target_id, metric, labels, at(second), value)
        for second, value in values.items()
    ]


def make_bean_rows(bean: str, values: dict, agent="broker") -> list[tuple]:
    return [(1, agent, bean, at(second), value) for second, value in values.items()]


def make_level_rows(device_id: str | None, levels: dict, motion=None) -> list[tuple]:
    return [
        (device_id, level, motion, format_timestamp(second))
        for second, level in levels.items()
    ]


TARGETS = [
    (1, "job", "a:1", 10, {"site": "east", "impl": "ckafka"}),
    (2, "job", "b:1", 0, None),
]

example(
    "rate_vs_target",
    sends=sends(0, 0, 10 - TICK, 10, 20) + sends(0, run=2, impl="kpython"),
    setting_changes=[
        *[
            make_edit_row(2, 10, "4"),
            make_edit_row(1, 10, "9", "3"),
            make_edit_row(3, 10, "5f"),
            make_edit_row(4, 20, "-1"),
        ],
        make_edit_row(5, 0, threads="8", run=2),
    ],
    gives=[
        (1, "ckafka", at(0), 0.3, 10.0, 0.03),
        (1, "ckafka", at(10), 0.1, 12.0, 0.1 / 12),
        (1, "ckafka", at(20), 0.1, 0.0, None),
        (2, "kpython", at(0), 0.1, 5.0, 0.02),
    ],
)
example(
    "ramp_saturation",
    sends=sends(*[step / 4 for step in range(150)]),
    setting_changes=[
        make_edit_row(1, 12.5, "1e1"),
        make_edit_row(2, 20, "10"),
        make_edit_row(3, 25, "20"),
    ],
    gives=[(1, 5.0, 50, 4.0, False), (1, 10.0, 50, 4.0, True)],
)
example(
    "arrival_fit",
    sends=sends(0, *range(0, 62, 2)) + sends(*range(30), client=None),
    gives=[(1, "p1", 30, 0.5, 0.0, 1 - 1 / math.e)],
)
example(
    "thread_scaling",
    sends=sends(0, 1, 12) + sends(9, client=None) + sends(0, run=2, impl="kpython"),
    setting_changes=[
        make_edit_row(1, TICK, threads="04"),
        make_edit_row(2, 11, threads="2.5"),
    ],
    gives=[(1, at(0), 2, 2), (1, at(10), 1, 4)],
)
example(
    "export_target_rate_gauge",
    producer_runs=[{"run_id": 1, "topic": "t", "impl": "ckafka", "started_at": at(0)}],
    setting_changes=[
        make_edit_row(1, -5, "7"),
        make_edit_row(2, 5, "nan"),
        make_edit_row(4, 9, "-2"),
        make_edit_row(3, 9, "3"),
    ],
    gives=[
        (1, "t", TARGET_RATE_METRIC, at(0), 7.0),
        (1, "t", TARGET_RATE_METRIC, at(9), 0.0),
    ],
)
example(
    "zero_stopped_clients",
    sends=sends(0, 10, 35)
    + sends(15, 30, is_dropped=True, delay_us=500_000)
    + sends(1, run=2),
    gives=[
        (
            run,
            "t",
            "p1",
            f"kafka_producer_{gauge}",
            at(stopped_at),
            last_value if run == 1 else None,
            value,
        )
        for run, stopped_at in ((1, 35), (2, 1))
        for gauge, last_value, value in (
            ("message_rate", 0.1, 0.0),
            ("error_rate", 0.0, 0.0),
            ("avg_delay", 0.5, 0.0),
            ("dropped_messages", 2.0, 2.0 if run == 1 else None),
        )
    ],
)
example(
    "compare_producer_counts",
    sends=sends(0, 30 - TICK, 30, 40, 41, 60) + sends(42, is_error=True),
    setting_changes=[
        make_edit_row(1, 40, None, "4"),
        make_edit_row(2, 50, None, "-1"),
        make_edit_row(3, 60, None, "1"),
    ],
    gives=[
        ("ckafka", 5.0, 2, 1, 10.0, 1, 0, 0.1, 0.0, 1.0),
        ("ckafka", 5.0, 4, 1, 10.0, 3, 1, 0.3, 0.1, 3.0),
        ("ckafka", 5.0, 0, 1, 10.0, 0, 0, 0.0, 0.0, 0.0),
    ],
)
example(
    "compare_message_sizes",
    messages=[
        *[
            record(0, 0, None),
            record(1, 10, b""),
            record(2, 0, b"x" * 64),
            record(3, 0, b"x"),
        ],
        *[message(n, timestamp=format_timestamp(5)) for n in (4, 5, 6, 9)],
    ],
    gives=[
        (TOPIC, 0, 2, 0, 0.1, 0.0, 0, None, None),
        (TOPIC, 1, 1, 1, 0.1, 0.1, 0, None, None),
        (TOPIC, 64, 1, 64, 0.1, 6.4, 0, None, None),
        (TOPIC, 128, 4, 448, 0.4, 44.8, 4, 0, 4_000_000),
    ],
)
example(
    "compare_keying",
    messages=[
        *[
            message(n, timestamp=format_timestamp(s))
            for n, s in ((1, 0), (2, 0), (0, 2 * HOUR))
        ],
        *[message(3 * HOUR, partition=1), record(9, 0, None, msg_key=b"")],
    ],
    gives=[
        (TOPIC, False, 4, 2, 0.75, 1, 1, 1, 1),
        (TOPIC, True, 1, 1, 1.0, 0, 0, 0, 0),
    ],
)
example(
    "offset_gaps",
    messages=[
        message(5),
        record(6, 6, None),
        message(8),
        message(99_999),
        message(7, partition=1),
    ],
    gives=[
        (TOPIC, 0, 7, 7, 1, at(6), at(8)),
        (TOPIC, 0, 9, 99_998, 99_990, at(8), at(99_999)),
    ],
)
example(
    "duplicate_payloads",
    messages=[
        *[
            record(0, 9, b"a"),
            record(0, 1, b"a", 2),
            record(7, 1, b"a", 1),
            record(1, 0, b"A"),
        ],
        *[record(2, 0, b""), record(3, 0, b""), record(0, 0, b"a", topic="other")],
    ],
    gives=[(TOPIC, 1, 7, 3, at(1), at(9))],
)
example(
    "late_arrival_report",
    messages=[
        message(n, timestamp=format_timestamp(n - delay))
        for n, delay in enumerate([-TICK, 0, 10, 10 + TICK, HOUR, HOUR + TICK])
    ]
    + [message(HOUR, timestamp="soon")],
    gives=[
        (TOPIC, at(0), 0, 1, 2, 2, 1, 3_600_000_001),
        (TOPIC, at(HOUR), 1, 0, 0, 0, 0, None),
    ],
)
example(
    "consumer_lag",
    messages=[message(9), message(3, partition=1), message(0, partition=2)],
    checkpoint_files=batch(0, 0, {0: 6, 1: 7, 5: 1}, 1)
    + batch(1, 1, {0: 4}, 2)
    + batch(2, 2, {2: 1}),
    gives=[(TOPIC, 0, 10, 6, 4), (TOPIC, 1, 4, 7, -3), (TOPIC, 2, 1, None, None)],
)
example(
    "consumer_lag_history",
    messages=[record(8, 5, None), record(3, 6, None), record(20, 7 + TICK, None)],
    checkpoint_files=batch(0, 4, {0: 1}) + batch(1, 5, {0: 2}) + batch(2, 7, {0: 10}),
    gives=[
        ("c", 0, TOPIC, 0, at(4), 1, None, None),
        ("c", 1, TOPIC, 0, at(5), 2, 9, 7),
        ("c", 2, TOPIC, 0, at(7), 10, 9, -1),
    ],
)
example(
    "batch_input_stats",
    messages=[record(n, n, b"abc" if n != 3 else None) for n in range(6)]
    + [record(0, 0, b"", 1)],
    checkpoint_files=batch(2, 0, {0: 2})
    + batch(10, 9, {0: 5, 1: 9})
    + batch(11, 10, {0: 5}),
    gives=[("c", 10, 3, 6, 7_000_000), ("c", 11, 0, 0, None)],
)
example(
    "batch_progress",
    checkpoint_files=batch(0, 0, {0: 5, 1: 9})
    + batch(1, 10, {0: 25, 1: 2}, 14)
    + batch(2, 20, {0: 25}),
    gives=[("c", 1, at(10), 20, 2.0, 4.0, 5.0), ("c", 2, at(20), 0, 0.0, None, None)],
)
example(
    "small_file_report",
    store_objects=[
        (f"lake/json/date=d/hour={name}", size, at(0), None)
        for name, size in {
            "1/a": 0,
            "1/b": 2**27,
            "1/.c": 1,
            "01/a": 2**20,
            "01/b": 2**27,
        }.items()
    ],
    gives=[
        ("lake/json", "d", "1", 2, 2**27, 1, 1, True),
        ("lake/json", "d", "01", 2, 2**27 + 2**20, 0, 2, False),
    ],
)
example(
    "device_daily_summary",
    readings=make_level_rows("a", {5 * HOUR - 1: 19})
    + make_level_rows("a", {5 * HOUR: 20}, True) * 2
    + make_level_rows("a", {9 * HOUR: 101, 30 * HOUR - 1: 100}),
    gives=[
        (
            "a",
            date(2024, 11, 2),
            1,
            0,
            None,
            None,
            None,
            at(5 * HOUR - 1),
            at(5 * HOUR - 1),
        ),
        ("a", date(2024, 11, 3), 3, 1, 20, 100, 60.0, at(5 * HOUR), at(30 * HOUR - 1)),
    ],
)
example(
    "device_silences",
    readings=make_level_rows("a", {0: 1, 6 * HOUR: 1, 12 * HOUR + 0.5: 1})
    + make_level_rows("b", {HOUR: 1})
    + make_level_rows(None, {99 * HOUR: 1}),
    gives=[
        ("a", at(6 * HOUR), at(12 * HOUR + 0.5), 21_600),
        ("b", at(HOUR), None, 39_600),
    ],
)
example(
    "forecast_battery",
    readings=make_level_rows(
        "a", {-HOUR: 49, **{hour * HOUR: 60 - 2 * hour for hour in range(5)}}
    )
    + make_level_rows("too few", {hour * HOUR: 60 - hour for hour in range(4)})
    + make_level_rows("level", {hour * HOUR: 60 for hour in range(5)}),
    gives=[("a", 5, at(4 * HOUR), 2.0, 16.0)],
)
example(
    "rename_rule_coverage",
    bean_samples=make_bean_rows("ab", {0: 1, 1: 1})
    + make_bean_rows("ac", {0: 1})
    + make_bean_rows("z", {0: 1}, "other"),
    rename_rules=[
        (order, "broker", pattern, "x", None, None)
        for order, pattern in enumerate(["a.", "ab", "z", "("])
    ],
    gives=[
        (0, "broker", 2, 2, "active"),
        (1, "broker", 1, 0, "shadowed"),
        (2, "broker", 0, 0, "unused"),
        (3, "broker", 0, 0, "invalid"),
    ],
)
example(
    "metric_overview",
    metric_samples=series("up", {0: 1, 30: 0})
    + series("jobs_total", {0: 10, 30: 130})
    + series("heat", {0: 1, 30: 2}),
    gives=[
        ("up", "status", at(0), 0.0),
        ("jobs_total", "rate", at(0), 2.0),
        ("heat", "average", at(0), 1.5),
    ],
)
example(
    "gauge_breakdown",
    metric_samples=series(MEMORY_BYTES_METRIC, {0: 2}, name="")
    + series(MEMORY_BYTES_METRIC, {TICK: 4}, 2),
    gives=[
        (at(0), None, 2.0, 2.0, 2.0, 1),
        *[(at(second), None, 3.0, 2.0, 4.0, 2) for second in (10, 20, 30, 40, 50)],
        (at(60), None, 4.0, 4.0, 4.0, 1),
    ],
)
example(
    "reduce_series",
    metric_samples=series("m", {0: 1, 1: 2, 2: math.nan}, b="2", a="1")
    + series("m", {0: 7}, a="1", b="2", c="")
    + series("empty", {0: None}),
    gives=[(1, "m", "a=1,b=2", 2, 2.0, 7.0, 4.5, 2.0, 9.0)],
)
example(
    "rank_series",
    metric_samples=series("m", {0: 0.1, 1: 0.1, 2: 0.1}, x="b")
    + series("m", {0: 5}, x="B")
    + series("m", {0: 1, 1: 5}, x="C"),
    gives=[
        ("m", 1, "x=B", 0.0, 2, 1),
        ("m", 1, "x=b", 0.0, 3, 2),
        ("m", 1, "x=C", 2.0, 1, 3),
    ],
)
example(
    "metric_name_groups",
    metric_samples=[
        (1, name, None, at(0), None) for name in ("up", "up", "Up:up", "é_")
    ],
    gives=[
        *[("prefix", "up", 1), ("prefix", "Up", 1), ("prefix", "<none>", 1)],
        *[("suffix", "up", 2), ("suffix", "<none>", 1)],
    ],
)
example(
    "label_values",
    metric_samples=series(MESSAGE_RATE_METRIC, {0: None}, topic="")
    + series(MESSAGE_RATE_METRIC, {0: 1}, 99, topic=" T")
    + series("up", {0: 1}, 2, topic="x"),
    scrape_targets=TARGETS,
    gives=[("topic", " T"), ("impl", "ckafka"), ("instance", "a:1")],
)
example(
    "label_cardinality",
    metric_samples=series("m", {0: 1, 1: 1, 2: 1}, x="a", y="")
    + series("m", {0: None}, x="B", y="1")
    + series("m", {0: 1}, 2, y="1"),
    gives=[("m", "x", 2, 2, "B", 1), ("m", "y", 2, 1, "1", 2)],
)
example(
    "target_status",
    metric_samples=series("up", {0: 1, 60: math.inf})
    + series("up", {0: 0})
    + series("up", {59: 1}, 2)
    + series("db_up", {60: -1}, 99)
    + series("backup", {0: 0}),
    scrape_targets=TARGETS,
    gives=[("up", "job", at(0), 0.0, 2, 1), ("db_up", None, at(60), -1.0, 1, 0)],
)
example(
    "target_outages",
    metric_samples=series("up", {0: 1, 5: None, 99 * HOUR: 0, 100 * HOUR: 1})
    + series("up", {0: 0}, replica="b")
    + series("up", {7: 0}, 99),
    scrape_targets=TARGETS,
    gives=[
        (1, at(0), at(99 * HOUR), at(100 * HOUR), 2, "job"),
        (99, at(7), at(7), None, 1, None),
    ],
)
example(
    "scrape_gaps",
    metric_samples=series("m", {0: 1, 15: None, 40: 1})
    + series("m", {0: 1, 7.5 + TICK: 1}, 2)
    + series("m", {0: 1, 500: 1}, 99),
    scrape_targets=TARGETS,
    gives=[(1, at(15), at(40), "job", 2), (2, at(0), at(7.5 + TICK), "job", 1)],
)
example(
    "broker_vs_producer_rate",
    metric_samples=series(MESSAGE_RATE_METRIC, {0: 2, 10: 6}, topic="t")
    + series("topic_end_offset", {0: 10, 20: 50, 60: 99}, topic="t", partition="0")
    + series("topic_end_offset", {0: 10, 20: 5}, 99),
    scrape_targets=TARGETS,
    gives=[("east", "t", at(0), 4.0, 2.0, 0.5), (None, None, at(0), None, 0.0, None)],
)
example(
    "consumer_group_lag",
    metric_samples=series("topic_end_offset", {0: 10}, topic="t", partition="0")
    + series("topic_end_offset", {0: 10}, topic="t", partition="1")
    + series("group_next_offset", {0: 3, 1: 3}, topic="t", partition="0", group="g")
    + series("group_next_offset", {0: 12}, topic="t", partition="1", group="g")
    + series("group_next_offset", {0: 1}, topic="t", partition="1", group=""),
    gives=[(1, "g", "t", at(0), 2, 7.0, 7.0)],
)
example(
    "container_usage",
    metric_samples=series(
        CPU_SECONDS_METRIC, {-60: 10, 0: 34, 30: 6, 90 + TICK: 99}, name="c"
    )
    + series(MEMORY_BYTES_METRIC, {60: 5, 70: 3}, name="c")
    + series(MEMORY_BYTES_METRIC, {0: 1}),
    gives=[(1, "c", at(0), 0.5, None, None), (1, "c", at(60), None, None, 5.0)],
)
example(
    "gc_overhead",
    bean_samples=make_bean_rows(
        "vm.runtime<type=Collector, name=G><>CollectionCount", {0: 7, 5: 9, 9: 1}
    )
    + make_bean_rows(
        "vm.runtime<type=Collector, name=G><>CollectionTime", {0: 100, 9: 700, 69: 700}
    ),
    gives=[
        (1, "G", at(0), 3.0, 600.0, 0.01, 200.0),
        (1, "G", at(60), 0.0, 0.0, 0.0, None),
    ],
)
example(
    "broker_dashboard",
    bean_samples=make_bean_rows(
        "mq.request<type=Timing, name=TotalMs, request=R><>Value", {0: 1, 59: 2}
    )
    + make_bean_rows(
        "mq.log<type=Segment, name=Size, topic=t, partition=0><>Value", {0: 90, 60: 30}
    )
    + make_bean_rows(
        "mq.log<type=Segment, name=Size, topic=t, partition=1><>Value", {1: 5, 62: 7}
    ),
    gives=[
        ("request_ms", 1, "R", at(0), 1.5),
        ("log_bytes", 1, "t", at(0), 95.0),
        ("log_bytes", 1, "t", at(60), 37.0),
        ("log_growth", 1, "t", at(60), -1.0),
    ],
)
example(
    "landing_job_dashboard",
    metric_samples=series("metrics_a_1_driver_streaming_latency_Value", {0: 10, 5: 30})
    + series("metrics_b_driver_streaming_inputRate_Value", {0: 4}, 2)
    + series("worker_heap_used_bytes", {0: 7, 59: 9, 60: 99})
    + series("worker_heap_used_bytes", {0: 5}, 2),
    scrape_targets=TARGETS,
    gives=[
        (1, "a_1", at(0), "east", None, 20.0, 30.0, 1, 9.0),
        (2, "b", at(0), None, 4.0, None, None, 0, None),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected jobs concurrently, since a single job would leave most cores idle."""

    def run_job(job: str, input_dir: Path):
        return JOBS[job](
            spark.newSession(), write_tables(input_dir, **EXAMPLES[job][0])
        ).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp(job))
            for job in (test.callspec.params["job"] for test in selected_tests)
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job][1])
