"""Synthetic input tables that exercise edge cases in the jobs. No data comes from a real system.

Each table is skewed toward one hot key. Timestamps are coarse-grained, so ties and exact boundary
values are common, and they span midnight and a DST transition. Rows are duplicated and shuffled,
and payloads, log lines and checkpoint files are deliberately corrupted.
"""

import json
import math
import random
from datetime import timedelta, timezone

from sensorweir.functions.payload import READING_FIELDS
from tests.support import at, format_timestamp

TOPICS = ["topic-json", "topic-json", "topic-parq", "topic-parq", "test-topic"]
DEVICES = ["iot_device_1"] * 6 + [
    "iot_device_2",
    "iot_device_3",
    "IOT_DEVICE_2",
    "",
    "倉庫 ",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30T00:00:00Z",
    "2024-11-03T24:00:00Z",
    "2024-11-03T01:30:00",
    "2024-03-10 02:30:00",
    " 2024-11-03\n",
    "1970-01-01T00:00:00Z",
    "2024-11-04T23:59:59+18:00",
    "2024-11-02T11:00:00-18:00",
    "2024-11-03T05:00:00.1234567Z",
]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf]
CSV_HEADER = "elapsed_seconds,rate,msg_count,error_count,dropped_count,avg_delay"


def build_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    messages = _make_messages(rng)
    return {
        "messages": messages,
        "readings": _with_duplicates(rng, _make_readings(rng)),
        "producer_runs": _make_producer_runs(rng),
        "setting_changes": _make_setting_changes(rng),
        "sends": _with_duplicates(rng, _make_sends(rng)),
        "producer_logs": _with_duplicates(rng, _make_producer_logs(rng)),
        "scrape_targets": _make_scrape_targets(),
        "metric_samples": _with_duplicates(rng, _make_metric_samples(rng)),
        "bean_samples": _with_duplicates(rng, _make_bean_samples(rng)),
        "rename_rules": _make_rename_rules(),
        "checkpoint_files": _make_checkpoint_files(rng, messages),
        "store_objects": _make_store_objects(rng),
        "send_deliveries": _with_duplicates(rng, _make_send_deliveries(rng)),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 20
    rng.shuffle(rows)
    return rows


def _make_reading(rng):
    seconds = rng.choice([0, 6, 7, 29, 60]) * 3600 + rng.randrange(-8, 8) * 150
    tz = timezone(timedelta(minutes=rng.choice([330, -480])))
    timestamp = rng.choices(
        [
            format_timestamp(seconds),
            format_timestamp(seconds + 1e-6),
            at(seconds).astimezone(tz).isoformat(),
        ],
        [6, 1, 1],
    )[0]
    return (
        rng.choice(DEVICES),
        rng.choice([None, -1, 0, 19, 20, 30, 31, 49, 50, 60, 100, 101]),
        rng.choice([True, False, False, None]),
        rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else timestamp,
    )


def _make_readings(rng):
    rows = [_make_reading(rng) for _ in range(400)] + [(None, None, None, None)]
    for device in range(10, 18):
        seconds, level = 0, 95
        for _ in range(14):
            seconds += rng.choices([1800, 86400, 86401], [30, 1, 1])[0]
            level += rng.choices([-6, -3, 0, 10, 11], [10, 10, 2, 1, 1])[0]
            rows.append(
                (f"iot_device_{device}", level, False, format_timestamp(seconds))
            )
    return rows


def _make_payload(rng):
    fields = dict(zip(READING_FIELDS, _make_reading(rng)))
    if rng.random() < 0.1:
        fields[rng.choice(list(fields))] = rng.choice(
            ["55", 55.5, 3_000_000_000, "true"]
        )
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
    malformed = [
        None,
        b"",
        b"{}",
        b'say "hi"\n',
        b"\xff x",
        payload[:-9],
        b"[" + payload + b"]",
    ]
    return rng.choice(malformed) if rng.random() < 0.12 else payload


def _make_messages(rng):
    next_offset, rows = {}, []
    for _ in range(600):
        partition = (rng.choice(TOPICS), rng.choice([0, 0, 0, 1, 7]))
        offset = next_offset.get(partition, rng.choice([0, 65_500, 2**31 - 20]))
        next_offset[partition] = (
            offset + rng.choices([1, 2, 70_000, 2**40], [60, 4, 2, 1])[0]
        )
        seconds = rng.choice([0, 6, 7]) * 3600 + rng.randrange(-8, 8) * 150
        ingest_ts = at(seconds + rng.choice([0, 0, 10, 10.000001, 0.0009]))
        key = rng.choice([None, None, b"", b"iot_device_1"])
        rows.append((key, _make_payload(rng), *partition, offset, ingest_ts, 0))
    rng.shuffle(rows)
    return rows


def _make_checkpoint_files(rng, messages):
    rows = []
    for folder in [
        "a/json-checkpoint",
        "a/offsets/3/parquet-checkpoint",
        "b/myjson-checkpoint",
    ]:
        rows.append((f"{folder}/metadata", at(0), '{"id": "x"}'))
        for batch_id in [*range(12), 4095, 4096, 10**17]:
            offsets = {}
            for message in rng.sample(messages, rng.choice([0, 9, 9, 9])):
                if message[3] != 7:
                    offsets.setdefault(message[2], {})[message[3]] = message[4]
            header = {
                "batchTimestampMs": int(
                    at(rng.randrange(-9, 9) * 150).timestamp() * 1000
                )
            }
            text = f"v1\n{json.dumps(header)}\n{json.dumps(offsets)}"
            if rng.random() < 0.25:
                text = rng.choice(
                    [None, "", text[:-1], "v2" + text[2:], text.replace("batch", "")]
                )
            rows.append((f"{folder}/offsets/{batch_id}", at(rng.randrange(3)), text))
            rows.append((f"{folder}/offsets/0{batch_id}", at(9), text))
            rows.append((f"{folder}/offsets/.{batch_id}.tmp", at(9), text))
            if rng.random() < 0.2:
                rows.append((f"{folder}/commits/{batch_id}", at(9), "v1"))
    return rows


def _make_store_objects(rng):
    rows = []
    for table in ["lake/json", "lake/date=1/hour=2/parquet", "lake/notjson"]:
        entries = []
        for index in range(25):
            day = rng.choice(["2024-11-03", "__HIVE_DEFAULT_PARTITION__"])
            prefix = rng.choices(
                ["part-", ".part-", "_part-", "sub/part-"], [8, 1, 1, 1]
            )[0]
            path = f"{table}/date={day}/hour={rng.choice(['1', '01'])}/{prefix}{index}"
            size = rng.choice([0, 2**20 - 1, 2**20, 2**27, 2**28])
            if rng.random() < 0.85:
                rows.append((path, size, at(rng.randrange(3)), None))
            for logged_size in rng.choices(
                [size, size + 1, str(size)], [8, 1, 1], k=rng.randrange(3)
            ):
                action = rng.choices(["add", "delete"], [9, 1])[0]
                entry = {"path": f"s3a://{path}", "size": logged_size, "action": action}
                entries.append(json.dumps(entry))
        for log_name in ["9.compact", "10", ".11.tmp"]:
            text = "\n".join(["v1", *rng.sample(entries, len(entries) * 2 // 3)])
            rows.append(
                (f"{table}/_spark_metadata/{log_name}", len(text), at(5), text[:-3])
            )
    return rows


def _make_producer_runs(rng):
    return [
        (
            run_id,
            rng.choice(TOPICS),
            rng.choice(["kpython", "ckafka"]),
            at(0),
            rng.choice([None, "1", "ALL", " all"]),
            rng.choice([None, "GZIP", "zstd"]),
            rng.choice([None, True, False, False]),
            rng.choice([None, 0, 50]),
            rng.choice([None, 131072]),
        )
        for run_id in [1, 2, 3, 4, 5, 7, 8, 9]
    ]


def _make_setting_changes(rng):
    rates = [
        None,
        "",
        "5f",
        "7,5",
        "nan",
        "1e999",
        "-3",
        "0",
        ".5",
        " 10\n",
        "1e1",
        "+4",
    ]
    threads = [None, "", "2.5", "04", "\t3\r\n", "-1", "0", "2147483648"]
    timestamps = [at(seconds) for seconds in (-7200, -100, 0, 0, 60, 150, 400, 7200)]
    return [
        (change_id, *map(rng.choice, ([1, 1, 2, 3], timestamps, rates, threads)))
        for change_id in rng.sample(range(100), 50)
    ]


def _make_sends(rng):
    clients = [
        (1, "p1", 500),
        (1, "p2", 80),
        (2, None, 200),
        (3, "p1", 90),
        (3, None, 60),
    ]
    clients += [(4, None, 120), (5, "p1", 2), (6, None, 50)]
    rows = []
    for run_id, client, count in clients:
        impl = "ckafka" if run_id % 2 else "kpython"
        topic = rng.choice(TOPICS)
        seconds = -100
        for seq in range(count):
            seconds += rng.choices(
                [0, 0.125, 0.5, 2.5, 10, 61, 62], [9, 40, 30, 9, 2, 0.5, 0.5]
            )[0]
            backoffs = rng.choices(
                [0, 1, 60, 60.000001], k=rng.choices([0, 1, 2], [8, 1, 1])[0]
            )
            for backoff in [0, *backoffs]:
                flags = rng.choices([True, False, None], [3, 6, 1], k=2)
                delay = rng.choice([None, 50, 250_000])
                rows.append(
                    (
                        run_id,
                        topic,
                        impl,
                        client,
                        seq,
                        at(seconds + backoff),
                        *flags,
                        delay,
                    )
                )
    return rows


def _make_send_deliveries(rng):
    def get_delivery_time(ts):
        return at(
            (ts - at(0)).total_seconds() // 40 * 40
            + rng.choice([40, 40, 40, 80, 120, 4000])
        )

    return [(*send, get_delivery_time(send[5])) for send in _make_sends(rng)]


def _make_producer_logs(rng):
    rows = []
    for line_no in range(200):
        timestamp = rng.choices(
            ["2024-11-03 01:30:00,123", "2024-02-30 00:00:00,000"], [9, 1]
        )[0]
        sent = rng.randrange(90)
        delay = rng.choice(["0.000", "0.020", "0.150", "1.500"])
        client = rng.choice(["p1", "a [b 1.5", "", "x]y"])
        line = rng.choice(
            [
                f"{timestamp} - Sent {sent} messages in 10.11s (5.44 msg/sec), "
                f"errors=1, dropped=2, avg_delay={delay}s",
                f"{timestamp} - [{client}] {sent} msgs / 10.1s  rate=5.4/s  "
                f"errors=3  dropped=0  avg_delay={delay}s",
            ]
        )
        if rng.random() < 0.2:
            line = rng.choice([None, "", line[:-1], line + "\n", line.upper()])
        rows.append((rng.randint(1, 9), "run.log", line_no, line))
    records = "10.05,5.17,52,0,0,0.198720.33,4.96,51,1,1,0.2001"
    bodies = [
        "",
        records,
        records[:-1],
        records + "x" + records,
        "\n" + records,
        records * 40,
    ]
    for line_no, body in enumerate(bodies):
        rows += [
            (1, name, line_no, CSV_HEADER + body) for name in ("run.csv", "run.CSV")
        ]
    return rows


def _make_scrape_targets():
    return [
        (
            1,
            "producers",
            "a:1",
            2,
            {"site": "east", "impl": "kpython", "job": "shadowed"},
        ),
        (
            2,
            "producers",
            "b:1",
            None,
            {"site": "east", "impl": "ckafka", "topic": "forced"},
        ),
        (3, "", "", 0, {"impl": "", "job": "static", "site": None}),
        (4, "others", "d:1", 10, None),
    ]


def _make_series(rng, values, is_counter=False):
    """Yield (timestamp, value) samples with gaps, conflicting values and counter resets."""
    seconds = rng.choice([-320, -300, -61])
    total = 0.0
    for _ in range(rng.choice([1, 20, 45])):
        seconds += rng.choices(
            [0, 3, 5, 10, 15, 60, 60.000001, 400], [2, 3, 8, 8, 3, 1, 1, 0.2]
        )[0]
        step = rng.choice(values)
        total = total + step if is_counter and rng.random() < 0.93 else step
        yield at(seconds), (
            rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.06 else total
        )


def _make_metric_samples(rng):
    clients = [
        {"topic": topic, "client_id": client}
        for topic in ["topic-json", "topic-parq", ""]
        for client in ["p1", "P1", None]
    ]
    partitions = [
        {"topic": "topic-json", "partition": partition} for partition in ["0", "1", ""]
    ]
    containers = [
        {"name": "broker", "job": "a,b=c"},
        {"name": "broker", "cpu": "1"},
        {"name": ""},
    ]
    buckets = [{"le": bound} for bound in ["0.5", "2", "2.0", "10", "+Inf", "inf"]]
    counts = [0.0, 1.0, 4.0, 10.0]
    gauges = {
        "kafka_producer_message_rate": (clients, [0.0, 1.0, 4.0, 7.0, 10.25, 50.0]),
        "kafka_producer_error_rate": (clients[:5], [0.2, 0.25, 0.5, 0.5, 1.0, 3.0]),
        "container_memory_usage_bytes": (containers, [1e9, 2e9]),
        "up": ([None, {"replica": "b"}], [0.0, 1.0, 1.0]),
        "store_up": ([{}], [0.0, 1.0, -1.0]),
        "backup": ([{}], [0.0]),
        "_site:drift_": ([{"a": "1", "a-b": "2"}], [0.1]),
        "metrics_app_1_driver_streaming_inputRate_Value": (
            [None, {"query": "b"}],
            counts,
        ),
        "metrics_app_1_driver_streaming_latency_Value": ([None], counts),
        "metrics__driver_streaming_latency_Value": ([None], counts),
        "worker_heap_used_bytes": ([None, {"pool": "old"}], [1e8, 3e8]),
    }
    counters = {
        "topic_end_offset": partitions,
        "group_next_offset": [
            {**p, "group": group} for p in partitions for group in ["g", ""]
        ],
        "container_cpu_usage_seconds_total": containers,
        "container_network_receive_bytes_total": containers[:1],
        "request_seconds_bucket": buckets,
        **dict.fromkeys(
            ["request_seconds_sum", "request_seconds_count", "lonely_sum"], [{}]
        ),
        **dict.fromkeys(["total", "headcount", "jobs_Count"], [{}]),
    }
    metrics = {
        **gauges,
        **{name: (labels, counts) for name, labels in counters.items()},
    }
    rows = []
    for target in [1, 2, 3, 4, 99]:
        for metric, (label_sets, values) in metrics.items():
            for labels in label_sets:
                for ts, value in _make_series(rng, values, metric in counters):
                    shuffled_labels = labels and dict(
                        rng.sample(list(labels.items()), len(labels))
                    )
                    rows.append((target, metric, shuffled_labels, ts, value))
    rare_clients = [
        {"topic": "test-topic", "client_id": name} for name in ["Others", "x", "y"]
    ]
    return rows + [
        (1, "kafka_producer_message_rate", c, at(0), 0.5) for c in rare_clients
    ]


def _make_bean_samples(rng):
    beans = [
        "vm.runtime<type=Collector, name=Young Space><>CollectionCount",
        "vm.runtime<type=Collector, name=Young Space><>CollectionTime",
        "vm.runtime<type=Collector, name=Old><>CollectionTime",
        "vm.runtime<type=Collector, name=><>CollectionTime",
        "mq.log<name=Size, topic=été, partition=0><>Value",
        "mq.log<name=Dirty-Share, topic=a><>Value",
        "mq.log<name=Size, topic=a><>ValueAge",
        *[
            f"mq.log<type=Segment, name=Size, topic=a>, partition={n}><>Value"
            for n in "012x"
        ],
        *[
            f"mq.server<type=Quota, name=ThrottleMs, client-id={n}><>Value"
            for n in ("", "a", ",")
        ],
        "mq.server<type=TopicTraffic, name=BytesInPerSec, topic=été><>Value",
        "mq.request<type=Timing, name=TotalMs, request=Produce><>Value",
    ]
    return [
        (target, agent, bean, ts, value)
        for target, agent in [(1, "broker"), (2, "coordinator"), (3, "other")]
        for bean in beans
        for ts, value in _make_series(rng, [0.0, 2.0, 30.0], is_counter=True)
    ]


def _make_rename_rules():
    log_pattern = r"mq\.log<name=(.+), topic=([^,]+)(, partition=([0-9]+))?><>Value"
    return [
        (
            30,
            "broker",
            r"vm\.runtime<type=Collector, name=(.+)><>(.+)",
            "hidden",
            None,
            "COUNTER",
        ),
        (4, "broker", r"vm\.runtime<(.+)><>(.+)", "vm_$2", {}, "GAUGE"),
        (
            5,
            "broker",
            log_pattern,
            "mq_$1",
            {"Topic": "$2", "partition": "$4", "x": None},
            "GAUGE",
        ),
        (6, "coordinator", ".*", None, None, None),
    ]
