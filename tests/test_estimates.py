"""Tests that check approximate and randomized jobs against exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from sensorweir.functions.timetext import parse_event_timestamp, format_iso_timestamp
from sensorweir.operators import readings, traffic
from sensorweir.plans.landing import synthetic_readings
from sensorweir.sources.tables import read_table
from tests import awkward_tables
from tests.support import START, make_dataframe, message, collect_sorted_rows


@pytest.fixture(scope="module", params=["awkward", "many devices"])
def messages(request, spark):
    if request.param == "awkward":
        return make_dataframe(
            spark, "messages", awkward_tables.build_tables(seed=2)["messages"]
        )
    # Device cardinality far exceeds sketch capacity, with counts just above and below the heavy-hitter threshold.
    bucket = col("id") % 1000
    device = (
        when(bucket < 330, lit(-1))
        .when(bucket < 380, floor(bucket / 5))
        .when(bucket < 410, floor(bucket / 3))
        .otherwise(col("id") + 1000)
    )
    ingest_micros = unix_micros(lit(START)) + col("id") * 100_000
    event_ts = timestamp_micros(ingest_micros - pmod(F.hash("id"), lit(10**7)) + 1000)
    payload = struct(
        device.alias("device_id"), format_iso_timestamp(event_ts).alias("timestamp")
    )
    return spark.range(100_000).select(
        lit("topic-json").alias("topic"),
        timestamp_micros(ingest_micros).alias("ingest_ts"),
        to_json(payload).cast("binary").alias("msg_value"),
    )


@pytest.fixture(scope="module")
def senders(messages):
    parsed_df = readings.flatten_readings(messages, keep=["topic", "ingest_ts"])
    return collect_sorted_rows(
        parsed_df.select("topic", "ingest_ts", "device_id").dropna()
    )


def test_active_device_estimates_are_within_five_percent(messages, senders):
    devices_by_period = {}
    for topic, ts, device in senders:
        hour = ts.replace(minute=0, second=0, microsecond=0)
        devices_by_period.setdefault((topic, "hour", hour), []).append(device)
        devices_by_period.setdefault((topic, "day", hour.replace(hour=0)), []).append(
            device
        )
    estimates = collect_sorted_rows(traffic.active_devices(messages))
    assert sorted(row[:3] for row in estimates) == sorted(devices_by_period)
    for *period, count, estimate in estimates:
        devices = devices_by_period[tuple(period)]
        assert count == len(devices)
        assert estimate == pytest.approx(len(set(devices)), rel=0.05)


def test_heavy_hitters_include_frequent_and_exclude_infrequent_devices(
    messages, senders
):
    topic_counts = Counter(topic for topic, _, _ in senders)
    device_counts = Counter((topic, device) for topic, _, device in senders)
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(traffic.heavy_hitter_devices(messages))
    }
    assert {
        key
        for key, count in device_counts.items()
        if count >= 0.005 * topic_counts[key[0]]
    } <= set(heavy_hitters)
    for key, (estimate, total) in heavy_hitters.items():
        assert total == topic_counts[key[0]]
        assert device_counts[key] >= 0.004 * total
        assert abs(estimate - device_counts[key]) <= 0.001 * total


def test_latency_percentiles_are_observed_values_within_rank_tolerance(messages):
    delays_by_hour = {}
    for topic, hour, delay in collect_sorted_rows(
        traffic.arrival_delays(messages).dropna()
    ):
        delays_by_hour.setdefault((topic, hour), []).append(delay)
    estimates = collect_sorted_rows(traffic.latency_percentiles(messages))
    assert len(estimates) == len(delays_by_hour)
    for topic, hour, count, *percentiles in estimates:
        delays = sorted(delays_by_hour[topic, hour])
        assert count == len(delays)
        assert percentiles == sorted(percentiles)
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_empty_device_id_counts_as_a_device(spark):
    messages = make_dataframe(
        spark, "messages", [message(0, device_id=""), message(1, device_id=None)]
    )
    assert (
        collect_sorted_rows(
            traffic.active_devices(messages).select("messages", "devices")
        )
        == [(1, 1)] * 2
    )
    assert collect_sorted_rows(traffic.heavy_hitter_devices(messages)) == [
        ("topic-parq", "", 1, 1)
    ]


def test_synthetic_readings_are_uniform_independent_and_in_time_order(
    spark, sample_dir
):
    result_df = synthetic_readings(spark, sample_dir).withColumn(
        "ts", parse_event_timestamp("timestamp")
    )
    columns = result_df.toArrow().sort_by("row_id").to_pydict()
    count = read_table(spark, sample_dir, "readings").count()
    assert columns["row_id"] == list(range(count))
    assert columns["ts"] == sorted(columns["ts"])
    assert all(text.endswith("Z") for text in columns["timestamp"])

    domains = {
        "device_id": [f"iot_device_{number}" for number in range(1, 51)],
        "battery_level": range(20, 101),
        "motion_detected": [True, False],
    }
    for names in [*combinations(domains, 1), *combinations(domains, 2)]:
        observed = Counter(zip(*[columns[name] for name in names]))
        possible_values = set(product(*[domains[name] for name in names]))
        expected = count / len(possible_values)
        assert set(observed) <= possible_values
        assert all(
            abs(observed[v] - expected) <= 6 * math.sqrt(expected) + 6
            for v in possible_values
        )


def test_synthetic_readings_depend_on_seed_but_not_parallelism(spark):
    def generate_readings(parallelism: int, seed: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.leafNodeDefaultParallelism", parallelism)
        return collect_sorted_rows(readings.synthetic_readings(session, 200, seed=seed))

    assert (
        generate_readings(parallelism=1, seed=0)
        == generate_readings(parallelism=7, seed=0)
        != generate_readings(parallelism=7, seed=1)
    )
