"""Tests comparing fitted models with in-memory reference fits on the raw training data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorweir.functions.clock import HOUR
from sensorweir.operators import devices
from sensorweir.operators.clustering import with_clusters
from sensorweir.operators.readings import device_events
from sensorweir.plans import fleet, producers, sql, topics
from sensorweir.sources.tables import read_archive
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    message,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    tables = awkward_tables.build_tables(seed=3)
    # "spiky" has just enough distinct hours and a fit that goes negative; "short" has one too few.
    for topic, hours in [
        ("spiky", [*range(12), 24, *[5] * 90]),
        ("short", [*range(11), 24]),
    ]:
        tables["messages"] += [
            message(hour * 3600 + n, topic) for n, hour in enumerate(hours)
        ]
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


def test_throughput_model_matches_ridge_regression(spark, data_dir):
    query = f"""
        SELECT run_id, ln(msg_count / seconds), ln(avg_delay), ln(avg_delay) ** 2,
            coalesce(linger_ms, 10), r.impl = 'kpython', coalesce(lower(codec) = 'gzip', false),
            coalesce(idempotence, true) OR coalesce(lower(acks), 'all') = 'all'
        FROM (SELECT DISTINCT * FROM ({sql.build_job_sql("merge_producer_reports")}))
        JOIN producer_runs r USING (run_id)
        WHERE msg_count > 0 AND seconds > 0 AND avg_delay > 0
    """
    examples = np.array(collect_sorted_rows(run_sql(data_dir, query)), dtype=float)
    run_ids = examples[:, 0]
    labels = examples[:, 1]
    features = examples[:, 2:]
    centred = features - features.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(6), centred.T @ labels)
    predictions = labels.mean() + centred @ weights
    expected = []
    for run_id in set(run_ids):
        run_mask = run_ids == run_id
        rates = math.exp(labels[run_mask].mean()), math.exp(
            predictions[run_mask].mean()
        )
        expected.append((int(run_id), int(run_mask.sum()), *rates))
    assert_same_rows(producers.fit_throughput_model(spark, data_dir), expected)


def test_topic_forecast_matches_least_squares_fit(spark, data_dir):
    def build_fourier_terms(hour):
        angle = 2 * math.pi * hour.hour / 24
        return [
            1,
            math.sin(angle),
            math.cos(angle),
            math.sin(2 * angle),
            math.cos(2 * angle),
        ]

    counts_by_topic = defaultdict(Counter)
    for topic, ts in collect_sorted_rows(
        run_sql(data_dir, "SELECT topic, ingest_ts FROM messages")
    ):
        counts_by_topic[topic][ts.replace(minute=0, second=0, microsecond=0)] += 1
    expected = []
    for topic, hourly_counts in counts_by_topic.items():
        if len({hour.hour for hour in hourly_counts}) >= 12:
            weights = np.linalg.lstsq(
                [build_fourier_terms(hour) for hour in hourly_counts],
                list(hourly_counts.values()),
            )[0]
            forecast_hours = [
                max(hourly_counts) + horizon * HOUR for horizon in range(1, 25)
            ]
            expected += [
                (topic, hour, max(float(weights @ build_fourier_terms(hour)), 0.0))
                for hour in forecast_hours
            ]
    assert expected
    assert_same_rows(topics.forecast_topic_load(spark, data_dir), expected)


def assert_converged(rows, num_clusters: int) -> None:
    """Assert that clustering converged, given rows of (*features, cluster, distance)."""
    matrix = np.array(rows)
    points = matrix[:, :-2]
    assignments = matrix[:, -2].astype(int)
    distances = matrix[:, -1]
    assert set(assignments) == set(range(num_clusters))
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), assignments]
    )
    assert (distances - centroid_distances.min(axis=1)).max() <= 0.01


def test_devices_have_expected_profile_and_nearest_cluster(spark, sample_dir):
    clustered = collect_sorted_rows(fleet.cluster_device_activity(spark, sample_dir))
    assert_converged([row[1:] for row in clustered], 4)

    motion_by_device = defaultdict(list)
    events = device_events(read_archive(spark, sample_dir)).dropna(
        subset="motion_detected"
    )
    for device, ts, motion in collect_sorted_rows(
        events.select("device_id", "event_ts", "motion_detected")
    ):
        motion_by_device[device].append((ts.hour // 6, motion))

    def compute_motion_rate(readings, quarter) -> float:
        return float(
            np.mean(
                [m for q, m in readings if q == quarter] or [m for _, m in readings]
            )
        )

    eligible_devices = {
        device: readings
        for device, readings in motion_by_device.items()
        if len(readings) >= 20
    }
    assert_same_rows(
        [row[:5] for row in clustered],
        [
            (device, *[compute_motion_rate(readings, q) for q in range(4)])
            for device, readings in eligible_devices.items()
        ],
    )


@pytest.mark.parametrize("rare", [[], [0.9], [0.1001, 0.1002, 0.1003]], ids=len)
def test_cluster_count_matches_distinct_row_count_up_to_k(spark, rare):
    df = make_dataframe(
        spark, "x double, y double", [(x, 0.7) for x in [0.1] * 300 + rare]
    )
    assert_converged(
        collect_sorted_rows(with_clusters(df, ["x", "y"], 4)), 1 + len(rare)
    )


def test_profiles_impute_empty_quarters_and_require_minimum_readings(spark):
    rows = [("a", at(0), True)] * 5 + [("a", at(6 * 3600), False)] * 15
    rows += [("b", at(0), True)] * 19 + [("b", at(0), None), ("a", at(13 * 3600), None)]
    events = make_dataframe(
        spark, "device_id string, event_ts timestamp, motion_detected boolean", rows
    )
    assert collect_sorted_rows(devices.build_activity_profiles(events)) == [
        ("a", 1.0, 0.0, 0.25, 0.25)
    ]
