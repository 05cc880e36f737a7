"""Tests for metric operators using small inputs with hand-computed results."""

import math

import pytest

from sensorweir.functions.clock import SECOND
from sensorweir.operators import counters, ranking, renaming, series
from sensorweir.plans import dashboards, metrics
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)


def gauge(spark, *points):
    """Build a DataFrame of samples for one metric from (client, second, value) tuples."""
    rows = [
        (1, "m", {"client": client}, at(second), value)
        for client, second, value in points
    ]
    return make_dataframe(spark, "metric_samples", rows)


def test_gauge_is_forward_filled_until_replaced_or_expired(spark):
    samples = gauge(
        spark, ("a", 0, 1.0), ("a", 15, 2.0), ("a", 20, 3.0), ("a", 70, math.nan)
    )
    resampled_df = series.sample_gauges(samples).select("step_ts", "value")
    assert_same_rows(
        resampled_df, [(at(s), 1.0 if s < 20 else 3.0) for s in range(0, 80, 10)]
    )


def test_gauge_can_expire_before_next_step(spark):
    samples = gauge(spark, ("a", 1, 1.0), ("b", 59, 2.0))
    resampled_df = series.sample_gauges(samples, step=60 * SECOND, lookback=5 * SECOND)
    assert collect_sorted_rows(resampled_df.select("step_ts", "value")) == [
        (at(60), 2.0)
    ]


def test_counter_increases_handle_resets_and_skip_long_gaps(spark):
    points = [
        ("a", 0, 10.0),
        ("a", 60, 15.0),
        ("a", 70, 4.0),
        ("a", 131, 9.0),
        ("a", 132, 9.0),
    ]
    increases = counters.compute_increases(series.series_points(gauge(spark, *points)))
    assert_same_rows(
        increases.select("minute_start", "increase", "reset"),
        [(at(60), 5.0, False), (at(60), 4.0, True), (at(120), 0.0, False)],
    )


def test_percentiles_interpolate_after_making_buckets_monotonic(spark):
    buckets = [(1.0, 40.0), (2.0, 30.0), (4.0, 90.0), (math.inf, 100.0)]
    rows = [("h", at(0), *bucket) for bucket in buckets] + [
        ("h", at(60), math.inf, 5.0)
    ]
    totals = make_dataframe(
        spark, "metric string, minute_start timestamp, bound double, total double", rows
    )
    assert_same_rows(
        counters.compute_histogram_percentiles(totals), [("h", at(0), 2.4, 4.0, 4.0)]
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        (
            {"a": 95, "b": 3, None: 2},
            [("a", False, 1, 95.0, 95.0), ("Others", True, 2, 5.0, 5.0)],
        ),
        ({"a": 97, "b": 3}, [("a", False, 1, 97.0, 97.0), ("b", False, 1, 3.0, 3.0)]),
        ({"a": 0, None: 0}, [("a", False, 1, 0.0, None), (None, False, 1, 0.0, None)]),
    ],
    ids=["two small", "one small", "zero total"],
)
def test_others_group_requires_multiple_small_shares(spark, values, expected):
    samples = gauge(
        spark, *[(client, 0, float(value)) for client, value in values.items()]
    )
    assert_same_rows(series.current_shares(samples, "client"), expected)


def test_largest_group_tie_is_broken_by_lowest_value(spark):
    values = {"a": 1.0, "b": 4.0, "c": 7.5, "d": 10.5}
    samples = gauge(spark, *[(client, 0, value) for client, value in values.items()])
    outliers = ranking.outlier_series(samples, "topic", tolerance=3).drop(
        "target_id", "topic"
    )
    assert collect_sorted_rows(outliers) == [
        ("client=a", 0, 0, 3),
        ("client=b", 0, 0, 3),
        ("client=c", 6, 1, 1),
        ("client=d", 6, 1, 1),
    ]


def test_extreme_and_negative_values_are_grouped_by_exact_distance(spark):
    values = {
        "a": -1.5,
        "b": -1e-300,
        "c": 3.0,
        "d": 1e300,
        "e": -1e300,
        "f": 6.000000000000001,
    }
    samples = gauge(spark, *[(client, 0, value) for client, value in values.items()])
    outliers = ranking.outlier_series(samples, "topic", tolerance=3).filter(
        "intervals > 0"
    )
    assert collect_sorted_rows(outliers.select("series")) == [
        ("client=d",),
        ("client=e",),
        ("client=f",),
    ]


def test_rename_rules_skip_invalid_patterns_and_expand_templates_once(spark):
    rules = [
        (1, "x", "(unclosed", "never", None, "GAUGE"),
        (2, "x", "a)|(?:.*", "never", None, "GAUGE"),
        (3, "x", "a|ab", "alternative", {"L": "$1", "m": "$$0"}, None),
        (
            4,
            "x",
            r"v=(.*),w=(\d)?",
            "V $1--$7",
            {"B": "$1", "b": "#", "a": "$2"},
            "COUNTER",
        ),
    ]
    beans = [("x", "ab"), ("x", "v=$2\\,w=5"), ("x", "v=,w="), ("x", "AB"), ("y", "ab")]
    names = renaming.resolve_names(
        make_dataframe(spark, "agent string, bean string", beans),
        make_dataframe(spark, "rename_rules", rules),
    )
    assert_same_rows(
        names.drop("agent"),
        [
            ("ab", "alternative", "m=$$0", "UNTYPED"),
            ("v=$2\\,w=5", "v_2_", "a=5,b=#,b=$2\\", "COUNTER"),
            ("v=,w=", "v_", "b=#", "COUNTER"),
        ],
    )


@pytest.mark.parametrize(
    "job, pushed",
    [
        (dashboards.rate_by_topic, "EqualTo(metric"),
        (dashboards.tuning_dashboard, "GreaterThan(ts"),
        (metrics.counter_rate, "StringEndsWith(metric"),
        (metrics.summary_mean, "StringEndsWith(metric"),
        (metrics.histogram_heatmap, "StringEndsWith(metric"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, job, pushed):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    assert pushed in get_physical_plan(job(session, sample_dir))
