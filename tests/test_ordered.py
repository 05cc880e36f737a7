"""Tests that chunked window operations match standard windows regardless of chunk boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from sensorweir.functions.clock import SECOND, micros_between
from sensorweir.operators import joins, ordered
from sensorweir.operators.ordered import Ordering
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)


def reference_window():
    return Window.partitionBy("key").orderBy("ts")


@pytest.fixture(scope="module")
def points():
    rng = random.Random(3)
    return [
        (
            key,
            at(second),
            rng.choice([None, None, rng.randrange(100)]),
            rng.random() < 0.75,
        )
        for key, count in [("hot", 300), ("sparse", 12), ("single", 1), (None, 40)]
        for second in sorted(rng.sample(range(-200, 200), count))
    ]


@pytest.fixture(scope="module")
def rows(spark, points):
    return make_dataframe(
        spark, "key string, ts timestamp, value bigint, state boolean", points
    )


@pytest.fixture(params=[1, 13, 100_000], ids="span_{}".format)
def ordering(request, spark):
    return Ordering.by_time(["key"], "ts", request.param * SECOND)


def test_lead_and_lag(rows, ordering):
    actual_df = ordered.with_lag(
        ordered.with_lead(rows, ordering, a="value"), ordering, b="ts"
    )
    expected_df = rows.select(
        "*", lead("value").over(reference_window()), lag("ts").over(reference_window())
    )
    assert_same_rows(actual_df, expected_df)


def test_running_aggregate(rows, ordering):
    actual_df = ordered.with_running_aggregate(rows, ordering, F.sum, total="value")
    assert_same_rows(
        actual_df, rows.select("*", F.sum("value").over(reference_window()))
    )


def test_group_aggregate(rows, ordering):
    actual_df = ordered.with_group_aggregate(
        rows, ordering, F.max, source=rows, top="value"
    )
    assert_same_rows(
        actual_df, rows.select("*", F.max("value").over(Window.partitionBy("key")))
    )


def test_forward_fill(rows, ordering):
    expected_df = rows.withColumn(
        "value", last("value", ignorenulls=True).over(reference_window())
    )
    assert_same_rows(ordered.forward_fill(rows, ordering, ["value"]), expected_df)


@pytest.mark.parametrize("seconds", [-20, -1, 2])
def test_neighbour_within_time_tolerance(rows, seconds):
    neighbour_ts = lead("ts", 1 if seconds > 0 else -1).over(reference_window())
    within_tolerance = (
        F.abs(micros_between("ts", neighbour_ts)) <= abs(seconds) * 1_000_000
    )
    assert_same_rows(
        ordered.with_neighbour_within(
            rows, ["key"], "ts", seconds * SECOND, other="ts"
        ),
        rows.select("*", when(within_tolerance, neighbour_ts)),
    )


@pytest.mark.parametrize("max_gap", [None, 2 * SECOND])
def test_runs_group_consecutive_equal_states(rows, points, ordering, max_gap):
    expected = []
    for key, key_points in groupby(points, key=lambda point: point[0]):
        run = None
        for _, ts, _, state in key_points:
            if (
                run
                and run["state"] == state
                and (not max_gap or ts - run["last"] <= max_gap)
            ):
                run.update(last=ts, size=run["size"] + 1)
                continue
            if run:
                run["next"] = ts
            run = {
                "key": key,
                "state": state,
                "first": ts,
                "last": ts,
                "next": None,
                "size": 1,
            }
            expected.append(run)
    input_df = rows.withColumn("size", lit(1))
    actual_df = ordered.runs(input_df, ordering, "state", {"size": F.sum}, max_gap)
    assert_same_rows(actual_df, [tuple(run.values()) for run in expected])


def test_row_numbers_continue_across_partitions(spark, points):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_dataframe(
        session, "key string, ts timestamp, value bigint, state boolean", points
    )
    order_by = [desc("value"), "ts"]
    assert_same_rows(
        ordered.with_row_number(df, ["key"], order_by, "number"),
        df.select("*", row_number().over(Window.partitionBy("key").orderBy(*order_by))),
    )


def test_hot_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(20_000).withColumn("key", lit("hot"))
    lead_df = ordered.with_lead(
        skewed_df, Ordering.by_number(["key"], "id", 100), following="id"
    )
    partition_counts = lead_df.groupBy(spark_partition_id()).agg(F.count("following"))
    assert max(count for _, count in collect_sorted_rows(partition_counts)) < 5_000


def test_range_totals_count_each_point_once(spark):
    rng = random.Random(5)
    positions = [*range(-20, 300), *rng.sample(range(10**6), 100), 2**40, 2**61]
    bounds = [
        (-7, 2**62),
        (16, 32),
        (15, 33),
        (17, 19),
        (5, 5),
        (9, 2),
        (0, 256),
        (2**40, 2**61),
    ]
    bounds += [tuple(sorted(rng.sample(positions, 2))) for _ in range(40)]
    points_df = make_dataframe(
        spark, "key int, at bigint, n bigint", [(1, p, 1) for p in positions]
    )
    ranges_df = make_dataframe(
        spark,
        "id int, key int, range_start bigint, range_end bigint",
        [(range_id, 1, *pair) for range_id, pair in enumerate(bounds)],
    )
    partial_totals_df = joins.join_range_totals(
        ranges_df, points_df, ["key"], "at", {"n": F.sum}
    )
    expected_counts = [
        sum(start <= p < end for p in positions) for start, end in bounds
    ]
    assert_same_rows(
        partial_totals_df.groupBy("id").sum("n"),
        [row for row in enumerate(expected_counts) if row[1]],
    )


def test_lookup_join_broadcasts_small_tables_and_salts_large_ones(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(16_000, numPartitions=16).select(lit(7).alias("key"))
    lookup_df = session.range(50).select(
        col("id").alias("key"), col("id").alias("found")
    )
    assert "Broadcast" in get_physical_plan(
        joins.lookup_join(skewed_df, lookup_df, ["key"])
    )

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10)
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_counts = [
        count
        for _, count in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_counts) == 16_000
    assert max(partition_counts) < 8_000


@pytest.mark.parametrize("count", [0, 3, 2000])
def test_pruning_predicate_keeps_all_requested_keys(spark, count):
    keys_df = spark.range(100, 100 + 2 * count, 2)
    filtered_df = spark.range(10_000).filter(
        joins.build_pruning_predicate(keys_df, "id")
    )
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() <= 2 * count
