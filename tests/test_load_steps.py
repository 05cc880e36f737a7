import random
from collections import Counter, defaultdict
from datetime import datetime, timezone
from fractions import Fraction
from itertools import accumulate

import pytest

from sensorweir.operators.load_steps import detect_load_segments
from sensorweir.plans.producers import detect_load_steps
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)


def split(start, counts):
    """Run binary segmentation, evaluating every candidate split point with exact arithmetic."""
    size, total = len(counts), sum(counts)
    prefix_sums = [0, *accumulate(counts)]

    def squared_error_reduction(index):
        left_sum = prefix_sums[index]
        right_sum = total - prefix_sums[index]
        return (
            Fraction(left_sum**2, index)
            + Fraction(right_sum**2, size - index)
            - Fraction(total**2, size)
        )

    best_split = max(range(10, size - 9), key=squared_error_reduction, default=None)
    if best_split is None or squared_error_reduction(best_split) <= Fraction(
        20 * total, size
    ):
        return [
            (datetime.fromtimestamp(start, timezone.utc), size, total, total / size)
        ]
    return split(start, counts[:best_split]) + split(
        start + best_split, counts[best_split:]
    )


def expected_steps(run_seconds):
    counts_by_run = defaultdict(Counter)
    for run_id, second in run_seconds:
        counts_by_run[run_id][second] += 1
    for run_id, counts in counts_by_run.items():
        seconds = sorted(counts)
        gaps = [(a, b) for a, b in zip(seconds, seconds[1:]) if b - a - 1 > 60]
        starts = [seconds[0], *(b for _, b in gaps)]
        ends = [*(a for a, _ in gaps), seconds[-1]]
        for start, end in zip(starts, ends):
            for segment in split(
                start, [counts[second] for second in range(start, end + 1)]
            ):
                yield run_id, *segment


@pytest.mark.parametrize("seconds_per_task", [10_000, 50])
def test_segments_match_exhaustive_search_regardless_of_task_size(
    spark, seconds_per_task
):
    rng = random.Random(2)
    load_profiles = [
        [rng.randint(rate - 2, rate + 2) for rate in (3, 10, 20, 5) for _ in range(45)],
        [2] * 30 + [12] * 30 + [2] * 30,
        [9] * 15 + [0] * 60 + [9] * 15 + [0] * 61 + [9] * 15,
        [30] * 10 + [0] * 55 + [40] * 10,
        [4] * 170,
        [1] * 10 + [50] * 9,
        [1],
    ]
    sends = [
        (run_id, second)
        for run_id, counts in enumerate(load_profiles)
        for second, count in enumerate(counts)
        for _ in range(count)
    ]
    sends_df = make_dataframe(
        spark, "run_id bigint, ts timestamp", [(r, at(s + 0.999)) for r, s in sends]
    )
    assert_same_rows(
        detect_load_segments(sends_df, seconds_per_task=seconds_per_task),
        expected_steps(
            (run_id, int(START.timestamp()) + second) for run_id, second in sends
        ),
    )


def test_segments_match_exhaustive_search_on_sample_runs(spark, sample_dir):
    sends = collect_sorted_rows(
        run_sql(sample_dir, "SELECT run_id, epoch_us(ts) // 1000000 FROM sends")
    )
    assert_same_rows(detect_load_steps(spark, sample_dir), expected_steps(sends))
