import random

import pytest
from pyspark.sql.functions import lit

from sensorweir.functions.clock import SECOND
from sensorweir.operators.chained_windows import aggregate_chained_windows
from tests.support import assert_same_rows, at, make_dataframe

WINDOW_LENGTH = 10 * SECOND


def compute_windows_sequentially(timestamps):
    """Yield reference windows by simulating a producer that checks elapsed time after each send."""
    window_start, count = min(timestamps), 0
    for ts in sorted(set(timestamps)):
        count += timestamps.count(ts)
        if ts - window_start >= WINDOW_LENGTH:
            yield window_start, ts, count
            window_start, count = ts, 0


def generate_timestamps(rng, count, gaps):
    seconds = -3000.0
    return [at(seconds := seconds + rng.choice(gaps)) for _ in range(count)]


@pytest.mark.parametrize("rows_per_walk", [10_000, 150, 8])
def test_windows_are_independent_of_chunk_size(spark, rows_per_walk):
    rng = random.Random(rows_per_walk)
    timestamps_by_key = {
        "random": generate_timestamps(rng, 1500, [0, 0.3, 1, 2.5, 7, 10]),
        "regular": generate_timestamps(rng, 900, [2]),
        "with pauses": generate_timestamps(rng, 400, [1] * 20 + [315, 20_000]),
        "never closed": [at(318), at(321), at(327.999999)],
        "single": [at(0)],
        None: generate_timestamps(rng, 50, [9.999999, 10, 10.000001]),
    }
    rows = [
        (key, ts) for key, timestamps in timestamps_by_key.items() for ts in timestamps
    ]
    rng.shuffle(rows)
    events_df = make_dataframe(spark, "key string, ts timestamp", rows)
    windows_df = aggregate_chained_windows(
        events_df, ["key"], WINDOW_LENGTH, {"n": lit(1)}, rows_per_walk
    )
    assert_same_rows(
        windows_df,
        [
            (key, *window)
            for key, timestamps in timestamps_by_key.items()
            for window in compute_windows_sequentially(timestamps)
        ],
    )
