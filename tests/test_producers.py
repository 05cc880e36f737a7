"""Tests for producer operators using small cases with hand-computed results."""

from sensorweir.operators import reports, sends, settings, tuning
from tests.awkward_tables import CSV_HEADER
from tests.support import assert_same_rows, at, make_dataframe, collect_sorted_rows


def make_sends_df(spark, *rows: dict):
    defaults = {"run_id": 1, "topic": "t", "impl": "ckafka", "seq": 0}
    return make_dataframe(spark, "sends", [{**defaults, **row} for row in rows])


def test_duplicate_sends_are_preserved_with_one_nonzero_gap(spark):
    sends_df = make_sends_df(
        spark, *[{"ts": at(1)}] * 20_001, {"ts": at(0)}, {"ts": at(3)}
    )
    assert_same_rows(
        sends.arrival_gaps(sends_df).groupBy("elapsed_us", "gap_us").count(),
        [
            (0, 10**6, 1),
            (10**6, 0, 20_000),
            (10**6, 2 * 10**6, 1),
            (3 * 10**6, None, 1),
        ],
    )


def test_deduplication_breaks_ties_with_false_first_and_nulls_last(spark):
    attempts = make_sends_df(
        spark,
        {"ts": at(0), "is_error": None, "delay_us": 1},
        {"ts": at(0), "is_error": True, "delay_us": None},
        {"ts": at(0), "is_error": True, "delay_us": 9},
        {"ts": at(1), "is_error": False, "delay_us": 0},
    )
    deduplicated_df = sends.deduplicate_attempts(attempts).select(
        "is_error", "delay_us", "copies"
    )
    assert collect_sorted_rows(deduplicated_df) == [(True, 9, 4)]


def test_each_setting_keeps_its_last_valid_value(spark):
    raw_values = [("abc", None), ("-3", "4"), (None, "2.5"), ("1e1", "-1")]
    changes = [
        (change_id, 1, at(change_id // 2), *values)
        for change_id, values in enumerate(raw_values)
    ]
    history = settings.effective_settings(
        make_dataframe(spark, "setting_changes", changes)
    )
    assert collect_sorted_rows(history.drop("run_id", "valid_from")) == [
        (0, at(0), 5.0, 2),
        (1, at(1), 0.0, 4),
        (2, at(1), 0.0, 4),
        (3, None, 10.0, 0),
    ]


def test_measurement_window_bounds_are_inclusive(spark):
    attempts = [{"ts": at(s), "is_error": True} for s in (7, 36.999999, 37, 47)]
    attempts += [{"run_id": 2, "ts": at(s)} for s in (0, 30)]
    runs = [{"run_id": run_id, "impl": "ckafka", "acks": "1"} for run_id in (1, 2)]
    result = tuning.compare_runs(
        make_sends_df(spark, *attempts), make_dataframe(spark, "producer_runs", runs)
    )
    assert collect_sorted_rows(result) == [
        ("ckafka", "all", "zstd", True, 10, 131072, 1, 2, 2, 10.0, 0.2, 0.2)
    ]


def test_long_statistics_line_is_parsed_up_to_last_complete_record(spark):
    # Synthetic statistics file with a truncated final record.
    text = CSV_HEADER + "10.05,5.17,52,0,0,0.1987" * 50_000 + "20.33,4.96,51,1,1,0.20"
    records = reports.parse_csv_records(
        make_dataframe(spark, "producer_logs", [(1, "a.csv", 1, text)])
    )
    assert collect_sorted_rows(
        records.groupBy("elapsed_seconds", "avg_delay").max("record_no")
    ) == [(10.05, 0.1987, 50_000)]
