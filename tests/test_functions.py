from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, inline

from sensorweir.functions import clock, labels, numbers, payload, timetext
from tests.support import make_dataframe, collect_sorted_rows, parse_utc


def evaluate_expressions(spark, data_type: str, inputs, *expressions) -> list[tuple]:
    """Evaluate the expressions on the inputs as column `x` and return the results in input order."""
    df = make_dataframe(spark, f"n int, x {data_type}", enumerate(inputs)).select(
        "n", *expressions
    )
    return [row[1:] for row in sorted(collect_sorted_rows(df), key=lambda row: row[0])]


VALID_TIMES = {
    "2024-01-15T12:00:00.250000Z": ("2024-01-15T12:00:00.250", 6),
    "2024-01-01T03:00:00Z": ("2024-01-01T03:00:00", 21),
    " \f2024-01-01 03:00:00Z": ("2024-01-01T03:00:00", 21),
    "2024-01-01T03:00:00Z\r\n": ("2024-01-01T03:00:00", 21),
    "2024-03-10T07:59:59Z": ("2024-03-10T07:59:59", 1),
    "2024-03-10T08:00:00Z": ("2024-03-10T08:00:00", 3),
    "2024-11-03T06:30:00Z": ("2024-11-03T06:30:00", 1),
    "2024-11-03T07:30:00Z": ("2024-11-03T07:30:00", 1),
    "2024-01-15T12:00:00": ("2024-01-15T18:00:00", 12),
    "2024-11-03T01:30:00": ("2024-11-03T06:30:00", 1),
    "2024-03-10 02:30:00.5": ("2024-03-10T08:30:00.500", 3),
    "\t2024-02-29 \n": ("2024-02-29T06:00:00", 0),
    "2024-11-04T03:46:23+05:30": ("2024-11-03T22:16:23", 16),
    "2024-11-02T00:00:00-18:00": ("2024-11-02T18:00:00", 13),
    "1969-12-31T23:59:59.999999Z": ("1969-12-31T23:59:59.999999", 17),
}
INVALID_TIMES = [
    None,
    "",
    "soon",
    "1730160600",
    "10/29/2024 00:38",
    "2024",
    "2024-1-5",
    "2023-02-29",
    "0000-01-01",
    "2024-13-41T22:50:00Z",
    "2024-11-03T24:00:00Z",
    "2024-11-03T23:60:00Z",
    "2024-11-03T23:59:60Z",
    "2024-11-03T12:00Z",
    "2024-11-03Z",
    "2024-11-03T12:00:00.Z",
    "2024-11-03T12:00:00.1234567Z",
    "2024-11-03T12:00:00+18:01",
    "2024-11-03T12:00:00+05:60",
    "2024-11-03T12:00:00+0530",
    "2024-11-03t12:00:00z",
    "2024-11-03T12:00:00 UTC",
    "２０２４-11-03",
]


def time_part_expressions():
    return (
        timetext.parse_event_timestamp("x"),
        timetext.parse_event_date("x"),
        timetext.parse_event_hour("x"),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kathmandu"])
def test_parses_valid_timestamps_in_any_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    assert evaluate_expressions(
        session, "string", VALID_TIMES, *time_part_expressions()
    ) == [
        (parse_utc(instant), date.fromisoformat(text.strip()[:10]), hour)
        for text, (instant, hour) in VALID_TIMES.items()
    ]


def test_invalid_timestamps_parse_to_null(spark):
    results = evaluate_expressions(
        spark, "string", INVALID_TIMES, *time_part_expressions()
    )
    assert dict(zip(INVALID_TIMES, results)) == dict.fromkeys(
        INVALID_TIMES, (None, None, None)
    )


def test_parse_event_date_converts_to_given_time_zone(spark):
    local_date = timetext.parse_event_date("x", "America/Chicago")
    assert evaluate_expressions(
        spark, "string", ["2024-01-01T03:00:00Z"], local_date
    ) == [(date(2023, 12, 31),)]


def test_iso_timestamps_round_trip(spark):
    # The last value's wall-clock time falls in a DST gap in the session time zone.
    timestamps = [
        "2024-11-03T06:30:00.120000Z",
        "1969-12-31T23:59:59.000001Z",
        "2024-10-06T02:10:00Z",
    ]
    round_trip = timetext.format_iso_timestamp(timetext.parse_event_timestamp("x"))
    assert evaluate_expressions(spark, "string", [*timestamps, None], round_trip) == [
        (t,) for t in [*timestamps, None]
    ]


def test_payloads_are_parsed_field_by_field(spark):
    # Synthetic payloads, most of them intentionally malformed.
    all_nulls = (None, None, None, None)
    cases = {
        b'{"device_id":"a","battery_level":5,"motion_detected":true,"timestamp":"t"}': (
            ("a", 5, True, "t")
        ),
        b'{"battery_level":"55","motion_detected":"true","device_id":7}': (
            "7",
            None,
            None,
            None,
        ),
        b'{"battery_level":55.5,"timestamp":false}': (None, None, None, "false"),
        b'{"battery_level":3000000000,"device_id":""}': ("", None, None, None),
        b'{"Battery_Level":1,"relay":{"device_id":"r"}}': all_nulls,
        b"{'device_id':'a','device_id':'b'} and more": ("b", None, None, None),
        b'{"battery_level":5,"battery_level":"x","timestamp":"t"}': (
            None,
            None,
            None,
            "t",
        ),
        b"{'battery_level':'\\'\"','battery_level':7}": (None, 7, None, None),
        b'{"motion_detected":true,"\\u006dotion_detected":"true"}': all_nulls,
        b'{"battery_level":5,"relay":{"battery_level":"x"}}': (None, 5, None, None),
        b'{"battery_level":5,"battery_level":6': all_nulls,
        b'{"device_id":"a\xffb"}': ("a\ufffdb", None, None, None),
        b'{"device_id":"a","battery_level":5': all_nulls,
        b'[{"device_id":"a"}]': all_nulls,
        b"not json": all_nulls,
        b"": all_nulls,
        None: all_nulls,
    }
    fields = inline(array(payload.parse_payload("x")))
    assert evaluate_expressions(spark, "binary", cases, fields) == list(cases.values())


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    inputs = [b"a\xffb", b"\xe5\x80", "倉".encode(), b""]
    expected = [(data.decode(errors="replace"),) for data in inputs]
    assert (
        evaluate_expressions(spark, "binary", inputs, payload.decode_utf8("x"))
        == expected
    )


def test_numbers_are_parsed_strictly(spark):
    cases = {
        "+4": (4.0, 4),
        "\t04\r\n": (4.0, 4),
        "-3": (-3.0, -3),
        ".5": (0.5, None),
        "2.": (2.0, None),
        "1e1": (10.0, None),
        "2147483648": (2147483648.0, None),
        **dict.fromkeys(
            ["5f", "7,5", "nan", "inf", "1e999", "0x10", ".", "", None], (None, None)
        ),
    }
    parsers = numbers.parse_decimal("x"), numbers.parse_integer("x")
    assert evaluate_expressions(spark, "string", cases, *parsers) == list(
        cases.values()
    )


def test_integer_division_is_exact_for_negative_and_large_numbers(spark):
    inputs = [-11, -10, -1, 0, 9, 10, 2**62 + 1]
    quotients = numbers.floor_div("x", 10), numbers.ceil_div("x", 10)
    assert evaluate_expressions(spark, "bigint", inputs, *quotients) == [
        (x // 10, -(-x // 10)) for x in inputs
    ]


def test_decimal_ratio_rounds_half_up(spark):
    ratio = numbers.decimal_ratio("x", 1_000_000_000, 2)
    results = evaluate_expressions(
        spark, "bigint", [1_005_000_000, 1_004_999_999], ratio
    )
    assert results == [(Decimal("1.01"),), (Decimal("1.00"),)]


def test_floor_and_ceil_time_handle_pre_epoch_timestamps(spark):
    boundaries = clock.floor_time("x", clock.MINUTE), clock.ceil_time("x", clock.MINUTE)
    assert evaluate_expressions(
        spark, "timestamp", [parse_utc("1969-12-31T23:59:30")], *boundaries
    ) == [(parse_utc("1969-12-31T23:59:00"), parse_utc("1970-01-01T00:00:00"))]


def test_format_labels_sorts_by_name_and_omits_null_or_empty_values(spark):
    inputs = [
        {"a-b": "1", "a": "x,y", "Z": "3"},
        {"a": "", "b": None, "c": " "},
        {},
        None,
    ]
    results = evaluate_expressions(
        spark, "map<string,string>", inputs, labels.format_labels("x")
    )
    assert results == [("Z=3,a=x,y,a-b=1",), ("c= ",), ("",), ("",)]


def test_label_patterns_match_whole_values(spark):
    inputs = ["kpython", "kafka", None, "ckafka", "kafka\n", "KPYTHON"]
    results = evaluate_expressions(
        spark, "string", inputs, labels.label_matches("x", "(kp.*|kafka)?")
    )
    assert [matched for (matched,) in results] == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
