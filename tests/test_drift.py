"""The payloads here are synthetic, and most are intentionally malformed."""

from sensorweir.operators.drift import detect_schema_drift
from tests.support import at, make_dataframe, message, collect_sorted_rows


def detect_drift(spark, *payloads: bytes | None):
    rows = [
        {**message(offset), "msg_value": value} for offset, value in enumerate(payloads)
    ]
    return detect_schema_drift(make_dataframe(spark, "messages", rows)).drop("topic")


def test_infers_top_level_field_types_from_lenient_json(spark):
    payload = (
        b"""{'a': "5", "b": -2147483648, "c": 2147483648, "d": 5.0, "e": 1e2, "f": false,"""
        b""" "g": {"x": 1, "x": "}"}, "h": ["'"], "i": null, "": '"{', "j": 1, "\\u006a": "true","""
        b""" "device_id": "a", "Timestamp": "", "battery_level": "55"} it's over"""
    )
    fields_by_type = {
        "string": ["a", "", "j", "device_id", "Timestamp", "battery_level"],
        "int": ["b"],
        "number": ["c", "d", "e"],
        "boolean": ["f"],
        "object": ["g"],
        "array": ["h"],
        "null": ["i"],
        "missing": ["motion_detected", "timestamp"],
    }
    assert collect_sorted_rows(
        detect_drift(spark, payload).select("field", "json_type", "expected")
    ) == collect_sorted_rows(
        (name, json_type, name == "device_id")
        for json_type, names in fields_by_type.items()
        for name in names
    )


def test_malformed_and_non_object_payloads_are_unreadable(spark):
    valid_json = b'{"a": "b", "c": {"d": [1]}, "e": 12}'
    invalid_payloads = [
        None,
        b"[" + valid_json + b"]",
        b"5",
        b'"a"',
        b"null",
        b'{"a": b}',
        b'{"a": 1,}',
    ]
    invalid_payloads += [
        b'{"a": "\\x", "b": 1}',
        b'{"a": [1 2], "b": 1}',
        b'{"a": "\n"}',
    ]
    invalid_payloads += [valid_json[:size] for size in range(len(valid_json))]
    count = len(invalid_payloads)
    drift_rows = collect_sorted_rows(detect_drift(spark, *invalid_payloads, b"{}"))
    share = count / (count + 1)
    assert drift_rows[-1] == (
        None,
        "unreadable",
        False,
        count,
        share,
        at(0),
        at(count - 1),
    )
    assert [row[1:4] for row in drift_rows[:-1]] == [("missing", False, 1)] * 4
