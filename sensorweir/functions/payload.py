"""Parse, encode and validate message payloads, each expected to be a reading as UTF-8 JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from sensorweir import schemas
from sensorweir.deployment import DEVICE_PREFIX, MAX_BATTERY_LEVEL, MIN_BATTERY_LEVEL
from sensorweir.functions.columns import ColumnOrName, as_column, is_full_match
from sensorweir.functions.timetext import parse_event_timestamp

JSON_TYPES = {
    "device_id": "string",
    "battery_level": "int",
    "motion_detected": "boolean",
    "timestamp": "string",
}
READING_FIELDS = tuple(JSON_TYPES)

# By default, Spark parses a JSON object containing a string over 20 MB as all nulls.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# Matches a single- or double-quoted JSON string, capturing the opening quote and the remainder.
_STRING_PATTERN = r"""(?s)(["'])((?:(?!\1)[^\\]|\\.)*+\1?)"""
_STRING_TAG = "s"


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(as_column(data).cast("string"))


def payload_bytes(payload: ColumnOrName = "msg_value") -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length(payload), lit(0)).cast("bigint")


def parse_payload(
    payload: ColumnOrName,
    schema: str = schemas.READING_SCHEMA,
    skip_mistyped: bool = False,
) -> Column:
    """Parse a JSON payload into a struct, with null for missing or mistyped fields.

    All fields are null if the payload is not a JSON object. Duplicate keys resolve to the last
    value or, with `skip_mistyped`, the last correctly typed value. Spark's parser does the latter,
    so by default the few payloads that may contain duplicate keys are parsed a second time.
    """
    text = as_column(payload).cast("string")
    parsed = from_json(text, schema, UNLIMITED_STRING_OPTIONS)
    field_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    fields_to_check = {
        name: dtype
        for name, dtype in field_types.items()
        if dtype in ("int", "boolean")
    }
    if skip_mistyped or not fields_to_check:
        return parsed

    tagged_schema = ", ".join(
        f"`{_STRING_TAG}{name}` string" for name in fields_to_check
    )
    last_values = from_json(_tag_strings(text), tagged_schema, UNLIMITED_STRING_OPTIONS)
    may_have_duplicate_keys = text.contains("\\u00")
    validated = parsed
    for name, dtype in fields_to_check.items():
        may_have_duplicate_keys |= substring_index(text, name, 2) != text
        value = last_values[_STRING_TAG + name]
        validated = validated.withField(
            name, when(json_type(value) == dtype, value.try_cast(dtype))
        )
    return when(may_have_duplicate_keys, validated).otherwise(parsed)


def parse_tagged_fields(payload: ColumnOrName) -> Column:
    """Map top-level keys to their JSON text, preserving order and duplicate keys.

    Keys and string values are prefixed with a tag to distinguish "5" from 5. Returns null if the
    payload is not a JSON object.
    """
    tagged_json = _tag_strings(as_column(payload).cast("string"))
    return from_json(tagged_json, "map<string,string>", UNLIMITED_STRING_OPTIONS)


def untagged(name: Column) -> Column:
    return substr(name, lit(len(_STRING_TAG) + 1))


def json_type(value: Column) -> Column:
    """Infer the type of a `parse_tagged_fields` value. `int` means a 32-bit integer literal."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.try_cast("int").isNotNull(), "int")
        .otherwise("number")
    )


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_PATTERN, f"$1{_STRING_TAG}$2")


def encode_payload() -> Column:
    """Serialize the current row's reading as UTF-8 JSON bytes."""
    return to_json(struct(*READING_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def is_blank() -> Column:
    """Check whether all reading fields in the current row are null."""
    return (
        col("device_id").isNull()
        & col("battery_level").isNull()
        & col("motion_detected").isNull()
        & col("timestamp").isNull()
    )


def rejection_reason() -> Column:
    """Return the first validation check that the current row fails, or null if it is valid."""
    checks = {
        "unreadable": ~is_blank(),
        "bad_device": is_full_match("device_id", f"{DEVICE_PREFIX}[0-9]+"),
        "bad_battery": col("battery_level").between(
            MIN_BATTERY_LEVEL, MAX_BATTERY_LEVEL
        ),
        "bad_motion": col("motion_detected").isNotNull(),
        "bad_time": parse_event_timestamp("timestamp").isNotNull(),
    }
    return coalesce(
        *[when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()]
    )
