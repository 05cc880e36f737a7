"""Parse and format the timestamp strings in device readings.

After trimming whitespace, a valid string is a calendar date `YYYY-MM-DD`, either alone or followed
by `T` or a space, `HH:MM:SS`, up to six fractional digits and an optional `Z` or `+HH:MM`.
All functions return null for invalid input instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    octet_length,
    pmod,
    replace,
    substring,
    timestamp_add,
    unix_micros,
    unix_seconds,
    when,
)

from sensorweir.deployment import SITE_TIMEZONE
from sensorweir.functions.clock import HOUR, to_local_date, to_local_hour
from sensorweir.functions.columns import (
    ColumnOrName,
    as_column,
    is_full_match,
    strip_whitespace,
)

MAX_OFFSET = 18 * HOUR

# Checks the format only. The subsequent cast validates the date, time and offset ranges.
_TIMESTAMP_PATTERN = r"\s*(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\s*"
_DATE_LENGTH = len("YYYY-MM-DD")
_OFFSET_LENGTH = len("+HH:MM")


def parse_event_timestamp(text: ColumnOrName, zone: str = SITE_TIMEZONE) -> Column:
    """Parse a timestamp string, interpreting it in `zone` if it has no UTC offset.

    Times in a DST overlap resolve to the earlier instant, and times in a DST gap shift forward by
    one hour.
    """
    trimmed = strip_whitespace(text)
    has_offset = trimmed.endswith("Z") | substring(trimmed, -_OFFSET_LENGTH, 1).isin(
        "+", "-"
    )
    text_with_zone = (
        when(as_column(text).endswith("Z"), as_column(text))
        .when(
            octet_length(trimmed) == _DATE_LENGTH,
            concat(trimmed, lit(f"T00:00:00 {zone}")),
        )
        .when(has_offset, trimmed)
        .otherwise(concat(trimmed, lit(f" {zone}")))
    )
    return when(
        is_full_match(text, _TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp")
    )


def parse_event_date(text: ColumnOrName, zone: str | None = None) -> Column:
    """Return the date as written in the string, or its local date in `zone` if one is given."""
    if zone:
        return to_local_date(parse_event_timestamp(text, zone), zone)
    return when(
        parse_event_timestamp(text).isNotNull(), as_column(text).try_cast("date")
    )


def parse_event_hour(text: ColumnOrName, zone: str = SITE_TIMEZONE) -> Column:
    """Parse a timestamp string and return its local hour in `zone`."""
    return to_local_hour(parse_event_timestamp(text, zone), zone)


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """Format `ts` as ISO 8601 UTC with a `Z` suffix and six fractional digits, omitted if zero."""
    micros = pmod(unix_micros(ts), lit(1_000_000))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_text = timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")
    fraction_text = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        replace(utc_text, lit(" "), lit("T")),
        when(micros > 0, fraction_text).otherwise(""),
        lit("Z"),
    )
