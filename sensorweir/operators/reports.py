"""Parse statistics from producer log and CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

from sensorweir.deployment import MULTI_THREADED_IMPL, SINGLE_THREADED_IMPL
from sensorweir.functions.columns import evaluate_once, is_full_match

LINE_KEYS = ["run_id", "file_name", "line_no"]

# Patterns for the periodic report line of each producer type.
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}"
_COUNT_PATTERN = r"\d{1,18}"
_DECIMAL_PATTERN = r"\d+\.\d+"
_REPORT_PATTERNS = {
    SINGLE_THREADED_IMPL: (
        rf"{_TIMESTAMP_PATTERN} - Sent {_COUNT_PATTERN} messages in {_DECIMAL_PATTERN}s \({_DECIMAL_PATTERN} msg/sec\), "
        rf"errors={_COUNT_PATTERN}, dropped={_COUNT_PATTERN}, avg_delay={_DECIMAL_PATTERN}s"
    ),
    MULTI_THREADED_IMPL: (
        rf"{_TIMESTAMP_PATTERN} - \[[^\]]+\] {_COUNT_PATTERN} msgs / {_DECIMAL_PATTERN}s  rate={_DECIMAL_PATTERN}/s  "
        rf"errors={_COUNT_PATTERN}  dropped={_COUNT_PATTERN}  avg_delay={_DECIMAL_PATTERN}s"
    ),
}
_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS,mmm")

# Both report formats contain these fields in this order.
_REPORT_COLUMNS = {
    "msg_count": "bigint",
    "seconds": "double",
    "rate": "double",
    "error_count": "bigint",
    "dropped_count": "bigint",
    "avg_delay": "double",
}

# Schema and record pattern of the statistics CSV.
_CSV_COLUMNS = {
    "elapsed_seconds": "double",
    "rate": "double",
    "msg_count": "bigint",
    "error_count": "bigint",
    "dropped_count": "bigint",
    "avg_delay": "double",
}
_CSV_HEADER = ",".join(_CSV_COLUMNS)
_CSV_RECORD_PATTERN = rf"\d+\.\d\d,\d+\.\d\d,{_COUNT_PATTERN},{_COUNT_PATTERN},{_COUNT_PATTERN},\d+\.\d{{4}}"


def parse_report_lines(logs: DataFrame) -> DataFrame:
    """Parse the report lines of both producer types into a common schema in a single pass."""
    text = col("line_text")
    impl = coalesce(
        *[
            when(is_full_match(text, pattern), name)
            for name, pattern in _REPORT_PATTERNS.items()
        ]
    )
    utc_time = concat(
        translate(substring(text, 1, _TIMESTAMP_LENGTH), ",", "."), lit("Z")
    )
    client = regexp_extract(text, r"\[([^\]]+)\]", 1)
    after_client = substring_index(substr(text, lit(_TIMESTAMP_LENGTH + 1)), "]", -1)
    numeric_fields = regexp_extract_all(after_client, lit(r"[\d.]+"), 0)

    reports = (
        logs.withColumn("impl", evaluate_once(impl))
        .withColumn("logged_at", utc_time.try_cast("timestamp"))
        .filter(col("impl").isNotNull() & col("logged_at").isNotNull())
    )
    return reports.withColumn("figures", evaluate_once(numeric_fields)).select(
        *LINE_KEYS,
        "impl",
        when(col("impl") == MULTI_THREADED_IMPL, client).alias("client_id"),
        "logged_at",
        *_cast_fields(col("figures"), _REPORT_COLUMNS),
    )


def parse_csv_records(logs: DataFrame) -> DataFrame:
    """Parse records from statistics CSV files that were written without line breaks.

    A record ends after the four decimal places of its last field. Parsing stops at the first
    malformed or truncated record, since later record boundaries are ambiguous.
    """
    is_stats_csv = col("file_name").endswith(".csv") & col("line_text").startswith(
        _CSV_HEADER
    )
    lines = logs.filter(is_stats_csv).select(*LINE_KEYS, "line_text").distinct()
    body = substr("line_text", lit(len(_CSV_HEADER) + 1))
    contiguous_records = regexp_extract_all(body, lit(rf"\G{_CSV_RECORD_PATTERN}"), 0)
    records = lines.select(
        *LINE_KEYS, posexplode(contiguous_records).alias("index", "record")
    )
    return records.select(
        *LINE_KEYS,
        (col("index") + 1).alias("record_no"),
        *_cast_fields(split("record", ","), _CSV_COLUMNS),
    )


def _cast_fields(fields: Column, column_types: dict[str, str]) -> list[Column]:
    return [
        get(fields, index).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(column_types.items())
    ]
