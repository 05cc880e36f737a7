"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorweir import schemas

START = datetime(2024, 11, 3, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after midnight UTC on the day DST ends in Chicago."""
    return START + timedelta(seconds=seconds)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def format_timestamp(seconds: float) -> str:
    return at(seconds).isoformat().replace("+00:00", "Z")


def message(
    offset: int, topic: str = "topic-parq", partition: int = 0, **fields
) -> dict:
    """Build a `messages` row from a valid reading, applying `fields` as payload overrides."""
    reading = {
        "device_id": "iot_device_1",
        "battery_level": 50,
        "motion_detected": True,
        "timestamp": format_timestamp(offset),
    }
    return {
        "msg_value": json.dumps({**reading, **fields}).encode(),
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "ingest_ts": at(offset),
        "timestamp_type": 0,
    }


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_parquet_file(
    folder: Path, schema: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Write `rows` to a new Parquet file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash after the last batch was written to the sink."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples in a canonical order, with timestamps converted to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            raise AssertionError(f"got {actual_row}, expected {expected_row}")
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
