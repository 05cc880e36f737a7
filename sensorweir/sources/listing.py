"""List a directory tree on the executors, as a DataFrame with `schemas.LISTING_SCHEMA`.

Spark's file sources skip files that an audit needs: empty files, names that start with `_` or
`.`, and uncommitted streaming output. This listing includes them all. The root is resolved through
Hadoop, as it is for writers. Executors then read it through PyArrow filesystems, using their own
object store credentials, and fail if they cannot access it.
"""

import io
import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, timestamp_micros

from sensorweir import filesystem, schemas
from sensorweir.session import task_slots
from sensorweir.sinks.file_table import empty_dataframe
from sensorweir.sinks.object_store import get_endpoint, uses_path_style

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Deep enough to list each date partition under an output root in its own task.
_PARALLEL_LISTING_LEVELS = 2
# Only offset logs and commit logs are opened; data files never are.
_LOG_FILE_PATTERN = r"/(offsets|_spark_metadata)/[0-9]+(\.compact)?$"
_LOG_CHUNK_BYTES = 4 << 20
_URI_PATTERN = re.compile(r"(?s)([^:]+):(?://([^/]*))?(.*?)/?")

_ENTRY_SCHEMA = (
    "file_path string, size_bytes bigint, modified_us bigint, is_folder boolean"
)
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_us": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root` recursively, omitting the URI scheme from their paths.

    Returns no rows if `root` is missing. A large commit log is split by lines across several rows.
    """
    if not filesystem.exists(spark, root):
        return empty_dataframe(spark, schemas.LISTING_SCHEMA)
    arrow_fs, resolved_root = _open_filesystem(
        spark, filesystem.resolve_path(spark, root)
    )
    num_partitions = task_slots(spark)
    entries = spark.range(1).select(
        lit(resolved_root).alias("file_path"),
        lit(None).cast("bigint").alias("size_bytes"),
        lit(None).cast("bigint").alias("modified_us"),
        lit(True).alias("is_folder"),
    )
    for level in range(_PARALLEL_LISTING_LEVELS + 1):
        expand_level = partial(_expand_directories, arrow_fs, level)
        entries = entries.mapInArrow(expand_level, _ENTRY_SCHEMA).repartition(
            num_partitions, "file_path"
        )
    file_entries = entries.filter(~col("is_folder")).select(
        "file_path", "size_bytes", timestamp_micros("modified_us").alias("modified_at")
    )
    _, qualified_root = _split_uri(filesystem.qualify_path(spark, root))
    rebased_path = concat(
        lit(qualified_root), substr("file_path", lit(len(resolved_root) + 1))
    )
    listing = file_entries.mapInArrow(
        partial(_add_log_texts, arrow_fs), schemas.LISTING_SCHEMA
    )
    return listing.withColumn("file_path", rebased_path)


def scheme_prefix(spark: SparkSession, root: str) -> str:
    """Return the URI prefix of `root` that commit logs include and `list_files` omits."""
    return _split_uri(filesystem.qualify_path(spark, root))[0]


def _split_uri(uri: str) -> tuple[str, str]:
    """Split a URI into scheme prefix and path. A bucket goes in the path, a host in the prefix."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups("")
    return ("s3a://", host + path) if scheme == "s3a" else (f"{scheme}://{host}", path)


def _open_filesystem(spark: SparkSession, uri: str) -> tuple[fs.FileSystem, str]:
    prefix, path = _split_uri(uri)
    if prefix != "s3a://":
        return fs.FileSystem.from_uri(f"{prefix}/")[0], path
    s3_fs = fs.S3FileSystem(
        endpoint_override=get_endpoint(spark, uri),
        force_virtual_addressing=not uses_path_style(spark, uri),
    )
    return s3_fs, path


def _expand_directories(
    files: fs.FileSystem, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace directories with their contents and pass files through. Only the root must exist."""
    recursive = level == _PARALLEL_LISTING_LEVELS
    for batch in batches:
        entries = batch.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [e for e in entries if not e["is_folder"]], _ARROW_ENTRY_SCHEMA
        )
        for directory in (e["file_path"] for e in entries if e["is_folder"]):
            selector = fs.FileSelector(
                directory, allow_not_found=level > 0, recursive=recursive
            )
            children = [
                _file_info_to_entry(info) for info in files.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(children, _ARROW_ENTRY_SCHEMA)


def _file_info_to_entry(info: fs.FileInfo) -> dict:
    return {
        "file_path": info.path,
        "size_bytes": info.size,
        "modified_us": info.mtime_ns // 1000 if info.is_file else None,
        "is_folder": not info.is_file,
    }


def _add_log_texts(
    files: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_log = pc.match_substring_regex(batch["file_path"], _LOG_FILE_PATTERN)
        non_logs = batch.filter(pc.invert(is_log))
        logs = batch.filter(is_log)
        yield non_logs.append_column("file_text", pa.nulls(len(non_logs), pa.string()))
        for index, path in enumerate(logs["file_path"].to_pylist()):
            for text in _read_log_chunks(files, path):
                yield logs.slice(index, 1).append_column(
                    "file_text", pa.array([text], pa.string())
                )


def _read_log_chunks(files: fs.FileSystem, path: str) -> Iterator[str | None]:
    """Yield an offset log in full, or a commit log (which may list every file) in line chunks."""
    size_hint = (
        _LOG_CHUNK_BYTES if path.rpartition("/")[0].endswith("/_spark_metadata") else -1
    )
    try:
        with io.BufferedReader(files.open_input_stream(path)) as stream:
            while True:
                yield b"".join(stream.readlines(size_hint)).decode(errors="replace")
                if not stream.peek():
                    return
    except FileNotFoundError:
        # A running query can delete expired log files at any time.
        yield None
