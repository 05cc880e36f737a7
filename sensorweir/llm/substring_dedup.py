"""Exact substring deduplication: remove long repeated substrings using suffix sorting.

A window is a duplicate if and only if its suffix shares a prefix of at least the window length with
an adjacent suffix in sorted order. Suffixes that can match have the same anchor (see `excerpts`),
so they are partitioned by anchor and each task sorts its shards with prefix-free parsing (see
`prefix_free`).

A hash-based prefilter limits how much text is shuffled. Suffixes with a unique anchor cannot match,
and identical excerpts sort identically, so only one representative is sorted. The remaining
excerpts are near duplicates, the repetitive input that prefix-free parsing is designed for. Buckets
with too many distinct excerpts are split again using longer anchors, up to the full window.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sensorweir.llm.batches import (
    byte_view,
    lengths_to_offsets,
    batch_by_size,
    expand_ranges,
    runs,
)
from sensorweir.llm.columns import let, text_bytes
from sensorweir.llm.dataflow import salted_join_groups, materialize
from sensorweir.llm.excerpts import split_into_excerpts
from sensorweir.llm.prefix_free import sort_by_suffix, parse
from sensorweir.operators.joins import lookup_join

# Distinguishes documents even when ids are duplicated. Rows with the same key get the same result.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Identifies a text to search: a document, or an excerpt starting at byte offset `base`. A text is
# `marked` if all its windows are known duplicates and it is kept only for comparison with others.
_TEXT_KEY = [*_DOCUMENT_KEY, "base"]
_MARK_COLUMNS = [*_DOCUMENT_KEY, "start", "windows"]

_MARK_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, windows bigint"
_EXCERPT_SCHEMA = (
    "doc_id bigint, text_hash bigint, base bigint, marked boolean, "
    "start bigint, windows bigint, periodic boolean, anchor bigint, content binary"
)

_SHARD_BYTES = 1 << 20
_COMPARISON_BATCH_BYTES = 1 << 20


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_limit: int = 4096
) -> DataFrame:
    """Remove every byte of `text` covered by a duplicate substring of at least `min_bytes` bytes.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    are found in the original input and never span documents. Adds `removed`, the maximal spans
    (`start`, `end`) as UTF-8 byte offsets, and `kept`, the remaining bytes, which may be split
    mid-character. `bucket_limit` bounds the number of excerpts a task must hold at once and does
    not affect the result.

    Null text is treated as empty, and long texts are searched in full across multiple tasks.
    Duplicate rows count as occurrences, and ids may be null or duplicated. All rows are preserved,
    existing `removed` and `kept` columns are overwritten, and empty input produces no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    key_columns = [
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("doc_id"),
        xxhash64(text_bytes("text")).alias("text_hash"),
    ]
    texts = docs.select(
        *key_columns,
        lit(0).cast("bigint").alias("base"),
        lit(False).alias("marked"),
        text_bytes("text").alias("text"),
    )
    anchor_lengths = sorted(
        {min_bytes - min_bytes // 2, min_bytes - min_bytes // 25, min_bytes}
    )
    marks = _find_duplicate_windows(texts, min_bytes, anchor_lengths, bucket_limit)

    end = (col("start") + col("windows") + min_bytes - 1).alias("end")
    spans = sort_array(collect_set(struct("start", end)))
    spans_by_doc = materialize(
        marks.groupBy(_DOCUMENT_KEY).agg(let(spans, _merge_spans).alias("removed"))
    )

    keyed_docs = docs.drop("removed", "kept").select(
        *key_columns, struct("*").alias("row")
    )
    removed = coalesce("removed", array())
    return lookup_join(keyed_docs, spans_by_doc, _DOCUMENT_KEY, "left").select(
        "row.*",
        removed.alias("removed"),
        _remove_spans(text_bytes(col("row")["text"]), removed).alias("kept"),
    )


def _find_duplicate_windows(
    texts: DataFrame,
    window_bytes: int,
    anchor_lengths: Sequence[int],
    bucket_limit: int,
) -> DataFrame:
    """Return runs of duplicate windows as `_MARK_SCHEMA` rows, excluding already `marked` texts."""
    anchor_bytes, *longer_anchor_lengths = anchor_lengths
    split_texts = partial(
        _iter_excerpt_batches, window_bytes=window_bytes, anchor_bytes=anchor_bytes
    )
    marks, distinct_excerpts = _deduplicate_excerpts(
        _filter_shared_anchors(
            materialize(texts.mapInArrow(split_texts, _EXCERPT_SCHEMA))
        )
    )
    buckets = _find_anchor_buckets(distinct_excerpts, having=bool_or(~col("marked")))
    candidates = _with_excerpt_text(
        salted_join_groups(distinct_excerpts, buckets, "anchor"), texts, window_bytes
    )

    is_oversized = col("size") > bucket_limit
    if longer_anchor_lengths and not buckets.filter(is_oversized).isEmpty():
        candidates = materialize(candidates)
        skewed_texts = candidates.filter(is_oversized).select(texts.columns)
        marks = marks.union(
            _find_duplicate_windows(
                skewed_texts, window_bytes, longer_anchor_lengths, bucket_limit
            )
        )
        candidates = candidates.filter(~is_oversized)

    members = collect_set(struct(*texts.columns)).alias("members")
    bucket_members = candidates.groupBy("anchor").agg(members).select("members")
    return marks.union(
        bucket_members.mapInArrow(
            partial(_iter_mark_batches, window_bytes=window_bytes), _MARK_SCHEMA
        )
    )


def _find_anchor_buckets(
    excerpts: DataFrame, having: Column | bool = True
) -> DataFrame:
    """Return each repeated `anchor` that satisfies `having`, with its excerpt count as `size`."""
    is_repeated = (count("*") > 1) | bool_or("periodic")
    sizes = excerpts.groupBy("anchor").agg(
        when(is_repeated & having, count("*")).alias("size")
    )
    return materialize(sizes.dropna())


def _filter_shared_anchors(excerpts: DataFrame) -> DataFrame:
    return materialize(
        salted_join_groups(excerpts, _find_anchor_buckets(excerpts), "anchor").drop(
            "size"
        )
    )


def _deduplicate_excerpts(excerpts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return `_MARK_SCHEMA` rows for unmarked duplicate excerpts, and one excerpt per `content`."""
    size = count("*").alias("size")
    first = F.min(struct(*excerpts.drop("content").columns)).alias("first")
    content_groups = materialize(excerpts.groupBy("content").agg(size, first))
    is_duplicate = col("size") > 1
    duplicates = salted_join_groups(
        excerpts, content_groups.filter(is_duplicate).drop("first"), "content"
    )
    distinct_excerpts = content_groups.select("first.*", "size").withColumn(
        "marked", col("marked") | is_duplicate
    )
    return duplicates.filter(~col("marked")).select(
        _MARK_COLUMNS
    ), distinct_excerpts.drop("size")


def _iter_excerpt_batches(
    texts: Iterator[pa.RecordBatch], window_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        text_metadata = batch.drop_columns("text")
        output_batches = []
        for excerpts in split_into_excerpts(batch["text"], window_bytes, anchor_bytes):
            columns = excerpts._asdict()
            metadata = text_metadata.take(columns.pop("text"))
            columns["start"] = columns["start"] + metadata["base"].to_numpy()
            columns["content"] = pa.array(columns["content"], pa.binary())
            output_batches.append(
                pa.record_batch(
                    {**dict(zip(metadata.column_names, metadata)), **columns}
                )
            )
        if output_batches:
            yield pa.concat_batches(output_batches)


def _with_excerpt_text(
    excerpts: DataFrame, texts: DataFrame, window_bytes: int
) -> DataFrame:
    """Extract each excerpt into its own text row, keeping its bucket's `anchor` and `size`."""
    fields = struct("anchor", "size", "start", "windows", "marked")
    excerpts_by_text = excerpts.groupBy(_TEXT_KEY).agg(
        collect_list(fields).alias("wanted")
    )

    def extract_excerpts(data: Column) -> Column:
        def with_text(excerpt: Column) -> Column:
            start = excerpt["start"] - col("base")
            length = excerpt["windows"] + window_bytes - 1
            return excerpt.withField("text", _slice_bytes(data, start, length))

        return transform("wanted", with_text)

    extracted = texts.join(excerpts_by_text, _TEXT_KEY).select(
        *_DOCUMENT_KEY, inline(let(col("text"), extract_excerpts))
    )
    return extracted.withColumnRenamed("start", "base").drop("windows")


def _iter_mark_batches(
    buckets: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole buckets into shards and yield each shard's duplicate runs (`_MARK_SCHEMA`)."""
    for (members,) in (batch.columns for batch in buckets):
        _, offsets = byte_view(members.flatten().field("text"))
        bucket_bytes = np.diff(
            offsets[lengths_to_offsets(members.value_lengths().to_numpy())]
        )
        for shard_slice in batch_by_size(bucket_bytes, _SHARD_BYTES):
            shard = members[shard_slice].flatten()
            data, offsets = byte_view(shard.field("text"))
            starts, ends = runs(
                _is_duplicate_window(data, offsets, window_bytes), offsets
            )
            text_indices = offsets.searchsorted(starts, "right") - 1
            marks = {
                name: shard.field(name).take(text_indices) for name in _DOCUMENT_KEY
            }
            marks["start"] = (
                shard.field("base").to_numpy()[text_indices]
                + starts
                - offsets[text_indices]
            )
            marks["windows"] = ends - starts
            is_marked = shard.field("marked").to_numpy(zero_copy_only=False)
            yield pa.record_batch(marks).filter(~is_marked[text_indices])


def _is_duplicate_window(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return a mask of the shard offsets whose window equals an adjacent one in suffix order."""
    starts = expand_ranges(offsets[:-1], np.diff(offsets) - window_bytes + 1)
    sorted_starts = sort_by_suffix(parse(data, offsets), starts)
    windows = sliding_window_view(data, window_bytes)
    is_duplicate = np.zeros(len(data), bool)
    batch_size = _COMPARISON_BATCH_BYTES // window_bytes + 1
    for batch_start in range(0, len(sorted_starts), batch_size):
        positions = sorted_starts[batch_start : batch_start + batch_size + 1]
        batch_windows = windows[positions]
        is_equal = (batch_windows[1:] == batch_windows[:-1]).all(axis=1)
        is_duplicate[positions[1:][is_equal]] = is_duplicate[
            positions[:-1][is_equal]
        ] = True
    return is_duplicate


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    return zip_with(
        F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span)),
        F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1))),
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining_bytes(data: Column) -> Column:
        # array_join only accepts strings. Casting to string and back preserves every byte.
        segments = zip_with(
            array_prepend(spans["end"], lit(0).cast("bigint")),
            array_append(spans["start"], F.length(data).cast("bigint")),
            lambda start, end: _slice_bytes(data, start, end - start).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    return let(text, concat_remaining_bytes)


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return substring(data, (start + 1).cast("int"), length.cast("int"))
