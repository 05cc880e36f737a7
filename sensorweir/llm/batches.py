"""Vectorized helpers for processing an Arrow batch of texts within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 1 << 20


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to `max_bytes`. An oversized text gets its own slice."""
    return (
        texts[batch_slice]
        for batch_slice in batch_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def runs(mask: np.ndarray, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split before each boundary."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges from `data`. The ranges must be sorted and non-overlapping."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    gaps_and_ranges = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )
    return gaps_and_ranges.take(np.arange(1, len(offsets), 2))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into a flat array of indices, preserving range order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between each pair of consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def count_covering_ranges(
    size: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the ranges that cover each of `size` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def records(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
