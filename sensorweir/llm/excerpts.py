"""Split texts into excerpts so that identical windows always share a grouping key.

A window's anchor (minimizer) is the substring starting at its minimum rolling hash. Identical
windows have identical anchors regardless of position. Adjacent windows usually share an anchor, and
an excerpt is the text covered by one such run of windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sensorweir.llm.batches import byte_view, mark_run_starts, iter_text_slices
from sensorweir.llm.prefix_free import rolling_hashes

_WINDOW_BATCH_SIZE = 1 << 17
_HASHED_BYTES = 16


class Excerpts(NamedTuple):
    """Per-excerpt text index, start offset, window count, and anchor and content hashes.

    An excerpt is `periodic` if its anchor repeats. Only then can it contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray
    anchor: np.ndarray
    content: list[bytes]


def split_into_excerpts(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> Iterator[Excerpts]:
    """Yield excerpts covering every window exactly once. Identical texts are split identically."""
    base_text_idx = 0
    for text_slice in iter_text_slices(texts, _WINDOW_BATCH_SIZE):
        data, offsets = byte_view(text_slice)
        for block_start in range(0, len(data) - window_bytes + 1, _WINDOW_BATCH_SIZE):
            block = data[
                block_start : block_start + _WINDOW_BATCH_SIZE + window_bytes - 1
            ]
            excerpts = _split_block(
                block, offsets - block_start, window_bytes, anchor_bytes
            )
            yield excerpts._replace(text=excerpts.text + base_text_idx)
        base_text_idx += len(text_slice)


def _split_block(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Excerpts:
    anchor_positions = _find_anchor_positions(data, window_bytes, anchor_bytes)
    is_start = mark_run_starts(anchor_positions)
    is_start[offsets[(offsets >= 0) & (offsets < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    text_idx = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(is_start)), offsets[text_idx + 1] - window_bytes + 1
    )
    starts, ends, text_idx = (
        column[starts < ends] for column in (starts, ends, text_idx)
    )

    raw = data.tobytes()
    anchors = [
        xxh3_64_intdigest(raw[pos : pos + anchor_bytes])
        for pos in anchor_positions[starts].tolist()
    ]
    anchors = np.array(anchors, np.uint64).view(np.int64)

    # Periodic text repeats the same anchor every period. Merge those runs, up to a length limit.
    relative_starts = starts - offsets[text_idx]
    is_first_run = (
        mark_run_starts(anchors)
        | mark_run_starts(text_idx)
        | mark_run_starts(relative_starts // window_bytes)
    )
    is_last_run = np.roll(is_first_run, -1)
    starts, ends, periodic = (
        starts[is_first_run],
        ends[is_last_run],
        ~is_last_run[is_first_run],
    )
    spans = zip(starts.tolist(), (ends + window_bytes - 1).tolist())
    content_hashes = [xxh3_128_digest(raw[start:end]) for start, end in spans]
    return Excerpts(
        text_idx[is_first_run],
        relative_starts[is_first_run],
        ends - starts,
        periodic,
        anchors[is_first_run],
        content_hashes,
    )


def _find_anchor_positions(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return each window's leftmost minimum-hash position among those where an anchor fits."""
    hashed_bytes = min(_HASHED_BYTES, 1 << anchor_bytes.bit_length() - 1)
    n_positions = len(data) - anchor_bytes + 1
    n_candidates = window_bytes - anchor_bytes + 1
    pairs = np.empty((n_positions, 2), "<u4")
    pairs[:, 0], pairs[:, 1] = (
        np.arange(n_positions),
        rolling_hashes(data, hashed_bytes)[:n_positions],
    )

    rolling_min = pairs.view("<i8").ravel()
    n_compared = 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_compared = n_compared + step
    return rolling_min.astype(np.int32)
