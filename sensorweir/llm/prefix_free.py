"""Suffix sorting for repetitive text, using prefix-free parsing (Boucher et al., 2019).

A rolling hash marks some short windows as triggers, and a phrase runs from one trigger through the
next. Repeats parse into the same phrases, so the dictionary of distinct phrases is small. No phrase
suffix that is longer than a trigger is a prefix of another. Two suffixes of the text are therefore
ordered by the suffix array of the dictionary, with ties broken by the suffix array of the parse.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorweir.llm.batches import (
    byte_view,
    lengths_to_offsets,
    expand_ranges,
    extract_substrings,
)
from sensorweir.llm.suffix_arrays import compute_suffix_ranks

_HASH_BASE = 0x9E3779B1
# Number of bytes that fit in 63 bits at 9 bits each. The extra bit distinguishes a byte from the
# end-of-phrase sentinel.
_PACKED_BYTES = 7


class PrefixFreeParse(NamedTuple):
    """The distinct phrases, plus each occurrence's dictionary index, start offset and text index."""

    dictionary: pa.Array
    entries: np.ndarray
    starts: np.ndarray
    texts: np.ndarray


def rolling_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the 32-bit Karp-Rabin hash of each byte window. `window_size` must be a power of two."""
    hashes, width = data * np.uint32(_HASH_BASE), 1
    while width < window_size:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
            + hashes[width:]
        )
        width *= 2
    return hashes


def parse(
    data: np.ndarray,
    offsets: np.ndarray,
    trigger_bytes: int = 8,
    phrase_bytes: int = 24,
) -> PrefixFreeParse:
    """Parse concatenated non-empty texts, with a trigger roughly every `phrase_bytes` bytes."""
    triggers = np.flatnonzero(
        ~rolling_hashes(data, trigger_bytes) <= (1 << 32) // phrase_bytes
    )
    is_within_text = (
        triggers + trigger_bytes <= offsets[offsets.searchsorted(triggers, "right")]
    )
    is_start = np.zeros(len(data), bool)
    is_start[triggers[is_within_text]] = is_start[offsets[:-1]] = True

    starts = np.flatnonzero(is_start)
    text_ids = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + trigger_bytes, offsets[text_ids + 1]
    )
    phrase_offsets = lengths_to_offsets(ends - starts)
    phrases = extract_substrings(
        data[expand_ranges(starts, ends - starts)],
        phrase_offsets[:-1],
        phrase_offsets[1:],
    )
    encoded = phrases.dictionary_encode()
    return PrefixFreeParse(
        encoded.dictionary, encoded.indices.to_numpy(), starts, text_ids
    )


def sort_by_suffix(parsed: PrefixFreeParse, positions: np.ndarray) -> np.ndarray:
    """Sort `positions` lexicographically by suffix. Each suffix stops at the end of its text."""
    phrase_idx = parsed.starts.searchsorted(positions, "right") - 1
    phrase_ranks = _rank_phrase_suffixes(
        parsed, parsed.entries[phrase_idx], positions - parsed.starts[phrase_idx]
    )
    parse_ranks = _rank_next_parse_suffixes(parsed)[phrase_idx]
    return positions[np.argsort(phrase_ranks * (len(parsed.entries) + 1) + parse_ranks)]


def _rank_phrase_suffixes(
    parsed: PrefixFreeParse, entry_ids: np.ndarray, suffix_offsets: np.ndarray
) -> np.ndarray:
    """Rank the given phrase suffixes, using a suffix array of only the referenced phrases."""
    is_referenced = np.zeros(len(parsed.dictionary), bool)
    is_referenced[entry_ids] = True
    data, offsets = byte_view(parsed.dictionary.filter(is_referenced))
    positions = np.arange(len(data))
    ends = np.repeat(offsets[1:], np.diff(offsets))

    byte_codes = np.pad(data.astype(np.int64) + 1, (0, _PACKED_BYTES))
    symbols = np.zeros_like(positions)
    remaining = ends - positions
    for i in range(_PACKED_BYTES):
        symbols = symbols << 9 | byte_codes[i : i + len(data)] * (remaining > i)
    ranks = compute_suffix_ranks(symbols, ends, _PACKED_BYTES)
    return ranks[offsets[np.cumsum(is_referenced)[entry_ids] - 1] + suffix_offsets]


def _rank_next_parse_suffixes(parsed: PrefixFreeParse) -> np.ndarray:
    """Return the 1-based rank of the parse suffix after each phrase, or 0 at the end of a text."""
    symbols = pc.rank(parsed.dictionary).to_numpy()[parsed.entries]
    ends = parsed.texts.searchsorted(parsed.texts, "right")
    next_ranks = np.roll(compute_suffix_ranks(symbols, ends), -1) + 1
    next_ranks[ends - 1] = 0
    return next_ranks
