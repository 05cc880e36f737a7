"""Exact token counting without a shuffle, using a two-tier lookup of pre-token lengths.

The first tier is a compact broadcast hash table of frequent pre-tokens. Misses fall back to a cache
that lives as long as the Python worker, and only cache misses are encoded. Both tiers compare whole
pre-tokens, so their contents affect performance but never the counts.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from sensorweir.llm.batches import byte_view, iter_text_slices, sum_segments
from sensorweir.llm.columns import slice_udf, text_bytes, text_or_empty
from sensorweir.llm.pretokens import PieceTokenizer, load_tokenizer

# Slot layout: zero-padded pre-token, one byte for its size in bytes, one byte for its token count.
_SLOT_BYTES = 24
_MAX_KEY_BYTES = _SLOT_BYTES - 2
_KEY_MASK = np.frombuffer(b"\xff" * (_SLOT_BYTES - 1) + b"\0", np.uint64)
# Odd multipliers that mix a key's three 64-bit words to distribute keys across slots.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_ENCODE_BATCH_BYTES = 64 << 10


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(folder, file_name)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_slots: int = 1 << 18,
    cache_slots: int = 1 << 22,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for the full `text` of every row.

    Counts match the tokenizer library's output with no added special tokens, truncation or
    padding. The broadcast table and each worker's cache use 24 bytes per slot. The table is built
    from the tokenizer's vocabulary (see `get_frequent_words`), so documents are read only once.

    Null or empty text has 0 bytes and 0 tokens, and long texts are counted in full. All rows are
    preserved, including duplicates. Existing `n_bytes` and `n_tokens` columns are overwritten and
    other columns are unchanged. Empty input produces no rows.
    """
    tokenizer_bytes = Path(tokenizer_file).read_bytes()
    tokenizer = load_tokenizer(tokenizer_file, tokenizer_bytes)
    frequent_table = build_length_table(
        tokenizer, get_frequent_words(tokenizer), table_slots
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"file": tokenizer_bytes, "slots": frequent_table.slots}
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so a cache stored there persists too.
        worker_state = broadcast_state.value
        if "counter" not in worker_state:
            tiers = LengthTable(worker_state["slots"]), LengthTable.empty(cache_slots)
            worker_state["counter"] = TokenCounter(
                load_tokenizer(tokenizer_file, worker_state["file"]), *tiers
            )
        return pa.array(worker_state["counter"].count(texts))

    return docs.withColumns(
        {
            "n_bytes": length(text_bytes("text")).cast("bigint"),
            "n_tokens": slice_udf(count_batch_tokens, "bigint")(text_or_empty("text")),
        }
    )


class LengthTable:
    """Direct-mapped table of token counts for short pre-tokens. Collisions evict the old entry."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def empty(cls, size: int) -> "LengthTable":
        return cls(np.zeros((size, len(_KEY_MASK)), np.uint64))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or -1 on a miss."""
        entries = self.slots.take(self._places(keys), axis=0)
        counts = entries.view(np.uint8)[:, -1].astype(np.int64)
        return np.where((entries & _KEY_MASK == keys).all(axis=1), counts, -1)

    def put(self, keys: np.ndarray, counts: np.ndarray) -> None:
        is_cacheable = (keys.view(np.uint8)[:, -2] <= _MAX_KEY_BYTES) & (counts <= 255)
        entries = keys[is_cacheable]
        slot_indices = self._places(entries)
        entries.view(np.uint8)[:, -1] = counts[is_cacheable]
        self.slots[slot_indices] = entries

    def _places(self, keys: np.ndarray) -> np.ndarray:
        hashes = (keys ^ keys >> 29) @ _HASH_MULTIPLIERS
        return ((hashes >> 32) * len(self.slots) >> 32).astype(np.int64)


class TokenCounter:
    def __init__(
        self, tokenizer: PieceTokenizer, frequent_table: LengthTable, cache: LengthTable
    ):
        self._tokenizer = tokenizer
        self._frequent = frequent_table
        self._cache = cache

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces, offsets = self._tokenizer.split(texts)
        dict_encoded = pieces.dictionary_encode()
        keys = _pack_keys(dict_encoded.dictionary)

        counts = self._frequent.get(keys)
        misses = np.flatnonzero(counts < 0)
        counts[misses] = self._cache.get(keys[misses])
        misses = np.flatnonzero(counts < 0)
        counts[misses] = _count_piece_tokens(
            self._tokenizer, dict_encoded.dictionary.take(misses)
        )
        self._cache.put(keys[misses], counts[misses])
        return sum_segments(counts[dict_encoded.indices.to_numpy()], offsets)


def get_frequent_words(tokenizer: PieceTokenizer) -> pa.Array:
    """Return the tokenizer's vocabulary and its title-cased forms as a proxy for frequent words."""
    variants = [
        variant for word in tokenizer.vocabulary() for variant in (word, word.title())
    ]
    return pa.array(variants, pa.string())


def build_length_table(
    tokenizer: PieceTokenizer, words: pa.Array, slots: int
) -> LengthTable:
    """Build a table of the pre-tokens in `words`, keeping the earlier one on a hash collision."""
    pieces = tokenizer.split(words)[0].unique()[::-1]
    table = LengthTable.empty(slots)
    table.put(_pack_keys(pieces), _count_piece_tokens(tokenizer, pieces))
    return table


def _pack_keys(pieces: pa.Array) -> np.ndarray:
    """Pack pre-tokens into slot layout. Oversized ones get a sentinel size that never matches."""
    data, offsets = byte_view(pieces)
    sizes = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(_SLOT_BYTES, np.uint8)])
    keys = sliding_window_view(padded, _SLOT_BYTES)[offsets[:-1]]
    keys *= np.arange(_SLOT_BYTES) < np.minimum(sizes, _MAX_KEY_BYTES)[:, None]
    keys[:, -2] = np.minimum(sizes, _MAX_KEY_BYTES + 1)
    return keys.view(np.uint64)


def _count_piece_tokens(tokenizer: PieceTokenizer, pieces: pa.Array) -> np.ndarray:
    counts = []
    for batch in iter_text_slices(pieces.cast(pa.large_string()), _ENCODE_BATCH_BYTES):
        counts += tokenizer.lengths(batch.to_pylist())
    return np.array(counts, np.int64)
