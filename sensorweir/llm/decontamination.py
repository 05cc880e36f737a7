"""Detect benchmark contamination in training documents using word-level suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. Documents never span shards, so no shuffle is needed.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from sensorweir.llm.batches import (
    build_byte_mask,
    byte_view,
    count_covering_ranges,
    build_list_array,
    lengths_to_offsets,
    expand_ranges,
    records,
    runs,
    extract_substrings,
)
from sensorweir.llm.columns import slice_udf, text_bytes, with_struct_fields
from sensorweir.llm.suffix_arrays import batch_lower_bound, compute_suffix_ranks
from sensorweir.session import checkpointed

_IS_WORD_BYTE = build_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

_MATCH_FIELD_TYPES = {
    "n_words": "bigint",
    "hit_spans": "array<struct<start bigint, end bigint>>",
    "item_ids": "array<string>",
    "longest_match": "struct<words bigint, start bigint>",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Annotate each document with the overlap between its full `text` and the benchmark.

    `benchmark` has the columns `item_id` and `text`. Words are runs of letters, digits and
    non-ASCII characters, with A-Z lowercased. A window is `window` consecutive words of an item, or
    the entire item if it is shorter. Positions are zero-based word offsets with exclusive ends.
    These columns are added, replacing any with the same name:

    - `n_words`: the document's word count.
    - `n_hit`: the number of words covered by a matching window.
    - `hit_spans`: the position ranges of those words.
    - `contaminated`: whether any window matches.
    - `item_ids`: the IDs of items with a matching window, as sorted strings.
    - `longest_match`: the length and position of the longest exact match with any item, even if it
      is shorter than a window. Ties resolve to the last occurrence.

    The benchmark is measured and broadcast in blocks of about `block_bytes`. Each additional block
    costs another pass over the documents, and spans from different blocks may overlap.

    Null and empty texts have no words in either input, and a very long document gets its own shard.
    Benchmark items are deduplicated, and a null `item_id` becomes the empty string. All documents
    are kept, including duplicates. Empty input returns no rows, and an empty benchmark produces no
    matches.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        text_bytes("text").alias("text"),
    ).distinct()
    benchmark_bytes = (
        items.agg(F.sum(length("text") + length("item_id"))).first()[0] or 0
    )
    n_blocks = benchmark_bytes // block_bytes + 1
    item_block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))

    for block_id in range(n_blocks):
        matches = _find_block_matches(
            items.filter(item_block_id == block_id), window, shard_bytes
        )
        if block_id:
            docs = checkpointed(docs)
            matches = _merge_block_matches(matches)
        docs = with_struct_fields(docs, matches, _MATCH_FIELD_TYPES)
    return docs.withColumns(
        {
            "item_ids": array_sort(array_distinct("item_ids")),
            "n_hit": _count_covered_words(col("hit_spans")),
            "contaminated": F.size("hit_spans") > 0,
        }
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop documents that contain a benchmark window, leaving all columns unchanged.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    packed = docs.select(struct("*").alias("document"), "text")
    annotated = find_contamination(packed, benchmark, window)
    return annotated.filter(~col("contaminated")).select("document.*")


class _BenchmarkBlock(NamedTuple):
    """A dictionary-encoded benchmark block. A word's symbol is its index in `vocabulary`."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray


def _find_block_matches(items: DataFrame, window: int, shard_bytes: int) -> Column:
    ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    words, offsets = _split_words(texts)
    encoded = words.dictionary_encode()
    broadcast_block = items.sparkSession.sparkContext.broadcast(
        (ids, encoded.dictionary, encoded.indices.to_numpy(), offsets)
    )

    def search_shard(shard: pa.Array) -> pa.Array:
        return _SuffixArrayShard(
            shard, _BenchmarkBlock(*broadcast_block.value)
        ).findings(window)

    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _MATCH_FIELD_TYPES.items()
    )
    return slice_udf(search_shard, f"struct<{fields}>", shard_bytes)(text_bytes("text"))


def _merge_block_matches(matches: Column) -> Column:
    return struct(
        matches["n_words"].alias("n_words"),
        array_sort(concat("hit_spans", matches["hit_spans"])).alias("hit_spans"),
        concat("item_ids", matches["item_ids"]).alias("item_ids"),
        greatest("longest_match", matches["longest_match"]).alias("longest_match"),
    )


def _count_covered_words(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        n_covered = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(n_covered.alias("words"), end.alias("end"))

    zero = lit(0).cast("bigint")
    return aggregate(spans, struct(zero.alias("words"), zero.alias("end")), add_span)[
        "words"
    ]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize `texts`, returning a flat word array and each text's offsets into it."""
    data, offsets = byte_view(texts)
    starts, ends = runs(_IS_WORD_BYTE[data], offsets)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return extract_substrings(lowercased, starts, ends), starts.searchsorted(offsets)


class _SuffixArrayShard:
    """A suffix array over one shard of documents.

    A match cannot cross a document boundary or a word outside the benchmark vocabulary, so both
    are encoded as the sentinel -1, which terminates a suffix.
    """

    def __init__(self, texts: pa.Array, items: _BenchmarkBlock):
        words, offsets = _split_words(texts)
        symbols = pc.index_in(words, items.vocabulary).fill_null(-1).to_numpy()
        self.items = items
        self.symbols = np.insert(symbols, offsets[1:], -1)
        self.offsets = offsets + np.arange(len(offsets))

        starts, ends = runs(self.symbols >= 0, self.offsets)
        positions = np.flatnonzero(self.symbols >= 0)
        lengths = ends - starts
        ranks = compute_suffix_ranks(
            self.symbols[positions], np.repeat(np.cumsum(lengths), lengths)
        )
        self.suffixes = positions[np.argsort(ranks)]

    def findings(self, window: int) -> pa.StructArray:
        match_lengths, windows = self._match_item_suffixes(window)
        # Deduplicate windows shared by several items so their occurrences are listed only once.
        ranges, window_range_ids = np.unique(
            windows[:, :3], axis=0, return_inverse=True
        )
        low, high, window_lengths = ranges.T
        position_range_ids = np.repeat(np.arange(len(ranges)), high - low)
        positions = self.suffixes[expand_ranges(low, high - low)]

        range_docs = pa.table(
            {"range": position_range_ids, "doc": self._document_at(positions)}
        )
        range_items = pa.table(
            {"range": window_range_ids.ravel(), "item": windows[:, 3]}
        )
        return records(
            n_words=np.diff(self.offsets) - 1,
            hit_spans=self._spans(
                positions, positions + window_lengths[position_range_ids]
            ),
            item_ids=self._item_ids(range_docs, range_items),
            longest_match=self._longest(match_lengths),
        )

    def _match_item_suffixes(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Match each item suffix by narrowing its suffix array range word by word until empty.

        Returns the longest match length at each position in the shard, and one row per matching
        window: (range start, range end, word count, item index).
        """
        item_lengths = np.diff(self.items.offsets)
        item_idx = np.repeat(np.arange(len(item_lengths)), item_lengths)
        cursor = np.arange(len(item_idx))
        low = np.zeros_like(cursor)
        high = np.full_like(cursor, len(self.suffixes))
        deltas = np.zeros(len(self.suffixes) + 1, np.int64)
        windows = [np.empty((0, 4), np.int64)]
        n_matched = 0
        while len(cursor):
            targets = self.items.symbols[cursor]
            shifted_symbols = self.symbols[n_matched:]
            occurrences = high - low
            low = batch_lower_bound(shifted_symbols, self.suffixes, low, high, targets)
            high = batch_lower_bound(
                shifted_symbols, self.suffixes, low, high, targets + 1
            )
            has_match = low < high
            cursor = cursor + 1
            n_matched = n_matched + 1

            # Ranges for one match length are identical or disjoint, and NumPy applies the update
            # only once per duplicate index.
            deltas[low[has_match]] += 1
            deltas[high[has_match]] -= 1
            is_full_window = has_match & (
                np.minimum(item_lengths[item_idx], window) == n_matched
            )
            window_lengths = np.full(is_full_window.sum(), n_matched)
            windows.append(
                np.column_stack(
                    [
                        low[is_full_window],
                        high[is_full_window],
                        window_lengths,
                        item_idx[is_full_window],
                    ]
                )
            )

            active = has_match & (cursor < self.items.offsets[item_idx + 1])
            if n_matched >= window:
                # Prune matches always preceded by the item's previous word: a longer match exists.
                is_adjacent = (np.diff(cursor) == 1) & (np.diff(item_idx) == 0)
                active[1:] &= ~(is_adjacent & ((high - low)[:-1] == occurrences[1:]))
            item_idx = item_idx[active]
            cursor = cursor[active]
            low = low[active]
            high = high[active]

        match_lengths = np.zeros(len(self.symbols), np.int64)
        match_lengths[self.suffixes] = np.cumsum(deltas[:-1])
        return match_lengths, np.concatenate(windows)

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        starts, ends = runs(
            count_covering_ranges(len(self.symbols), starts, ends) > 0, self.offsets
        )
        doc_starts = self.offsets[self._document_at(starts)]
        spans = records(start=starts - doc_starts, end=ends - doc_starts)
        return build_list_array(starts.searchsorted(self.offsets), spans)

    def _item_ids(self, range_docs: pa.Table, range_items: pa.Table) -> pa.Array:
        def deduplicate(table: pa.Table) -> pa.Table:
            return table.group_by(table.column_names, use_threads=False).aggregate([])

        pairs = deduplicate(range_docs).join(
            deduplicate(range_items), "range", use_threads=False
        )
        pairs = deduplicate(pairs.drop_columns("range")).sort_by("doc")
        items_per_doc = np.bincount(
            pairs["doc"].to_numpy(), minlength=len(self.offsets) - 1
        )
        return build_list_array(
            lengths_to_offsets(items_per_doc),
            self.items.ids.take(pairs["item"].to_numpy()),
        )

    def _longest(self, match_lengths: np.ndarray) -> pa.Array:
        size = len(match_lengths)
        doc_starts = self.offsets[:-1]
        packed_max = np.maximum.reduceat(
            match_lengths * size + np.arange(size), doc_starts
        )
        lengths, positions = np.divmod(packed_max, size)
        return records(
            words=lengths, start=np.where(lengths > 0, positions - doc_starts, 0)
        )
