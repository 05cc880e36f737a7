"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column

from sensorweir.functions.columns import ColumnOrName
from sensorweir.llm.batches import build_byte_mask, build_list_array
from sensorweir.llm.columns import slice_udf, text_bytes

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "prose_mark_share": _PROSE_PUNCTUATION.encode(),
    "symbol_share": "".join(
        c for c in string.punctuation if c not in _PROSE_PUNCTUATION
    ).encode(),
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [build_byte_mask(class_bytes) for class_bytes in _BYTE_CLASSES.values()], float
)

STATISTICS = (
    *_BYTE_CLASSES,
    "short_word_share",
    "repeated_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_line_share",
    "compressible_share",
    "log_words",
    "log_word_bytes",
    "log_line_words",
)


def text_statistics(text: ColumnOrName) -> Column:
    """Compute the `STATISTICS` of a text as an array. All values are 0 for null or empty text."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        stats = np.array(
            [_compute_statistics(text, compressor) for text in texts.to_pylist()],
            np.float32,
        )
        return build_list_array(
            np.arange(len(stats) + 1) * len(STATISTICS), stats.ravel()
        )

    return slice_udf(compute_batch_statistics, "array<float>")(text_bytes(text))


def _compute_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    """Compute the statistics for one text. Ratios are sqrt-scaled because most are close to 0."""
    words = text.split()
    lines = list(filter(bytes.strip, text.splitlines()))
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    ratios = [
        *(
            _BYTE_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        np.count_nonzero(word_lengths <= 3) / n_words,
        (len(words) - len(word_counts)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        max(len(text) - len(compressor.compress(text)), 0) / n_bytes,
    ]
    sizes = [len(words), word_lengths.sum() / n_words, len(words) / n_lines]
    return [*map(math.sqrt, ratios), *map(math.log1p, sizes)]
