"""Unicode script detection and segmentation of text into single-script words."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sensorweir.llm.batches import byte_view, mark_run_starts, lengths_to_offsets, runs

# Unicode script names. In the unspaced scripts, each letter counts as one word.
_SPACED_SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer"
).split()
_UNSPACED_SCRIPTS = ["Hiragana", "Katakana", "Han"]

_NO_LETTER, _MARK, _OTHER_LETTER, _FIRST_NAMED = range(4)
_FIRST_UNSPACED_CODE = _FIRST_NAMED + len(_SPACED_SCRIPTS)
NUM_SCRIPT_CODES = _FIRST_UNSPACED_CODE + len(_UNSPACED_SCRIPTS)

GRAM_BITS = 16
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def script_table() -> np.ndarray:
    """Build a lookup table from code point to script code, using the Unicode database."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    named_scripts = enumerate(_SPACED_SCRIPTS + _UNSPACED_SCRIPTS, _FIRST_NAMED)
    script_patterns = [(rf"\p{{{name}}}", code) for code, name in named_scripts]
    table = np.full(len(characters), _OTHER_LETTER, np.uint8)
    for pattern, code in [*script_patterns, (r"\P{L}", _NO_LETTER), (r"\p{M}", _MARK)]:
        for match in regex.finditer(f"{pattern}+", characters):
            table[match.start() : match.end()] = code
    return table


class Words:
    """Word spans in concatenated texts. A word is a run of same-script letters and combining marks.

    `starts`, `ends` and `text_offsets` are measured in code points, and `offsets` in words.
    """

    def __init__(self, texts: pa.Array, script_lookup: np.ndarray):
        concatenated = byte_view(pc.utf8_lower(texts))[0].tobytes().decode()
        self._points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        self.text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())

        codes = self._marks_joined(script_lookup.take(self._points))
        self.in_word = codes > _MARK
        boundaries = np.flatnonzero(
            mark_run_starts(codes) & self.in_word | (codes >= _FIRST_UNSPACED_CODE)
        )
        self.starts, self.ends = runs(
            self.in_word, np.concatenate([self.text_offsets, boundaries])
        )
        self.scripts = codes[self.starts]
        self.offsets = self.starts.searchsorted(self.text_offsets)

    def trigrams(self) -> np.ndarray:
        """Hash the character trigram centred on each letter, zero-padded at word boundaries."""
        letters = self._points[self.in_word]
        word_offsets = lengths_to_offsets(self.ends - self.starts)
        prev_letters = np.roll(letters, 1)
        next_letters = np.roll(letters, -1)
        prev_letters[word_offsets[:-1]] = next_letters[word_offsets[1:] - 1] = 0
        hashes = prev_letters
        for term in (letters, next_letters, np.uint32(0)):
            hashes = hashes * _GRAM_MULTIPLIER + term
        return (hashes >> (32 - GRAM_BITS)).astype(np.intp)

    def _marks_joined(self, codes: np.ndarray) -> np.ndarray:
        """Assign each combining mark the script code of its base character."""
        is_mark = codes == _MARK
        if not is_mark.any():
            return codes
        is_mark[self.text_offsets[self.text_offsets < len(codes)]] = False
        return codes[np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(codes))))]
