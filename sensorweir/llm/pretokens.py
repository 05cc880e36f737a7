"""Pre-tokenization at boundaries that a tokenizer never merges across, and per-piece token counts.

Texts are split only at boundaries that can be determined from the raw bytes. Where a boundary
depends on Unicode tables, the pre-tokens stay in one piece for the tokenizer library to split, so
the token counts of the pieces always sum to the token count of the text.
"""

import json
import os
import re
import string
from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorweir.llm.batches import build_byte_mask, byte_view, runs, extract_substrings

# Pipeline config of a tokenizer that lowercases text, splits it into words and drops whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}

# This pipeline never splits a run of Latin-1 letters: it only lowercases and byte-encodes it.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level encoding maps printable bytes to their Latin-1 characters, and non-printable bytes to
# consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}

_SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
_UNICODE_SPACES = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
_MAY_END_SPACE = build_byte_mask(
    bytes(c.encode()[-1] for c in [*_UNICODE_SPACES, _SPACE_SYMBOL])
)
_NOT_SPACE = ~build_byte_mask(string.whitespace.encode())
_LETTER = build_byte_mask(string.ascii_letters.encode())

# A flat array of pieces, and each text's offset into that array.
Pieces = tuple[pa.Array, np.ndarray]


class PieceTokenizer(Protocol):
    def split(self, texts: pa.Array) -> Pieces:
        """Split non-null texts into pieces that can be encoded independently."""

    def lengths(self, pieces: Sequence[str]) -> list[int]:
        """Return the number of tokens in each piece."""

    def vocabulary(self) -> list[str]:
        """Return the text of each token, by id. Training assigns lower ids to frequent tokens."""


def load_tokenizer(file_name: str, content: bytes) -> PieceTokenizer:
    """Load a tokenizer from the contents of a `tokenizers` (.json) or SentencePiece (.model) file."""
    if file_name.endswith(".json"):
        return _JsonTokenizer(content)
    if file_name.endswith(".model"):
        return _SentencePieceTokenizer(content)
    raise ValueError(f"{file_name} is neither a .json nor a .model tokenizer")


class _JsonTokenizer:
    """Adapter for Hugging Face `tokenizers`.

    Texts are split only for word and byte-level pre-tokenizers. Otherwise each text is one piece.
    """

    def __init__(self, content: bytes):
        # Default to a single thread, since Spark allocates one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()

        config = json.loads(content)
        normalizer = config.get("normalizer") or {}
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        added_token_chars = set("".join(token["content"] for token in added_tokens))
        preserves_added_tokens = not any(
            map(str.isspace, added_token_chars)
        ) and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        self._by_words = (
            preserves_added_tokens
            and normalizer.get("normalizers") == _WORD_NORMALIZERS
            and pre_tokenizer.get("pretokenizers", [])[:1] == [_WORD_SPLIT]
        )
        self._by_spaces = (
            preserves_added_tokens
            and not normalizer
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._passes_plain_words = (
            self._by_words
            and pre_tokenizer["pretokenizers"][1:] == [_BYTE_LEVEL]
            and not any(
                token["normalized"] or token["content"].isalpha()
                for token in added_tokens
            )
        )
        word_delimiters = set(string.punctuation + string.digits) - added_token_chars
        self._ends_word = build_byte_mask("".join(word_delimiters).encode())

    def split(self, texts: pa.Array) -> Pieces:
        if self._by_words:
            return _split_words(texts, self._ends_word)
        return (
            _split_before_spaces(texts) if self._by_spaces else _as_single_pieces(texts)
        )

    def lengths(self, pieces: Sequence[str]) -> list[int]:
        """Return the number of tokens in each piece.

        Where possible, plain words bypass the normalizer and pre-tokenizer, which cost much more
        than the model itself.
        """
        tokenize = self._library.model.tokenize
        counts = {}
        slow_path_pieces = []
        for piece in pieces:
            if self._passes_plain_words and _PLAIN_WORD.fullmatch(piece):
                byte_encoded = (
                    piece.lower()
                    .encode()
                    .decode("latin-1")
                    .translate(_BYTE_TO_CODE_POINT)
                )
                counts[piece] = len(tokenize(byte_encoded))
            else:
                slow_path_pieces.append(piece)
        encoded = self._library.encode_batch_fast(
            slow_path_pieces, add_special_tokens=False
        )
        counts.update(zip(slow_path_pieces, map(len, encoded)))
        return [counts[piece] for piece in pieces]

    def vocabulary(self) -> list[str]:
        word_suffix = getattr(self._library.model, "end_of_word_suffix", None) or ""
        id_sequences = [
            [token_id] for token_id in range(self._library.get_vocab_size())
        ]
        return [
            text.removesuffix(word_suffix)
            for text in self._library.decode_batch(id_sequences)
        ]


class _SentencePieceTokenizer:
    """Adapter for SentencePiece.

    Texts are split only if the model preserves all spaces, adds a prefix space, and has no token
    that spans two words.
    """

    def __init__(self, content: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=content)
        tokens = processor.id_to_piece(list(range(len(processor))))
        preserves_spaces = processor.normalize("a  b ") == " a  b ".replace(
            " ", _SPACE_SYMBOL
        )
        has_multiword_tokens = any(
            _SPACE_SYMBOL in token.lstrip(_SPACE_SYMBOL) for token in tokens
        )
        self._by_spaces = preserves_spaces and not has_multiword_tokens

    def split(self, texts: pa.Array) -> Pieces:
        if not self._by_spaces:
            return _as_single_pieces(texts)
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return _split_before_spaces(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def lengths(self, pieces: Sequence[str]) -> list[int]:
        if not self._by_spaces:
            return list(map(len, self._library.encode(list(pieces), num_threads=1)))
        # SentencePiece restores the stripped leading space, unless the piece was only that space.
        encoded = self._library.encode([piece[1:] for piece in pieces], num_threads=1)
        return [len(tokens) or 1 for tokens in encoded]

    def vocabulary(self) -> list[str]:
        return [
            self._library.decode([token_id]) for token_id in range(len(self._library))
        ]


def _split_words(texts: pa.Array, delimiter_mask: np.ndarray) -> Pieces:
    """Split on whitespace, dropping it, and before a digit or punctuation that follows a letter."""
    data, offsets = byte_view(texts)
    delimiter_positions = np.flatnonzero(delimiter_mask[data])
    boundaries = np.concatenate(
        [offsets, delimiter_positions[_LETTER[data[delimiter_positions - 1]]]]
    )
    starts, ends = runs(_NOT_SPACE[data], boundaries)
    return extract_substrings(data, starts, ends), starts.searchsorted(offsets)


def _split_before_spaces(texts: pa.Array) -> Pieces:
    """Split before each space that follows non-whitespace, preserving every byte."""
    data, offsets = byte_view(texts)
    space_positions = np.flatnonzero(data == ord(" "))
    boundaries = np.concatenate(
        [offsets, space_positions[~_MAY_END_SPACE[data[space_positions - 1]]]]
    )
    starts, ends = runs(np.ones(len(data), bool), boundaries)
    return extract_substrings(data, starts, ends), starts.searchsorted(offsets)


def _as_single_pieces(texts: pa.Array) -> Pieces:
    return texts.cast(pa.large_binary()), np.arange(len(texts) + 1)
