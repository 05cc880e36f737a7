from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorweir.llm import queries
from sensorweir.llm.pretokens import load_tokenizer
from sensorweir.llm.token_counts import (
    LengthTable,
    TokenCounter,
    count_tokens,
    build_length_table,
    get_frequent_words,
    tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

WORD_BPE = "word_bpe_49k.json"
TOKENIZER_FILES = [WORD_BPE, "byte_bpe_50k.json", "piece_bpe_32k.model"]

FRAGMENTS = [
    *"aZ's'T1.,<=|> \t\n\r\x0b\x1c\0é漢😀ΣİJ",
    *[
        "\u0338",
        "\u030c",
        "\u0301",
        "\xa0",
        "\x85",
        "\u2003",
        "\u2581",
        "  ",
        "'ll",
        " the",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<s>", "</s>", "x" * 21],
]


@cache
def library_count(file_name: str):
    path = tokenizer_path(file_name)
    if file_name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def piece_tokenizer(file_name: str):
    return load_tokenizer(file_name, Path(tokenizer_path(file_name)).read_bytes())


class RecordingTokenizer:
    """Tokenizer spy that records the pieces it is asked to encode."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self.split = tokenizer.split
        self.encoded = []

    def lengths(self, pieces):
        self.encoded.extend(pieces)
        return self._tokenizer.lengths(pieces)


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_counts_match_library_despite_cache_collisions(file_name, texts):
    tokenizer = piece_tokenizer(file_name)
    batch = pa.array(texts * 2)
    counter = TokenCounter(
        tokenizer, build_length_table(tokenizer, batch, 3), LengthTable.empty(5)
    )
    expected = list(map(library_count(file_name), texts * 2))
    assert counter.count(batch).tolist() == expected
    assert counter.count(batch[1:]).tolist() == expected[1:]


def test_counts_match_library_for_all_latin_character_pairs():
    characters = list(map(chr, range(ord("A"), 0x100)))
    pieces = [first + second for first in characters for second in characters]
    assert piece_tokenizer(WORD_BPE).lengths(pieces) == list(
        map(library_count(WORD_BPE), pieces)
    )


def test_added_token_counts_as_single_token():
    library_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    library_tokenizer.add_tokens(["zqxjv"])
    assert load_tokenizer(WORD_BPE, library_tokenizer.to_str().encode()).lengths(
        ["zqxjv"]
    ) == [1]


def test_encodes_only_pieces_missing_from_both_cache_tiers():
    tokenizer = piece_tokenizer(WORD_BPE)
    spy = RecordingTokenizer(tokenizer)
    static_cache = build_length_table(tokenizer, pa.array(["often,"]), 1024)
    counter = TokenCounter(spy, static_cache, LengthTable.empty(1024))
    counter.count(pa.array(["often, seldom seldom"]))
    counter.count(pa.array(["seldom often once"]))
    assert spy.encoded == ["seldom", "once"]


@pytest.mark.parametrize("file_name", TOKENIZER_FILES)
def test_first_cache_tier_is_preloaded_with_common_words(file_name):
    tokenizer = piece_tokenizer(file_name)
    text = "The people of the world and their zqxjv"
    spy = RecordingTokenizer(tokenizer)
    static_cache = build_length_table(tokenizer, get_frequent_words(tokenizer), 1 << 18)
    counts = TokenCounter(spy, static_cache, LengthTable.empty(1)).count(
        pa.array([text])
    )
    assert counts.tolist() == [library_count(file_name)(text)]
    assert [piece.strip() for piece in spy.encoded] == ["zqxjv"]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(9, "twice")] * 2,
        (10, generate_text(1, 200_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    counts_df = count_tokens(docs_df, tokenizer_path(WORD_BPE), cache_slots=1024)
    count_with_library = library_count(WORD_BPE)
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "size"),
        [
            (
                doc_id,
                len((text or "").encode()),
                count_with_library(text or ""),
                "extra",
            )
            for doc_id, text in rows
        ],
    )


def test_query_matches_library_without_shuffle(spark, sample_dir):
    count_with_library = library_count(WORD_BPE)
    expected_counts = [
        (doc_id, len(text.encode()), count_with_library(text))
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.token_counts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, [(*row, row[2] > 2048) for row in expected_counts])


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer("ranks.tiktoken", b"")
