import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorweir.llm import queries
from sensorweir.llm.batches import byte_view
from sensorweir.llm.excerpts import split_into_excerpts
from sensorweir.llm.prefix_free import sort_by_suffix, parse
from sensorweir.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

REPETITIVE_TEXTS = st.lists(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abcab", b"b" * 9]), min_size=1
    ).map(b"".join),
    min_size=1,
)


def brute_force_dedup(
    texts: list[str | None], window_size: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )

    def deduplicate(data: bytes) -> tuple[list, bytes]:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1):
            duplicate_mask[i : i + window_size] |= counts[data[i : i + window_size]] > 1
        duplicate_runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(data)), duplicate_mask.item)
            if is_duplicate
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in duplicate_runs]
        return spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()

    return list(map(deduplicate, encoded))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    REPETITIVE_TEXTS,
    st.sampled_from([1, 2, 4, 8]),
    st.sampled_from([2, 3, 24]),
    st.integers(1, 3),
)
def test_prefix_free_parse_yields_suffix_array(
    texts, trigger_bytes, phrase_bytes, stride
):
    data, offsets = byte_view(pa.array(texts))
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    suffix_array = sort_by_suffix(
        parse(data, offsets, trigger_bytes, phrase_bytes),
        np.arange(0, len(data), stride),
    )
    assert [suffixes[position] for position in suffix_array] == sorted(
        suffixes[::stride]
    )


def test_dictionary_of_repetitive_text_is_small():
    data, offsets = byte_view(
        pa.array([f"{n} {generate_text(1, 300)}" for n in range(100)])
    )
    assert len(byte_view(parse(data, offsets).dictionary)[0]) < len(data) / 10


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(REPETITIVE_TEXTS, st.integers(1, 8))
def test_excerpts_cover_each_window_once_with_content_defined_anchors(
    texts, anchor_bytes
):
    anchor_by_window, positions = {}, []
    for excerpts in split_into_excerpts(pa.array(texts), 8, anchor_bytes):
        for text_index, start, count, is_periodic, anchor, _ in zip(*excerpts):
            windows = [
                texts[text_index][offset : offset + 8]
                for offset in range(start, start + count)
            ]
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            assert is_periodic or len(set(windows)) == count
            positions += [
                (text_index, offset) for offset in range(start, start + count)
            ]
    assert positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 7)
    ]


@pytest.mark.parametrize("bucket_limit", [4096, 3])
def test_matches_brute_force_on_edge_case_rows(spark, bucket_limit):
    rng = random.Random(5)
    passages = [generate_text(seed, 14, "cc") for seed in range(6)]

    def generate_overlapping_text(seed: int) -> str:
        fragments = [
            passage[rng.randint(0, 30) : rng.randint(40, 90)] for passage in passages
        ]
        return generate_text(seed, 3).join(rng.sample(fragments, 3))

    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 50,
        "b" * 51,
        "xy" * 400,
        *map(generate_overlapping_text, range(80)),
    ]
    rows = [
        *enumerate(texts),
        *[(7, generate_text(1, 20))] * 2,
        (None, generate_text(2, 20)),
        (None, generate_text(3, 20)),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), 50, bucket_limit
    )
    expected = brute_force_dedup([text for _, text in rows], 50)
    assert_same_rows(
        result_df.select("doc_id", "size", "removed", "kept"),
        [
            (doc_id, "extra", *dedup_result)
            for (doc_id, _), dedup_result in zip(rows, expected)
        ],
    )


@pytest.mark.usefixtures("either_join")
def test_query_handles_length_threshold_and_long_text(spark, tmp_path):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 200)
    long_text = generate_text(3, 50_000, "bb")
    texts = [
        *[f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "12"],
        *[f"{delimiter}{other_passage[:399]}{delimiter}" for delimiter in "12"],
        *[other_passage[500:700], other_passage[700:950], other_passage[500:950]],
        *[long_text, long_text[130_800:131_500], None, generate_text(4, 100) * 2],
        *[generate_text(5, 100)] * 300,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    expected = [
        (
            doc_id,
            len(text or ""),
            len(text or "") - len(deduplicated),
            len(spans),
            digest(deduplicated),
        )
        for doc_id, (text, (spans, deduplicated)) in enumerate(
            zip(texts, brute_force_dedup(texts, 400))
        )
    ]
    assert [row[2] for row in expected[:9]] == [400, 400, 0, 0, 0, 0, 0, 700, 700]
    result_df = queries.repeated_substrings(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert_same_rows(result_df, expected)
