import random
import re
from collections import defaultdict

import pytest

from sensorweir.llm import queries
from sensorweir.llm.decontamination import decontaminate, find_contamination
from sensorweir.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, get_physical_plan


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(
    docs: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))

    def check_document(doc_id: int, words: tuple) -> tuple:
        matches = [
            (start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
            if words[start : start + size] in ngram_index
        ]
        hit_positions = {position for span in matches for position in range(*span)}
        item_ids = {
            item_id
            for start, end in matches
            for item_id in ngram_index[words[start:end]]
        }
        return (
            doc_id,
            len(words),
            len(hit_positions),
            sorted(item_ids),
            bool(hit_positions),
        )

    return [check_document(doc_id, tokenize_words(text)) for doc_id, text in docs]


def longest_match(text: str | None, passages: set) -> dict:
    words = tokenize_words(text)
    spans = [(start, end) for end in range(len(words) + 1) for start in range(end)]
    matches = [
        (end - start, start) for start, end in spans if words[start:end] in passages
    ]
    return dict(zip(["words", "start"], max(matches, default=(0, 0))))


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_matches_brute_force_on_repetitive_text(spark, block_bytes):
    rng = random.Random(4)

    def make_text(min_words: int, max_words: int, *extra: str) -> str:
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7", *extra], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [
        *[(item_id, make_text(4, 12)) for item_id in range(25)],
        (2, "b É 7"),
        (None, "a " * 9),
    ]
    items += [items[0], (30, items[1][1]), (31, None), (32, "?!")]
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 40,
                *[make_text(0, 30, "new") for _ in range(300)],
            ]
        )
    ]
    docs += [docs[-1], (None, items[3][1])]
    result = find_contamination(
        with_conflicting_columns(documents(spark, docs)),
        with_conflicting_columns(make_dataframe(spark, SCHEMAS["benchmark"], items)),
        window=5,
        shard_bytes=1000,
        block_bytes=block_bytes,
    )
    passages = {
        words[start:end]
        for words in (tokenize_words(text) for _, text in items)
        for end in range(len(words) + 1)
        for start in range(end)
    }
    assert_same_rows(
        result.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "longest_match"
        ),
        [
            (*row, longest_match(text, passages))
            for row, (_, text) in zip(brute_force_contamination(docs, items, 5), docs)
        ],
    )


def test_removes_only_documents_with_full_ngram_match(spark):
    item_words = generate_text(1, 30, "bb").split()
    clean = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
        (3, None),
        (3, None),
    ]
    contaminated = [
        (4, f"{generate_text(2, 200_000)} {'-'.join(item_words[5:15]).upper()}")
    ]
    docs = with_conflicting_columns(documents(spark, clean + contaminated)).coalesce(1)
    result = decontaminate(
        docs, make_dataframe(spark, SCHEMAS["benchmark"], [(1, " ".join(item_words))])
    )
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id", "text"), clean)
    assert (
        decontaminate(docs, make_dataframe(spark, SCHEMAS["benchmark"], [])).count()
        == 5
    )


def test_matches_long_benchmark_item_in_full(spark):
    item = generate_text(3, 20_000)
    docs = documents(
        spark, [(1, f"a b {item}"), (2, item.split(" ", 5000)[-1])]
    ).coalesce(1)
    result = find_contamination(
        docs, make_dataframe(spark, SCHEMAS["benchmark"], [(1, item)])
    )
    assert_same_rows(
        result.select("n_hit", "longest_match.*"),
        [(20_000, 20_000, 2), (15_000, 15_000, 0)],
    )


def test_query_matches_brute_force_without_shuffle(spark, sample_dir):
    expected = brute_force_contamination(
        sample_rows(sample_dir, "documents", "doc_id", "text"),
        sample_rows(sample_dir, "benchmark", "item_id", "text"),
        window=10,
    )
    result = queries.contamination_report(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result) and any(
        row[-1] for row in expected
    )
    assert_same_rows(
        result.select(result.columns[:6]),
        [
            (*counts, len(ids), digest(",".join(ids)), hit)
            for *counts, ids, hit in expected
        ],
    )
