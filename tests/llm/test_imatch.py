import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from sensorweir.llm.imatch import (
    add_fingerprints,
    build_idf_lexicon,
    fingerprint_similarity,
)
from sensorweir.llm.queries import compute_revision_similarity
from sensorweir.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, get_physical_plan

TEXTS = [f"the {generate_text(seed, 60)} only{seed}" for seed in range(60)]


def extract_terms(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_idf_lexicon(
        documents(spark, enumerate([*TEXTS, None])), min_idf=1.0, max_idf=3.5
    )


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    expected = [
        (term,)
        for term, count in doc_freqs.items()
        if 1.0 <= math.log(61 / count) <= 3.5
    ]
    assert_same_rows(lexicon, expected)


def test_fingerprints_match_iff_selected_terms_match(spark, lexicon):
    reworded = [
        ", ".join(reversed(text.upper().split()[1:-1] * 2)) + " unseen"
        for text in TEXTS
    ]
    texts = [
        *TEXTS,
        *reworded,
        *EDGE_CASE_TEXTS,
        "short one",
        "one SHORT",
        generate_text(99, 100_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = with_conflicting_columns(documents(spark, rows))
    result = add_fingerprints(docs, lexicon).select("text", "fingerprint")
    lexicon_terms = {term for (term,) in lexicon.collect()}

    def select_terms(text: str | None) -> frozenset:
        terms = frozenset(extract_terms(text))
        return terms & lexicon_terms if len(terms & lexicon_terms) >= 8 else terms

    pairs = {
        (select_terms(text), fingerprint) for text, fingerprint in result.collect()
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({fingerprint for _, fingerprint in pairs})
        < 70
    )
    joined = add_fingerprints(docs, lexicon, inline_bytes=0)
    assert joined.columns == docs.columns
    assert_same_rows(joined.select("text", "fingerprint"), result)


def test_similarity_ignores_subsets_missing_from_both_fingerprints(spark):
    pairs = [("a.b..c.", "x.b..c.d"), ("a...", "a..."), ("a.b", "c."), (None, "a")]
    result = make_dataframe(spark, "one string, other string", pairs).select(
        fingerprint_similarity("one", "other")
    )
    assert [similarity for (similarity,) in result.collect()] == [0.5, 1.0, 0.0, None]


def test_edited_text_is_more_similar_than_unrelated_document(spark):
    rows = [
        (
            seed,
            f"{prefix} {generate_text(seed + 100, size)}",
            f"{prefix} {generate_text(seed + 200, size)}",
        )
        for seed in range(60)
        for size in [(10, 40, 160)[seed % 3]]
        for prefix in [generate_text(seed, 3 * size)]
    ]
    revisions = make_dataframe(
        spark, "doc_id bigint, text string, edited_text string", rows
    )
    result = compute_revision_similarity(
        revisions, build_idf_lexicon(revisions)
    ).collect()
    assert np.mean([row.near_edited > row.near_next + 0.05 for row in result]) > 0.85


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark, sample_dir, lexicon):
    result = add_fingerprints(
        read_corpus_table(spark, sample_dir, "documents"), lexicon
    )
    assert not uses_python_udf(result) and "Exchange" not in get_physical_plan(result)


def test_empty_table(spark):
    docs = documents(spark, []).withColumn("edited_text", col("text"))
    assert compute_revision_similarity(docs, build_idf_lexicon(docs)).count() == 0
