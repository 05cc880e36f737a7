import zlib
from itertools import product

import numpy as np
import pytest

from sensorweir.llm import queries
from sensorweir.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from sensorweir.llm.viterbi import viterbi
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_dataframe


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for seed in range(30)
        for lang in SYLLABLES
    ]
    invalid_rows = [
        (1, "xyz", None),
        (2, None, "aa"),
        (3, "123", "digits"),
        (None, "xyz", "und"),
    ]
    labelled_df = make_dataframe(
        spark, "doc_id bigint, text string, lang string", rows + invalid_rows
    )
    return fit_language_model(labelled_df.repartition(2), docs_per_language=20)


@pytest.mark.parametrize("lane_steps", [1, 2, 5, 128])
@pytest.mark.parametrize("penalty", [0.8, 3.0])
def test_viterbi_matches_exhaustive_search(lane_steps, penalty):
    offsets = np.cumsum([0, 0, 6, 1, 4, 0, 6, 2, 0])
    scores = np.random.default_rng(3).standard_normal((3, offsets[-1]))
    has_next = ~np.isin(np.arange(offsets[-1]) + 1, offsets)
    states = viterbi(scores, penalty * has_next, lane_steps)
    for start, stop in zip(offsets, offsets[1:]):
        best_path = max(
            product(range(3), repeat=stop - start),
            key=lambda path: scores[list(path), range(start, stop)].sum()
            - penalty * np.count_nonzero(np.diff(path)),
        )
        assert tuple(states[start:stop]) == best_path


def test_viterbi_tie_break_is_independent_of_next_sequence():
    scores = np.array([[0.0, 0.0, -9.0], [0.0, 0.0, 0.0]])
    assert viterbi(scores, np.array([5.0, 0.0, 0.0])).tolist() == [0, 0, 1]


def test_model_excludes_languages_without_alphabetic_text(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_detects_language_spans_in_mixed_text(spark, model):
    parts = {
        "aa": generate_text(50, 40),
        "bb": generate_text(50, 12, "bb").upper(),
        "cc": generate_text(50, 1, "cc"),
    }
    mixed_text = " 😀, ".join(parts.values())
    loanword_text = f"{generate_text(51, 20)} ungeck {generate_text(52, 20)}"
    predictions_df = identify_languages(
        documents(spark, [(1, mixed_text), (2, loanword_text)]), model
    )
    mixed_row, loanword_row = predictions_df.orderBy("doc_id").collect()
    assert list(map(tuple, mixed_row.spans)) == [
        (lang, mixed_text.index(part), mixed_text.index(part) + len(part))
        for lang, part in parts.items()
    ]
    assert mixed_row.lang_pred == "aa" and 0.5 < mixed_row.score < 0.9
    assert (loanword_row.lang_pred, loanword_row.score, len(loanword_row.spans)) == (
        "aa",
        1.0,
        1,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    no_letter_rows = [(None, None), (1, ""), (2, "12 !? \u0301"), (2, "\u0301")]
    duplicate_row = (4, generate_text(1, 9, "cc"))
    long_row = (5, generate_text(1, 300_000, "bb"))
    rows = [*no_letter_rows, (3, "漢字 λόγος"), duplicate_row, duplicate_row, long_row]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        identify_languages(docs_df, model).select("doc_id", "lang_pred", "score"),
        [(doc_id, "und", 0.0) for doc_id, _ in no_letter_rows]
        + [(3, "aa", 0.0), (4, "cc", 1.0), (4, "cc", 1.0), (5, "bb", 1.0)],
    )
    assert (
        identify_languages(documents(spark, no_letter_rows[:2]), model).first().spans
        == []
    )
    assert filter_by_language(docs_df, model).dtypes == docs_df.dtypes
    assert_same_rows(
        filter_by_language(docs_df, model).select("doc_id"), [(4,), (4,), (5,)]
    )
    assert_same_rows(
        filter_by_language(docs_df, model, ["bb"]).select("doc_id"), [(5,)]
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": generate_text(doc_id, 20, lang), "lang": lang}
        for doc_id in range(20)
        for lang in ["bb" if is_held_out(doc_id) else "aa"]
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"aa"}
