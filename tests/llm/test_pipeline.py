import pytest

import corpus_pipeline
from sensorweir.llm import queries
from sensorweir.llm.dataflow import materialize
from sensorweir.llm.tables import read_corpus_table
from tests.llm.support import generate_text, with_conflicting_columns, write_corpus

BENCHMARK_ITEM = generate_text(900, 30)


def document(doc_id: int | None, text: str | None, lang="aa", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        *[document(n, generate_text(n, 60)) for n in range(36)],
        *[
            document(n, generate_text(n, 60, "bb"), "bb", "books")
            for n in range(36, 40)
        ],
        document(None, generate_text(40, 60), None, None),
        document(41, generate_text(41, 40_000)),
    ]
    unknown_language_rows = [
        document(50, None),
        document(51, ""),
        document(52, "λόγος " * 9, None),
    ]
    duplicate_rows = [
        clean_rows[0],
        document(60, generate_text(1, 60).upper()),
        document(61, f"{clean_rows[-1][1]} ka"),
    ]
    contaminated_row = document(70, f"{generate_text(70, 40)} {BENCHMARK_ITEM}")
    # The credential is fake test data.
    secret_row = document(80, f"{generate_text(80, 60)} password=madeup123")
    rows = [
        *clean_rows,
        *unknown_language_rows,
        *duplicate_rows,
        contaminated_row,
        secret_row,
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, BENCHMARK_ITEM)])

    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = [row[0] for row in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[50, 51, 52], [0, 60, 61], [70], []]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            expected_ids, key=str
        )

    redacted_row = docs_df.filter("doc_id = 80").first()
    assert redacted_row.text.endswith(
        "password=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    mixture = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert [row.position for row in mixture] == list(range(len(expected_ids)))
    assert sum(row.source == "books" for row in mixture) > 4


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.token_counts,
        queries.secret_report,
        queries.near_duplicates,
        queries.quality_scores,
        queries.document_languages,
        queries.contamination_report,
        queries.source_mixture,
        queries.repeated_substrings,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
