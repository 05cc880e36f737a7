import zlib

import numpy as np
import pyarrow as pa
import pytest

from sensorweir.llm import queries
from sensorweir.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from sensorweir.llm.text_statistics import STATISTICS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_dataframe


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def example(doc_id: int) -> str:
    """Return clean text for odd IDs and deliberately corrupted text for even IDs."""
    text = generate_text(doc_id, 30 + doc_id)
    return text if doc_id % 2 else text.replace(" ", "### ")


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 8192, 0).of(
        pa.array(list(points))
    )
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).max() < 0.05


def test_isotonic_curve_pools_only_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(1, 0, 0), (1, 1, 1), (3, 6, 0), (2, 6, 2)]
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_distributed_fit_solves_ridge_normal_equations(spark):
    points = np.random.default_rng(2).random((200, len(STATISTICS)), np.float32)
    labels = (points[:, 0] > points[:, 1]).astype(float)
    rows = zip(points.tolist(), labels.tolist())
    train_df = make_dataframe(
        spark, "statistics array<float>, label double", rows
    ).repartition(3)
    model = fit_quality_model(train_df, features=32, ridge=0.5)
    z = model.features.of(pa.array(list(points)))
    assert (z.T @ z + 0.5 * np.eye(33)) @ model.weights == pytest.approx(z.T @ labels)


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out_rows if labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    docs = [{"doc_id": doc_id, "text": example(doc_id)} for doc_id in range(60)]

    def compute_scores(flip_held_out: bool):
        labels = [
            (doc_id, doc_id % 2 ^ (flip_held_out and is_held_out(doc_id)), 0)
            for doc_id in range(60)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        scored_rows = queries.quality_scores(spark, corpus_dir).collect()
        return [(row.doc_id, round(row.score, 6)) for row in scored_rows]

    assert_same_rows(compute_scores(False), compute_scores(True))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    labelled_rows = [(doc_id, example(doc_id)) for doc_id in range(40)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, example(41)),
        labelled_rows[2],
        (99, generate_text(1, 200_000)),
    ]
    labels = [
        *[(doc_id, doc_id % 2) for doc_id in range(40)],
        (3, 1),
        (4, None),
        (None, 0),
        (500, 1),
    ]
    scored_rows = score_quality(
        with_conflicting_columns(documents(spark, labelled_rows + edge_case_rows)),
        with_conflicting_columns(
            make_dataframe(spark, "doc_id bigint, quality int", labels)
        ),
    ).collect()
    assert len(scored_rows) == len(labelled_rows + edge_case_rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert dict(scored_rows)[2] < 0.2 and dict(scored_rows)[None] > 0.8
