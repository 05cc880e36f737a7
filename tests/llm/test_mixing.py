from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from sensorweir.llm import queries
from sensorweir.llm.mixing import (
    sort_in_training_order,
    mix_sources,
    assign_pfair_slots,
    to_integer_weights,
)
from sensorweir.session import shuffling_into_at_most
from tests.llm.support import with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, make_dataframe

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def max_deviation(schedule: list, weights: dict) -> Fraction:
    counts = Counter()
    total_weight = sum(weights.values())
    max_lag = 0
    for prefix_length, source in enumerate(schedule, 1):
        counts[source] += 1
        lags = [
            abs(counts[name] - Fraction(prefix_length * weights[name], total_weight))
            for name in weights
        ]
        max_lag = max(max_lag, *lags)
    return max_lag


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 25), min_size=1, max_size=7).filter(any))
def test_pfair_lag_stays_below_one_block(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(assign_pfair_slots(weights))
        for slot in slots
    }
    schedule = [source_by_slot[slot] for slot in range(sum(weights))]
    assert max_deviation(schedule * 2, dict(enumerate(weights))) < 1


def test_integer_weights_preserve_ratios():
    assert to_integer_weights([2, 0, 4]) == [1, 0, 2]
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights([1, 1e-9]) == [100_000, 1]
    for weights in ([0, 0], [2, -1], [float("nan")]):
        with pytest.raises(ValueError):
            to_integer_weights(weights)


@pytest.mark.parametrize("block_docs", [1, 4])
def test_mixture_respects_weights_in_every_prefix(spark, block_docs):
    sources = ["hot"] * 600 + ["small"] * 7 + [None] * 150 + ["unwanted"] * 5
    weights = {"hot": 5, "small": 2, None: 3}
    docs_df = make_dataframe(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "", source) for doc_id, source in enumerate(sources)],
    )
    mixed_df = mix_sources(
        docs_df, {**weights, "absent": 9}, total_docs=403, block_docs=block_docs
    )
    sampled_rows = sort_in_training_order(mixed_df).collect()

    assert [row.position for row in sampled_rows] == list(range(403))
    assert (
        max_deviation([row.source for row in sampled_rows[::block_docs]], weights) < 1
    )
    for row in sampled_rows:
        assert row.release <= row.slot == row.position // block_docs < row.deadline
    for source in weights:
        source_rows, source_size = [
            row for row in sampled_rows if row.source == source
        ], sources.count(source)
        assert [row.epoch for row in source_rows] == [
            i // source_size for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    assert mixed_df.select("doc_id").distinct().count() == len(sources)


def test_edge_case_row_positions_are_independent_of_partitioning(spark):
    edge_case_rows = [
        (None, "a", "x"),
        (None, None, "x"),
        *[(1, "", None)] * 3,
        (2, "long " * 400_000, "y"),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(
            spark, DOCS_SCHEMA, edge_case_rows + [(n, "b", "x") for n in range(300)]
        )
    )
    baseline = mix_sources(docs_df.repartition(5)).toArrow()
    with shuffling_into_at_most(spark, 1):
        assert_same_rows(mix_sources(docs_df.coalesce(1)), baseline)
    assert sorted(baseline["position"].drop_null().to_pylist()) == list(range(306))
    assert set(baseline["size"].to_pylist()) == {"extra"}


def test_null_doc_ids_do_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(i if i % 2 else None, f"text {i}", "web") for i in range(4000)]
    mixed_df = mix_sources(make_dataframe(session, DOCS_SCHEMA, rows))
    positions, partition_ids = zip(
        *mixed_df.select("position", spark_partition_id()).collect()
    )
    assert sorted(positions) == list(range(4000))
    assert max(Counter(partition_ids).values()) < 1000


def test_null_doc_id_does_not_reorder_other_documents(spark):
    def get_ordered_ids(rows: list) -> list[int]:
        sampled_rows = sort_in_training_order(
            mix_sources(make_dataframe(spark, DOCS_SCHEMA, rows))
        ).collect()
        return [row.doc_id for row in sampled_rows if row.doc_id is not None]

    rows_with_ids = [(doc_id, f"text {doc_id}", "web") for doc_id in range(50)]
    assert get_ordered_ids([*rows_with_ids, (None, "text", "web")]) == get_ordered_ids(
        rows_with_ids
    )


def test_query_weights_sources_by_square_root_of_size(spark, tmp_path):
    rows = [
        {"doc_id": n, "source": "large" if n < 360 else "small"} for n in range(400)
    ]
    mixed_df = queries.source_mixture(spark, write_corpus(tmp_path, documents=rows))
    source_counts_df = sort_in_training_order(mixed_df).groupBy("source").count()
    assert_same_rows(source_counts_df, [("large", 300), ("small", 100)])
