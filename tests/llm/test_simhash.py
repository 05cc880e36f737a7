import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from sensorweir.llm import queries
from sensorweir.llm.components import EDGE_SCHEMA, connected_components
from sensorweir.llm.pigeonring import find_hamming_edges
from sensorweir.llm.simhash import drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_dataframe


def plain_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(edges: list[tuple]) -> dict:
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def within_hamming_distance(max_distance: int, left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


@pytest.mark.usefixtures("either_join")
def test_connected_components_of_path_star_and_random_graphs_in_small_batches(spark):
    rng = random.Random(2)
    edges = [
        *[(node, node + 1) for node in range(150)],
        *[(1500, node) for node in range(1000, 1300)],
        *[(rng.randint(-500, -1), rng.randint(-500, -1)) for _ in range(250)],
    ]
    components_df = connected_components(
        make_dataframe(spark, EDGE_SCHEMA, edges), links_at_once=64
    )
    assert_same_rows(components_df, reference_components(edges).items())


@pytest.mark.parametrize(("distance", "bucket_limit"), [(1, 1024), (2, 16), (3, 1024)])
def test_hamming_edges_yield_same_components_as_all_pairs_search(
    spark, distance, bucket_limit
):
    rng, fingerprints = random.Random(distance), set()
    for num_variable_bits in (12, 24, 64, 64):
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randint(1, 4))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    edges_df = find_hamming_edges(
        make_dataframe(spark, "fingerprint bigint", zip(fingerprints)),
        distance,
        bucket_limit,
    )
    pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if within_hamming_distance(distance, *pair)
    ]
    assert (
        reference_components(list(map(tuple, edges_df.collect())))
        == reference_components(pairs)
        != {}
    )


def test_query_matches_brute_force(spark, tmp_path):
    near_duplicates = [
        f"{generate_text(seed, 500)} {generate_text(variant, variant % 5)}"
        for seed in (1, 2)
        for variant in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        "A  b",
        "a\nB",
        "É",
        "é",
        "a\xa0b c",
        generate_text(3, 70_000),
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts), -3))
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if within_hamming_distance(2, fingerprints[a], fingerprints[b])
    ]
    component_ids = reference_components(edges)
    assert any(
        fingerprints[doc_id] != fingerprints[component_ids[doc_id]]
        for doc_id in fingerprints
    )

    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, -3)]
    assert_same_rows(
        queries.near_duplicates(spark, write_corpus(tmp_path, documents=rows)),
        [
            (
                doc_id,
                f"{fingerprint:016x}",
                component_ids[doc_id],
                list(component_ids.values()).count(component_ids[doc_id]),
            )
            for doc_id, fingerprint in fingerprints.items()
        ],
    )


@pytest.mark.usefixtures("either_join")
def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    expected = [
        (1, generate_text(1, 50)),
        (1, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (4, None),
        (6, "hot"),
    ]
    duplicate_rows = [
        expected[0],
        expected[2],
        (None, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (5, ""),
    ]
    hot_key_rows = [(doc_id, "HOT") for doc_id in range(10, 1000)]
    docs_df = with_conflicting_columns(
        documents(spark, [*hot_key_rows, *duplicate_rows, *expected])
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.select("doc_id", "text"), expected)
