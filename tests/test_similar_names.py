import random
from functools import cache

import pytest
from pyspark.sql.functions import col

from sensorweir.operators import joins, similar_names
from sensorweir.session import checkpointed
from tests.support import assert_same_rows, make_dataframe

WORDS = """active broker bytes consumer count errors failed fetch flush gc heap idle jvm kafka lag
latency leader log max memory messages network offset partition pool produce producer queue rate
replica request response seconds server size thread time topic total used""".split()


@cache
def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force_matches(names):
    def get_prefix(name):
        tokens = name.split("_")
        return "_".join(tokens[: len(tokens) // 2])

    for metric in names:
        scored = sorted(
            (
                edit_distance(candidate, metric)
                + edit_distance(get_prefix(candidate), metric),
                candidate,
            )
            for candidate in names - {metric}
        )
        for rank, (score, candidate) in enumerate(scored[:5], 1):
            yield metric, rank, candidate, score


def generate_mixed_names():
    rng = random.Random(4)
    numbered_names = {
        f"app_{rng.randrange(130)}_{kind}" for kind in ["in_total", "lag"] * 45
    }
    random_names = {
        "".join(rng.choices("ab_é𝄞", k=rng.randrange(9))) for _ in range(50)
    }
    return numbered_names | random_names | {"", "up", "UP", "_", "a\0b"}


def generate_multiword_names(count):
    """Generate unique names of three to six random words, less alike than real metric names."""
    rng, names = random.Random(1), {}
    while len(names) < count:
        names["_".join(rng.sample(WORDS, rng.randint(3, 6)))] = None
    return list(names)


def generate_nested_prefix_names():
    """Generate nested prefixes to force a deep tree, plus names containing the padding character."""
    names_with_padding = {f"a0\0{suffix}" for suffix in ("", "0", "0x", "0y")}
    return {"ab" * n for n in range(14)} | {"a", "a0", "a1"} | names_with_padding


def count_comparisons_per_search(spark, names, metrics):
    """Return the mean comparisons per metric as (all branches, single-name branches)."""
    candidates = similar_names.sort_candidates(
        make_dataframe(spark, "metric string", zip(names))
    )
    tree = similar_names.build_prefix_tree(candidates).filter("NOT parent <=> branch")
    searches = similar_names.init_searches(candidates, 5).filter(
        col("metric").isin(metrics)
    )
    branch_comparisons = leaf_comparisons = 0
    while not searches.isEmpty():
        joined_df = checkpointed(joins.null_safe_join(searches, tree, ["parent"]))
        branch_comparisons += joined_df.count()
        leaf_comparisons += joined_df.filter("branch.names = 1").count()
        searches = similar_names.expand_searches(joined_df)
    return branch_comparisons / len(metrics), leaf_comparisons / len(metrics)


@pytest.mark.parametrize(
    "names",
    [
        generate_mixed_names(),
        set(generate_multiword_names(100)),
        generate_nested_prefix_names(),
        {"a_b", "a_c", "up"},
        {"alone"},
    ],
    ids=len,
)
def test_pruned_search_matches_brute_force(spark, names):
    actual_df = similar_names.related_names(
        make_dataframe(spark, "metric string", zip(names))
    )
    assert_same_rows(actual_df, brute_force_matches(names))


def test_search_matches_brute_force_when_tree_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    actual_df = similar_names.related_names(
        make_dataframe(spark, "metric string", zip(generate_mixed_names()))
    )
    assert_same_rows(actual_df, brute_force_matches(generate_mixed_names()))


def test_search_prunes_names_that_differ_by_a_number(spark):
    names = [
        f"metrics_app_{n}_streaming_{kind}"
        for n in range(1000)
        for kind in ("rate", "lag")
    ]
    _, leaf_comparisons = count_comparisons_per_search(spark, names, names)
    assert leaf_comparisons < 100


def test_comparisons_grow_sublinearly_for_multiword_names(spark):
    names = generate_multiword_names(51_200)
    subset_comparisons, _ = count_comparisons_per_search(
        spark, names[: len(names) // 16], names[:20]
    )
    full_comparisons, _ = count_comparisons_per_search(spark, names, names[:20])
    assert full_comparisons < 8 * subset_comparisons
    assert full_comparisons < len(names) / 2
