"""Find the most similar names for each metric with an exact branch-and-bound search.

A candidate's score is its edit distance to the metric plus that of its head, the first half of its
underscore-separated tokens. Names are sorted so that similar ones are adjacent, and a metric's
neighbours give an upper bound on the scores of its best candidates. The names are also indexed in
a prefix tree. Each metric traverses it with equi-joins, pruning branches whose lower bound exceeds
that upper bound.

A few tokens or digits are enough to prune a branch of any size. In a catalogue that grows by
numbering or by combining tokens, each metric is therefore compared with a shrinking fraction of
the names. If few names share their first two tokens, pruning is ineffective and each metric is
compared with most of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    call_function,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    regexp_replace,
    repeat,
    reverse,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
)

from sensorweir.functions.columns import evaluate_once
from sensorweir.operators.joins import lookup_join, make_lookup_joiner
from sensorweir.operators.ordered import top_n_per_key, with_row_number
from sensorweir.session import checkpointed, task_slots

_TEXT_COLUMNS = ("related", "head")
_PAD_CHAR = "\0"
# Branches are either nested or disjoint, so the minimum name and name count uniquely identify one.
_BRANCH_TYPE = "struct<related string, names bigint>"
# Number of neighbours scored on each side of a metric, per requested result.
_NEIGHBOURS_PER_RESULT = 4
_CHARS_PER_LEVEL = 2
_LEVELS_PER_CHECKPOINT = 4


def related_names(names: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` lowest-scoring other names per distinct `metric`; break ties by name."""
    candidates = sort_candidates(checkpointed(names))
    join_branches = make_lookup_joiner(build_prefix_tree(candidates), ["parent"])
    searches = init_searches(candidates, top_n)
    while True:
        for _ in range(_LEVELS_PER_CHECKPOINT):
            searches = expand_searches(join_branches(searches))
        searches = checkpointed(searches)
        if searches.filter(col("parent.names") > 1).isEmpty():
            break
    scored = searches.select("metric", "parent.related", "score").filter(
        "related != metric"
    )
    top_matches = top_n_per_key(
        scored, ["metric"], ["score", "related"], top_n, "place"
    )
    return top_matches.select("metric", "place", "related", "score")


def sort_candidates(names: DataFrame) -> DataFrame:
    """Return each name as `related` with its `head`, ranked forwards and reversed (`from_end`).

    `position` orders names by their digit-masked form first, then by their digits.
    """
    name = col("metric")
    sort_text = when(col("from_end"), reverse(name)).otherwise(name)
    candidates = names.withColumn("from_end", explode(lit([False, True]))).select(
        "from_end",
        name.alias("related"),
        array_join(F.slice(split(name, "_"), 1, _head_token_count(name)), "_").alias(
            "head"
        ),
        concat_ws(_PAD_CHAR, _mask_digits(sort_text), sort_text).alias("key"),
    )
    return checkpointed(
        with_row_number(candidates, ["from_end"], ["key"], "position").drop("key")
    )


def init_searches(candidates: DataFrame, top_n: int) -> DataFrame:
    """Start one search per `metric`, with a null `parent` so that it joins to the tree root.

    The upper bound `bar` holds the score and name of the metric's `top_n`-th best neighbour.
    """
    position = col("position")
    max_offset = top_n * _NEIGHBOURS_PER_RESULT
    neighbour_positions = array_remove(
        sequence(position - max_offset, position + max_offset), position
    )
    neighbours = candidates.select(
        col("related").alias("metric"),
        "from_end",
        explode(neighbour_positions).alias("position"),
    ).join(candidates, ["from_end", "position"])
    score = sum(levenshtein(column, "metric") for column in _TEXT_COLUMNS)
    ranked = sort_array(collect_set(struct(score.alias("score"), "related")))
    # Names are small but expensive to compare, so data size must not determine the partition count.
    return (
        neighbours.repartition(task_slots(candidates.sparkSession), "metric")
        .groupBy("metric")
        .agg(array_max(F.slice(ranked, 1, top_n)).alias("bar"))
        .withColumn("parent", lit(None).cast(_BRANCH_TYPE))
    )


def build_prefix_tree(candidates: DataFrame) -> DataFrame:
    """Build (`parent`, `branch`) edges, with bounding balls for each branch's names and heads.

    Names are split by head token count, which dominates the score, then by digit-masked form and
    then by digits. The root's parent is null. Each leaf also has a self-loop, so a search that
    reaches a leaf stays there.
    """
    name = col("related")
    masked_key = concat_ws("_", _head_token_count(name), _mask_digits(name))
    digits = regexp_replace(name, "[^0-9]", "")
    masked_levels = (F.length("shape") / _CHARS_PER_LEVEL).cast("int") + 1

    def prefix_at(level: Column) -> Column:
        return struct(
            level.alias("level"),
            left("shape", level * _CHARS_PER_LEVEL).alias("shape"),
            left("digits", level - masked_levels).alias("digits"),
        )

    level = col("level")
    prefixes = checkpointed(
        candidates.filter(~col("from_end"))
        .select(*_TEXT_COLUMNS, masked_key.alias("shape"), digits.alias("digits"))
        .repartitionByRange(task_slots(candidates.sparkSession), "shape", "digits")
        .withColumn(
            "level", explode(sequence(lit(0), masked_levels + F.length("digits")))
        )
        .groupBy(
            prefix_at(level).alias("prefix"), prefix_at(level - 1).alias("shorter")
        )
        .agg(
            struct(F.min(name), count("*")).cast(_BRANCH_TYPE).alias("branch"),
            *[_text_bounds(col(column)).alias(column) for column in _TEXT_COLUMNS],
        )
    )
    internal_nodes = prefixes.filter(col("branch.names") > 1).select(
        col("prefix").alias("shorter"), col("branch").alias("parent")
    )
    is_new_branch = (col("prefix.level") == 0) | (
        col("branch.names") < col("parent.names")
    )
    leaf_parents = when(col("branch.names") == 1, array("parent", "branch"))
    return (
        lookup_join(prefixes, internal_nodes, ["shorter"], "left")
        .filter(is_new_branch)
        .select(
            "parent",
            "branch",
            *[_bounding_ball(col(column)).alias(column) for column in _TEXT_COLUMNS],
        )
        .withColumn("parent", explode(leaf_parents.otherwise(array("parent"))))
        .transform(checkpointed)
    )


def expand_searches(candidate_branches: DataFrame) -> DataFrame:
    """Advance each search one level, pruning branches that cannot meet its upper bound `bar`.

    `score` is a lower bound for the branch and is exact for a leaf: by the triangle inequality, no
    string in a bounding ball is closer than the distance to its pivot minus its radius.
    """
    metric = col("metric")
    name_ball = col("related")
    head_ball = col("head")
    # The head's length difference dominates the score, which keeps the Levenshtein threshold low.
    max_edits = greatest(
        col("bar.score") - _length_gap(head_ball) + name_ball.radius, lit(0)
    )
    pivot_distance = call_function("levenshtein", name_ball.pivot, metric, max_edits)
    name_lower_bound = greatest(
        col("to_pivot") - name_ball.radius, _length_gap(name_ball)
    )
    head_lower_bound = greatest(
        levenshtein(head_ball.pivot, metric) - head_ball.radius, _length_gap(head_ball)
    )
    return (
        candidate_branches.filter(
            _length_gap(name_ball) + _length_gap(head_ball) <= col("bar.score")
        )
        .withColumn("to_pivot", evaluate_once(pivot_distance))
        .filter(col("to_pivot") >= 0)
        .withColumn("score", evaluate_once(name_lower_bound + head_lower_bound))
        .filter(struct("score", "branch.related") <= col("bar"))
        .select("metric", "bar", col("branch").alias("parent"), "score")
    )


def _head_token_count(name: Column) -> Column:
    return shiftright(size(split(name, "_")), 1)


def _mask_digits(text: Column) -> Column:
    return regexp_replace(text, "[0-9]", "0")


def _text_bounds(text: Column) -> Column:
    """Aggregate the min and max of the strings, the reversed strings and their lengths."""
    return struct(
        F.min(text).alias("first"),
        F.max(text).alias("last"),
        F.min(reverse(text)).alias("first_reversed"),
        F.max(reverse(text)).alias("last_reversed"),
        F.min(F.length(text)).alias("shortest"),
        F.max(F.length(text)).alias("longest"),
    )


def _bounding_ball(bounds: Column) -> Column:
    """Convert string bounds to a length range and a pivot within `radius` edits of every string.

    The pivot is the common prefix and common suffix, with padding in between.
    """
    prefix_length = _common_prefix_length(bounds.first, bounds.last)
    suffix_length = least(
        _common_prefix_length(bounds.first_reversed, bounds.last_reversed),
        bounds.shortest - prefix_length,
    )
    radius = bounds.longest - prefix_length - suffix_length
    pivot = concat(
        left(bounds.first, prefix_length),
        repeat(lit(_PAD_CHAR), radius),
        right(bounds.first, suffix_length),
    )
    return struct(
        pivot.alias("pivot"),
        radius.alias("radius"),
        bounds.shortest.alias("shortest"),
        bounds.longest.alias("longest"),
    )


def _length_gap(ball: Column) -> Column:
    length = F.length("metric")
    return greatest(ball.shortest - length, length - ball.longest, lit(0))


def _common_prefix_length(first: Column, last: Column) -> Column:
    """Return the length of the prefix shared by two strings, and so by all that sort between."""
    lengths = sequence(lit(0), least(F.length(first), F.length(last)))
    return array_max(F.filter(lengths, lambda n: left(first, n) == left(last, n)))
