"""Vectorised suffix array construction and search over the symbols of a single shard."""

import numpy as np

from sensorweir.llm.batches import mark_run_starts


def compute_suffix_ranks(
    symbols: np.ndarray, ends: np.ndarray, prefix_length: int = 1
) -> np.ndarray:
    """Rank each suffix of a set of concatenated strings by the number of smaller suffixes.

    `ends` maps each position to the end offset of its string. Equal suffixes get equal ranks, and
    a suffix sorts before any longer one that starts with it. Each symbol may encode the next
    `prefix_length` characters.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each pass.
    """
    size = len(symbols)
    ranks = np.empty(size, np.int64)
    tied = sorted_positions = np.arange(size)
    keys = symbols
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_starts = np.flatnonzero(mark_run_starts(keys[order]))
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[tied] = np.repeat(sorted_positions[group_starts], group_sizes)

        has_more = tied + prefix_length < ends[tied]
        unresolved = np.repeat(
            (group_sizes > 1) & np.logical_or.reduceat(has_more, group_starts),
            group_sizes,
        )
        tied = tied[unresolved]
        sorted_positions = sorted_positions[unresolved]
        has_more = has_more[unresolved]
        next_ranks = np.where(
            has_more, ranks.take(tied + prefix_length, mode="clip") + 1, 0
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        prefix_length *= 2
    return ranks


def batch_lower_bound(
    next_symbols: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Run vectorised binary searches over ranges of `suffixes`, each sorted by `next_symbols`.

    For each target, return the first index in [`low`, `high`) whose symbol is at least the target,
    or `high` if there is none.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = next_symbols[suffixes[mid]] < targets[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
        active = active[low[active] < high[active]]
    return low
