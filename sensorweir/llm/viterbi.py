"""Vectorised Viterbi decoding with a penalty for each state change."""

from collections.abc import Callable

import numpy as np

LANE_STEPS = 128


def viterbi(
    scores: np.ndarray, penalties: np.ndarray, lane_steps: int = LANE_STEPS
) -> np.ndarray:
    """Return the best state path for `scores` of shape (states, steps). Ties avoid a state change.

    `penalties` is the cost of changing state after each step, and is 0 at sequence boundaries.
    Steps are split into lanes that are processed in lockstep, so even a single long sequence is
    vectorised. The result is identical to sequential decoding.
    """
    n_states, n_steps = scores.shape
    n_lanes = -(-n_steps // lane_steps)
    padding = (0, -n_steps % lane_steps)
    emissions = np.pad(scores, [(0, 0), padding]).reshape(n_states, n_lanes, lane_steps)
    emissions = np.ascontiguousarray(emissions.transpose(2, 0, 1))
    switch_scores = (
        -np.pad(penalties, padding).astype(scores.dtype).reshape(n_lanes, lane_steps).T
    )

    # Score of the best path ending in each state, relative to the best path overall.
    relative_scores = np.empty_like(emissions)
    path = np.empty((lane_steps, n_lanes), np.intp)

    def forward(prev_scores: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        path_scores = emissions.take(lanes, axis=2)
        for step_scores, switch_score in zip(
            path_scores, switch_scores.take(lanes, axis=1)
        ):
            step_scores += prev_scores
            step_scores -= step_scores.max(axis=0)
            prev_scores = np.maximum(step_scores, switch_score)
        relative_scores[:, :, lanes] = path_scores
        return prev_scores

    def backtrack(next_states: np.ndarray, reversed_lanes: np.ndarray) -> np.ndarray:
        lanes = n_lanes - 1 - reversed_lanes
        columns = np.arange(len(reversed_lanes))
        path_scores = relative_scores.take(lanes, axis=2)
        switch_score = switch_scores.take(lanes, axis=1)[:, None]
        states = path_scores.argmax(axis=1)
        keep_state = (path_scores >= switch_score) & (switch_score < 0)
        for step in reversed(range(lane_steps)):
            states[step] = next_states = np.where(
                keep_state[step, next_states, columns], next_states, states[step]
            )
        path[:, lanes] = states
        return next_states

    _run_until_converged(forward, np.zeros((n_states, n_lanes), scores.dtype))
    _run_until_converged(backtrack, np.zeros((1, n_lanes), np.intp))
    return path.T.ravel()[:n_steps]


def _run_until_converged(
    run_pass: Callable[[np.ndarray, np.ndarray], np.ndarray], inputs: np.ndarray
) -> None:
    """Run all lanes from a guess, then rerun any whose input differs from the prior lane's output.

    The influence of a lane's input fades quickly, so nearly all lanes converge within two passes.
    """
    n_lanes = inputs.shape[1]
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        has_next = stale_lanes + 1 < n_lanes
        outputs = run_pass(inputs[:, stale_lanes], stale_lanes)[:, has_next]
        stale_lanes = stale_lanes[has_next] + 1
        has_changed = (outputs != inputs[:, stale_lanes]).any(axis=0)
        inputs[:, stale_lanes] = outputs
        stale_lanes = stale_lanes[has_changed]
