"""Batched Viterbi decoding with a constant penalty for every label transition."""

import numpy as np

# Rows per lane. Steps within a lane run sequentially, vectorised across all lanes.
_LANE_STEPS = 64


def viterbi_decode(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Choose a label (column of the integer ``scores``) per row to maximise each sequence's total.

    ``is_sequence_start`` marks the first row of each sequence, and each label change within a
    sequence costs ``penalty``. Ties are broken by keeping the label, then by the lowest column.
    """
    num_rows = len(scores)
    if not num_rows:
        return np.zeros(0, np.int64)
    relative_scores = _forward_pass(scores, is_sequence_start, penalty)
    best_labels = relative_scores.argmax(axis=1)

    # A path entered its current label at the latest row where switching from the previous best
    # label was worth the penalty. This allows backtracking by whole spans, in all sequences at once.
    is_span_start = (
        np.roll(relative_scores < -penalty, 1, axis=0) | is_sequence_start[:, None]
    )
    row_indices = np.arange(num_rows, dtype=np.int32)
    span_start = np.maximum.accumulate(is_span_start * row_indices[:, None], axis=0)
    start_labels = np.full(num_rows, -1)
    ends = np.flatnonzero(np.roll(is_sequence_start, -1))
    while len(ends):
        starts = span_start[ends, best_labels[ends]]
        start_labels[starts] = best_labels[ends]
        ends = starts[~is_sequence_start[starts]] - 1
    return start_labels[np.maximum.accumulate((start_labels >= 0) * row_indices)]


def _forward_pass(
    scores: np.ndarray, is_sequence_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Compute the best path score for each row and label, relative to that row's maximum.

    Rows are split into lanes, each starting from a guessed initial state. Any lane whose initial
    state differs from its predecessor's final state is recomputed, until convergence. The penalty
    bounds the score gap carried between rows, so the initial state soon stops mattering and two
    passes usually give the exact result.
    """
    num_rows, num_labels = scores.shape
    padding = -num_rows % _LANE_STEPS
    step_scores = np.pad(scores, ((0, padding), (0, 0))).reshape(
        -1, _LANE_STEPS, num_labels
    )
    step_scores = step_scores.transpose(1, 2, 0)
    is_continuation = (
        np.pad(~is_sequence_start, (0, padding)).reshape(-1, _LANE_STEPS).T
    )

    relative_scores = np.empty(step_scores.shape, np.int32)
    initial_states = np.zeros(step_scores.shape[1:], np.int32)
    stale_lanes = np.arange(step_scores.shape[2])
    while len(stale_lanes):
        lane_scores = step_scores.take(stale_lanes, axis=2)
        carry_mask = is_continuation.take(stale_lanes, axis=1)
        state = initial_states.take(stale_lanes, axis=1)
        for step in range(_LANE_STEPS):
            state = np.maximum(state, -penalty) * carry_mask[step] + lane_scores[step]
            lane_scores[step] = state = state - state.max(axis=0)
        relative_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = (
            np.flatnonzero(
                (relative_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
            )
            + 1
        )
        initial_states[:, 1:] = relative_scores[-1, :, :-1]
    return relative_scores.transpose(2, 0, 1).reshape(-1, num_labels)[:num_rows]
