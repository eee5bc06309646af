"""Batched Viterbi decoding of texts, given a score per word and label and a penalty for switching labels.

Both Viterbi passes are sequential, which is slow in NumPy unless each step is vectorized over many words. Each pass
therefore starts at every text boundary and also, speculatively, at evenly spaced words in between. A scan overwrites
the speculative results ahead of it until it reaches one that matches its own. The penalty limits the influence of
earlier words, so scans usually converge within a few steps. The result is identical to decoding each text sequentially.
"""

import numpy as np

SPECULATIVE_STEPS = 512
NO_LABEL = -1


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's best label, given one row of scores per word. Ties favor the current label, then the first."""
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[offsets] = True
    speculative_starts = np.arange(0, len(scores), len(scores) // SPECULATIVE_STEPS + 1)
    path_scores = _forward_pass(
        np.ascontiguousarray(scores.T), is_boundary, speculative_starts, switch_penalty
    )
    return _backtrack(
        path_scores.argmax(axis=0),
        path_scores >= -switch_penalty,
        is_boundary,
        speculative_starts,
    )


def _forward_pass(
    emissions: np.ndarray,
    is_boundary: np.ndarray,
    speculative_starts: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return the best path score per label and word, relative to that word's maximum. 1 marks unvisited words."""
    path_scores = np.ones_like(emissions)
    positions = np.union1d(np.flatnonzero(is_boundary[:-1]), speculative_starts)
    while len(positions):
        prev_scores = np.where(
            is_boundary[positions],
            0,
            np.maximum(path_scores.take(positions - 1, axis=1), -switch_penalty),
        )
        new_scores = emissions.take(positions, axis=1) + prev_scores
        new_scores -= new_scores.max(axis=0)
        changed = (new_scores != path_scores.take(positions, axis=1)).any(axis=0)
        path_scores[:, positions] = new_scores
        positions = positions[changed & ~is_boundary[positions + 1]] + 1
    return path_scores


def _backtrack(
    best_labels: np.ndarray,
    keep_label: np.ndarray,
    is_boundary: np.ndarray,
    speculative_starts: np.ndarray,
) -> np.ndarray:
    """Assign each word the next word's label, unless switching from its own best label costs less."""
    labels = np.full(len(best_labels) + 1, NO_LABEL)
    positions = np.union1d(np.flatnonzero(is_boundary[1:]), speculative_starts)
    while len(positions):
        next_labels = np.where(
            is_boundary[positions + 1], NO_LABEL, labels[positions + 1]
        )
        new_labels = np.where(
            (next_labels != NO_LABEL) & keep_label[next_labels, positions],
            next_labels,
            best_labels[positions],
        )
        changed = new_labels != labels[positions]
        labels[positions] = new_labels
        positions = positions[changed & ~is_boundary[positions]] - 1
    return labels[:-1]
