"""Build and search one segment of a permutation index (Amato and Savino, 2008) within a single task."""

from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import lengths_to_offsets

CELLS_PER_BATCH = 1 << 21
INITIAL_DEPTH_PER_NEIGHBOUR = 8
# Standard deviations added to closeness before scaling by norm, so high-norm vectors of average closeness get reranked.
SLACK_FACTOR = 1.5


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms. Zero vectors stay zero."""
    max_abs = np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny
    )
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (
        vectors / max_abs / np.maximum(scaled_norms, 1),
        (scaled_norms * max_abs).ravel(),
    )


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return one row per vector with the indices of its `k` nearest pivots by cosine similarity, nearest first."""
    batch_size = max(CELLS_PER_BATCH // len(pivots), 1)
    permutations = []
    for start in range(0, len(vectors), batch_size):
        distances = (
            -directions(vectors[start : start + batch_size])[0].astype(np.float32)
            @ pivots.T
        )
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        permutations.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(permutations)


def build_inverted_index(
    permutations: np.ndarray, num_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated posting lists of all pivots and their offsets.

    Each posting is a flat index into `permutations`, which encodes a vector and the pivot's position for that vector.
    """
    postings = np.argsort(permutations.ravel(), kind="stable").astype(np.int32)
    return postings, lengths_to_offsets(
        np.bincount(permutations.ravel(), minlength=num_pivots)
    )


@dataclass(frozen=True)
class Segment:
    """An index segment, with vectors sorted by id.

    `lengths` holds the norms of the centred vectors. `members` and `positions` hold each pivot's posting list: the
    vector indices, and the pivot's position in each vector's permutation.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    members: list[np.ndarray]
    positions: list[np.ndarray]

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        centre: np.ndarray,
        postings: np.ndarray,
        bounds: np.ndarray,
    ):
        """Create a segment from its stored vectors and the output of `build_inverted_index`."""
        members, positions = np.divmod(postings, len(postings) // len(ids))
        posting_lists = (
            np.split(column, bounds[1:-1])
            for column in (members.astype(np.intp), positions.astype(np.int16))
        )
        return cls(ids, vectors, directions(vectors - centre)[1], *posting_lists)

    def closeness(self, permutation: np.ndarray) -> np.ndarray:
        """Return the maximum possible Spearman footrule distance minus each vector's distance to `permutation`.

        A pivot missing from either permutation is ranked just past the end of the query's. Each shared pivot then
        reduces the footrule distance by twice the gap between the larger of its two positions and that end.
        """
        members = [self.members[pivot] for pivot in permutation]
        query_positions = np.repeat(
            np.arange(len(permutation), dtype=np.int16),
            [len(indices) for indices in members],
        )
        max_positions = np.maximum(
            np.concatenate([self.positions[pivot] for pivot in permutation]),
            query_positions,
        )
        return np.bincount(
            np.concatenate(members),
            2 * (len(permutation) - max_positions),
            len(self.ids),
        )

    def search(
        self, query_id: int, query: np.ndarray, permutation: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact inner products of the approximate top k vectors, excluding `query_id`.

        Candidates are reranked in order of footrule closeness, scaled by norm because inner products scale with it.
        The rerank depth is adaptive: it doubles until the top k stops changing or the whole segment has been scored.
        """
        closeness = self.closeness(permutation)
        ranking = np.argsort(
            (closeness.mean() - SLACK_FACTOR * closeness.std() - closeness)
            * self.lengths
        )
        ranking = ranking[self.ids[ranking] != query_id]
        top_k, scores = ranking[:0], np.empty(0)
        num_scored = 0
        depth = INITIAL_DEPTH_PER_NEIGHBOUR * k
        while num_scored < len(ranking):
            num_previous = len(top_k)
            batch = ranking[num_scored:depth]
            top_k = np.concatenate([top_k, batch])
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", self.vectors.take(batch, axis=0), query)]
            )
            candidates = np.flatnonzero(~(scores < np.sort(scores)[-k:][0]))
            selected = candidates[
                np.lexsort((top_k[candidates], -scores[candidates]))[:k]
            ]
            top_k, scores = top_k[selected], scores[selected]
            if candidates[-1] < num_previous:
                break
            num_scored, depth = depth, 2 * depth
        return self.ids[top_k], scores
