"""Task-local similarity join: an R-tree over count vectors, followed by candidate verification.

Within each shingle group, the overlap of two sets is at most the smaller of their counts. Summing
these minima gives an upper bound on their total overlap. Using the upper corner of a bounding box
extends that bound to every set in the box.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from hirelake.llm.batches import find_runs, segment_sums

LEAF_POINTS = 16
FANOUT = 4


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least `threshold`, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class CountTree:
    """An R-tree over a subset of `points`, packed top-down along each node's widest dimension."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        self._points = points
        self._sizes = sizes
        self._members = members
        self._children = []
        if len(members) > LEAF_POINTS:
            coordinates = np.column_stack([sizes[members], points[members]])
            order = np.argsort(
                coordinates[:, np.ptp(coordinates, axis=0).argmax()], kind="stable"
            )
            splits = np.array_split(members[order], FANOUT)
            self._children = [CountTree(points, sizes, split) for split in splits]
        self._upper_corner = points[members].max(axis=0)
        self._least_size = sizes[members].min()
        self._greatest_size = sizes[members].max()

    def search(
        self, queries: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed rows, each with the higher-index `queries` that pass the overlap bound."""
        queries = queries[queries > self._members.min()]
        points = self._points[queries]
        sizes = self._sizes[queries]
        overlap = np.minimum(points, self._upper_corner).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(overlap, self._greatest_size)
        may_match = meets_jaccard_threshold(
            overlap, sizes + np.maximum(overlap, self._least_size), threshold
        )
        if not may_match.any():
            return
        queries = queries[may_match]
        points = points[may_match]
        sizes = sizes[may_match]
        for child in self._children:
            yield from child.search(queries, threshold)
        for member in () if self._children else self._members:
            overlap = np.minimum(points, self._points[member]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = meets_jaccard_threshold(
                overlap, sizes + self._sizes[member], threshold
            )
            yield member, queries[is_candidate & (queries > member)]


def find_candidate_pairs(
    vectors: Sequence[bytes], sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(row, candidates)` for sets whose count vectors show they could meet `threshold`.

    Each pair is emitted once. One tree is built per vector length, and longer vectors are folded
    down to that length to query it.
    """
    lengths = np.fromiter(map(len, vectors), np.int64)
    order = np.lexsort((sizes, lengths))
    for start, end in find_runs(lengths[order]):
        n_groups, max_size = lengths[order[start]], sizes[order[end - 1]]
        rows = order[start:]
        rows = rows[
            sizes[rows] * threshold.numerator <= max_size * threshold.denominator
        ]
        if len(rows) < 2:
            continue
        counts = (
            np.frombuffer(vectors[row], np.uint8).reshape(-1, n_groups) for row in rows
        )
        points = np.stack([segments.sum(axis=0, dtype=np.int32) for segments in counts])
        points = points.astype(np.min_scalar_type(points.max()))
        tree = CountTree(points, sizes[rows], np.arange(end - start))
        for member, candidates in tree.search(np.arange(len(rows)), threshold):
            yield rows[member], rows[candidates]


def verify_candidates(
    sets: Sequence[np.ndarray], row: int, candidates: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Filter `candidates` by exact Jaccard similarity to `row`. Each set must be sorted."""
    if not len(candidates):
        return candidates
    other_sets = [sets[candidate] for candidate in candidates]
    sizes = np.fromiter(map(len, other_sets), np.int64)
    shingles = np.concatenate(other_sets)
    is_shared = (
        sets[row].take(np.searchsorted(sets[row], shingles), mode="clip") == shingles
    )
    overlap = segment_sums(is_shared.astype(np.int64), sizes)
    return candidates[
        meets_jaccard_threshold(overlap, sizes + len(sets[row]), threshold)
    ]


def find_component_roots(
    vectors: Sequence[bytes],
    sizes: np.ndarray,
    threshold: Fraction,
    sets: Sequence[np.ndarray] | None = None,
) -> np.ndarray:
    """Return the lowest index in each set's connected component, with candidate pairs as edges.

    If `sets` is given, only pairs that pass exact verification become edges. Pairs already in the
    same component skip verification.
    """
    roots = np.arange(len(sizes))
    for row, candidates in find_candidate_pairs(vectors, sizes, threshold):
        candidates = candidates[roots[candidates] != roots[row]]
        if sets is not None:
            candidates = verify_candidates(sets, row, candidates, threshold)
        if len(candidates):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[candidates]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots
