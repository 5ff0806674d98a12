"""Locality-sensitive filtering of unit vectors using random one-dimensional projections.

Projected values are so dense near zero that a window around any vector contains a fixed fraction of
all others. A vector is therefore indexed only where it falls in either tail of a projection.
Similar vectors often fall in the same tails, while unrelated vectors rarely do.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hirelake.llm.batches import lengths_to_offsets, find_runs, align_batches_to_groups

# Expected number of collisions for a pair exactly at the similarity threshold.
EXPECTED_COLLISIONS = 12
# Shorter vectors are treated as zero-padded; otherwise the tails would not extend far enough.
MIN_DIMENSION = 64
DIRECTIONS_PER_BATCH = 2048
VECTORS_PER_BATCH = 2048
PAIRS_PER_BATCH = 500_000


@dataclass(frozen=True)
class Projections:
    """A family of `count` directions, tuned to find pairs with cosine similarity >= `threshold`."""

    count: int
    threshold: float
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, vector_count: int, threshold: float, seed: int = 0
    ) -> "Projections":
        """Choose a number of directions that balances projection cost against random collisions."""
        return cls(
            max(round(200 * math.sqrt(vector_count)), DIRECTIONS_PER_BATCH),
            threshold,
            seed,
        )

    @property
    def half_window(self) -> float:
        """The distance between a pair at the threshold, in standard deviations of a projection."""
        return max(math.sqrt(2 - 2 * self.threshold), 0.01)

    def least_collisions(self, recall: float) -> int:
        """Return the minimum number of collisions to require of a candidate pair.

        This is the highest count that a pair at the threshold reaches with probability >= `recall`.
        """
        collision_prob = EXPECTED_COLLISIONS / self.count
        miss_prob = 0.0
        for hits in range(self.count):
            outcome_prob = collision_prob**hits * (1 - collision_prob) ** (
                self.count - hits
            )
            miss_prob += math.comb(self.count, hits) * outcome_prob
            if miss_prob > 1 - recall:
                break
        if hits == 0:
            raise ValueError(f"The recall must be below {1 - miss_prob}")
        return hits

    def reach(self, dimension: int) -> float:
        """Find the tail cutoff at which a pair at the threshold averages `EXPECTED_COLLISIONS`.

        Projected onto the pair's plane, a direction has a uniform angle and a length with a known
        survival function. At each angle, it must be long enough to put both vectors past the
        cutoff, and short enough to keep them within one window.
        """
        angles = np.linspace(-np.pi / 2, np.pi / 2, 2048)
        cos_a = np.cos(angles)
        cos_b = np.cos(angles - math.acos(self.threshold))

        def tail_prob(cutoff: float, scale: np.ndarray) -> np.ndarray:
            squared_radius = (cutoff / np.maximum(scale, 1e-9)) ** 2 / dimension
            return np.maximum(1 - squared_radius, 0) ** (dimension / 2 - 1)

        separation_prob = tail_prob(self.half_window, np.abs(cos_a - cos_b))
        low, high = 0.0, math.sqrt(dimension)
        while high - low > 1e-4:
            mid = (low + high) / 2
            collision_prob = np.maximum(
                tail_prob(mid, np.minimum(cos_a, cos_b)) - separation_prob, 0
            ).mean()
            exceeds_target = collision_prob * self.count > EXPECTED_COLLISIONS
            low, high = (mid, high) if exceeds_target else (low, mid)
        return low

    def entries(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's index entries: a tail id (`end`) and absolute `value`, highest first.

        Vectors of different lengths use different projections.
        """
        lengths = vectors.value_lengths().to_numpy()
        entry_batches = []
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            normalized = rescale_vectors(
                vectors.take(rows).flatten().to_numpy().reshape(-1, length)
            )
            normalized = (
                normalized / np.linalg.norm(normalized, axis=1, keepdims=True)
            ).astype(np.float32)
            entry_batches += [
                (rows[idx], *entry) for idx, *entry in self._far_out(normalized)
            ]
        rows, tail_ids, values = map(np.concatenate, zip(*entry_batches, strict=True))
        order = np.lexsort((-values, rows))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(vectors))),
            pa.StructArray.from_arrays(
                [tail_ids[order], values[order]], ["end", "value"]
            ),
        )

    def collisions(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield (`left`, `right`) unit pairs, once per tail in which they are within a window.

        Input must be sorted by `end` and `low`. Each `unit` covers the values from `low` to `high`.
        """
        for batch in align_batches_to_groups(batches, "end"):
            units, low, high = (
                batch[name].to_numpy() for name in ("unit", "low", "high")
            )
            upper_bounds = high + self.half_window
            window_ends = np.empty(len(batch), np.int64)
            for start, end in find_runs(batch["end"].to_numpy()):
                positions = np.searchsorted(
                    low[start:end], upper_bounds[start:end], side="right"
                )
                window_ends[start:end] = start + positions
            pair_counts = window_ends - np.arange(len(batch)) - 1
            offsets = lengths_to_offsets(pair_counts)
            for start, end in find_runs(offsets[:-1] // PAIRS_PER_BATCH):
                rows = np.repeat(np.arange(start, end), pair_counts[start:end])
                match_rows = (
                    rows + 1 + np.arange(offsets[start], offsets[end]) - offsets[rows]
                )
                pair = units[rows], units[match_rows]
                yield pa.record_batch(
                    {"left": np.minimum(*pair), "right": np.maximum(*pair)}
                )

    def _far_out(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        length = unit_vectors.shape[1]
        dimension = max(length, MIN_DIMENSION)
        cutoff = self.reach(dimension)
        rng = np.random.default_rng([self.seed, length])
        batch_size = max(DIRECTIONS_PER_BATCH * MIN_DIMENSION // dimension, 1)
        for direction_start in range(0, self.count, batch_size):
            shape = (min(batch_size, self.count - direction_start), dimension)
            directions = rng.standard_normal(shape, np.float32)
            directions *= math.sqrt(dimension) / np.linalg.norm(
                directions, axis=1, keepdims=True
            )
            for start in range(0, len(unit_vectors), VECTORS_PER_BATCH):
                values = (
                    unit_vectors[start : start + VECTORS_PER_BATCH]
                    @ directions[:, :length].T
                ).ravel()
                indices = np.flatnonzero(np.abs(values) > cutoff)
                rows, columns = np.divmod(indices, len(directions))
                tail_ids = (length * self.count + direction_start + columns) * 2 + (
                    values[indices] < 0
                )
                yield start + rows, tail_ids, np.abs(values[indices])


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
