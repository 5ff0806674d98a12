import math

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm.embeddings import find_near_duplicate_embeddings
from hirelake.llm.projections import EXPECTED_COLLISIONS, Projections
from tests.support import make_df, brute_force_components, collect_sorted

SCHEMA = "vec_id long, embedding array<double>, node string, n_links string"


def embeddings(spark, vectors, ids=None):
    pairs = zip(ids or range(len(vectors)), vectors, strict=True)
    return make_df(
        spark,
        ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs),
        SCHEMA,
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("dimension", [2, 64, 300])
def test_collision_rate_at_threshold_matches_calibration(dimension):
    rng = np.random.default_rng(0)
    projections = Projections(8000, 0.9)
    left = unit(rng.standard_normal((1500, dimension)))
    sides = (
        pa.array(side.tolist())
        for side in (left, make_vectors_at_cosine(rng, left, 0.9))
    )
    collisions = []
    for left_entries, right_entries in zip(
        *(projections.entries(side).to_pylist() for side in sides), strict=True
    ):
        left_values = {entry["end"]: entry["value"] for entry in left_entries}
        distances = (
            abs(left_values.get(entry["end"], math.inf) - entry["value"])
            for entry in right_entries
        )
        collisions.append(
            sum(distance <= projections.half_window for distance in distances)
        )
    assert np.mean(collisions) == pytest.approx(EXPECTED_COLLISIONS, rel=0.25)
    assert np.mean(np.array(collisions) >= projections.least_collisions(0.99)) >= 0.98


def test_link_counts_and_components_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((300, 32)))
    chain = [base_vectors[:1]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.92))
    vectors = np.vstack(
        [
            base_vectors,
            *chain[1:],
            make_vectors_at_cosine(rng, base_vectors[10:40], 0.901) * 7,
            make_vectors_at_cosine(rng, base_vectors[40:70], 0.899),
            make_vectors_at_cosine(
                rng, np.repeat(base_vectors[70:71], 150, axis=0), 0.995
            ),
            make_vectors_at_cosine(
                rng, np.repeat(base_vectors[71:72], 100, axis=0), 0.95
            ),
            np.repeat(base_vectors[71:73], 60, axis=0),
        ]
    )
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    components = brute_force_components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )
    expected = [
        (n, adjacency[n].sum() - 1, min(members), n == min(members))
        for members in components
        for n in members
    ]
    result = find_near_duplicate_embeddings(
        embeddings(spark, vectors.tolist()), chunk_size=16
    )
    assert collect_sorted(result) == sorted(expected)


def test_invalid_vectors_have_no_links_and_all_rows_are_preserved(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    valid = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e-300, -0.0],
        [1e300, 1e299],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    ids = [*range(12), 20, 20, None, 21, 22, 23]
    assert collect_sorted(
        find_near_duplicate_embeddings(embeddings(spark, invalid + valid, ids))
    ) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]
