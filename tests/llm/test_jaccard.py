import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hirelake.llm import set_blocks
from hirelake.llm.count_tree import find_candidate_pairs
from hirelake.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from hirelake.llm.shingles import count_vector, shingle_set
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, generate_words
from tests.support import brute_force_components, collect_sorted


def plain_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def is_similar(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingles = list(map(plain_shingles, texts))
    clusters = brute_force_components(
        range(len(shingles)), lambda i, j: is_similar(shingles[i], shingles[j])
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), min(cluster))
        for cluster in clusters
        for doc_id in cluster
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Pairs above and below the threshold, a transitive chain, a large cluster, and boilerplate."""
    rng = random.Random(3)
    docs = []
    for length in (6, 30, 100, 250, 262, 300, 520, 1100):
        words = generate_words(rng, length)
        docs += [words[: round(length * ratio)] for ratio in (1, 0.76, 0.56)]
        docs += [
            edited(rng, words, round(length * ratio)) for ratio in (0.025, 0.03, 0.035)
        ]
    chain_words, cluster_words, boilerplate = (
        generate_words(rng, length) for length in (400, 120, 60)
    )
    docs += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    docs += [edited(rng, cluster_words, rng.randrange(6)) for _ in range(120)]
    docs += [generate_words(rng, rng.randrange(8, 40)) + boilerplate for _ in range(80)]
    rng.shuffle(docs)
    return list(map(" ".join, docs))


def test_candidate_pairs_include_all_similar_pairs_and_prune_most_others(texts):
    shingles = [shingle_set(text.encode(), 5) for text in texts]
    reference_sets = list(map(plain_shingles, texts))
    sizes = np.array([*map(len, shingles)])
    candidates = find_candidate_pairs(
        list(map(count_vector, shingles)), sizes, Fraction(3, 4)
    )
    pairs = [
        tuple(sorted((row, match))) for row, matches in candidates for match in matches
    ]
    all_pairs = list(combinations(range(len(texts)), 2))
    assert len(set(pairs)) == len(pairs) < len(all_pairs) / 4
    assert set(pairs) >= {
        (a, b) for a, b in all_pairs if is_similar(reference_sets[a], reference_sets[b])
    }


def test_clusters_match_brute_force(spark, texts):
    texts = [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tb",
        "a  B",
        "É",
        "é",
        "a b",
    ]
    assert collect_sorted(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("common_shingles", [0, 100])
def test_chunking_and_common_shingle_count_do_not_change_clusters(
    spark, as_if_large, monkeypatch, texts, common_shingles
):
    monkeypatch.setattr(set_blocks, "COMMON_SHINGLES", common_shingles)
    result = cluster_near_duplicates(documents(spark, texts), chunk_size=16)
    assert collect_sorted(result) == brute_force_clusters(texts)


def test_links_are_counted_once_per_endpoint(spark, texts):
    texts = [*texts, *texts[:40], None, None]
    shingles = list(map(plain_shingles, texts))
    expected = [
        sum(is_similar(left, right) for right in shingles) - bool(left)
        for left in shingles
    ]
    result = cluster_near_duplicates(
        documents(spark, texts), chunk_size=32, with_links=True
    )
    assert collect_sorted(result, "doc_id", "n_links") == list(enumerate(expected))


def test_distinct_texts_with_same_id_are_clustered_independently(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "", "", "x y", "x y"]
    result = cluster_near_duplicates(documents(spark, texts, doc_id=[2, 3, 2, 3, 3, 1]))
    assert collect_sorted(result) == [
        (1, 1, 1),
        (2, 0, 2),
        (2, 3, 2),
        (3, 0, 3),
        (3, 1, 1),
        (3, 4, 2),
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u v", "p q r s t u v w x"]
    result = cluster_near_duplicates(documents(spark, texts))
    assert collect_sorted(result) == [(0, 3, 0), (1, 4, 0), (2, 3, 2), (3, 5, 3)]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    df = documents(
        spark, ["a b", "a b", "A B", "a b", None, ""], doc_id=[2, 2, 3, None, 4, 5]
    )
    df = df.withColumns(dict.fromkeys(["component_id", "node", "stays"], lit("own")))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "node") == [
        (None, "own"),
        (2, "own"),
        (4, "own"),
        (5, "own"),
    ]
