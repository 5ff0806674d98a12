import random
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from hirelake.llm import simhash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, generate_words
from tests.support import make_df, get_physical_plan, collect_sorted

SPARK_SEED = 42


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text: str | None) -> int:
    bit_sums = [0] * 64
    terms = regex.findall(simhash.TERM.replace(r"\s", r" \t-\r"), (text or "").lower())
    for term, frequency in Counter(terms).items():
        length = min(len(term), 16)
        packed_term = xxh64_intdigest(term.encode(), SPARK_SEED) // 16 * 16 + length - 1
        term_hash = xxh64_intdigest(packed_term.to_bytes(8, "little"), SPARK_SEED)
        for bit in range(64):
            bit_sums[bit] += (
                (1 if term_hash >> bit & 1 else -1) * length * min(frequency, 3)
            )
    return to_signed_int64(sum(2**bit for bit in range(64) if bit_sums[bit] > 0))


def test_fingerprints_match_reference_weighted_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab cd",
        " ".join(generate_words(random.Random(0), 3000)),
    ]
    df = documents(spark, texts).withColumns(
        dict.fromkeys(["hash", "weight", "terms"], lit(1))
    )
    result = simhash.compute_fingerprints(df.union(df))
    assert collect_sorted(result) == list(enumerate(map(plain_fingerprint, texts)))
    assert "Python" not in get_physical_plan(result)


def test_hamming_distance_is_small_for_near_duplicates_and_large_for_unrelated_texts(
    spark,
):
    rng = random.Random(2)
    words = generate_words(rng, 500)
    texts = map(" ".join, [words, edited(rng, words, 2), generate_words(rng, 500)])
    original, similar, unrelated = (
        fp
        for _, fp in collect_sorted(
            simhash.compute_fingerprints(documents(spark, texts))
        )
    )
    assert (
        hamming_distance(original, similar) <= 6
        and hamming_distance(original, unrelated) >= 16
    )


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_hamming_neighbours_match_brute_force(spark, as_if_large, radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(8)]
    bit_flips = (rng.sample(range(64), rng.randrange(5)) for _ in range(400))
    fingerprints = [
        to_signed_int64(rng.choice(centres) ^ sum(2**bit for bit in bits))
        for bits in bit_flips
    ]
    records = [
        {"doc_id": doc_id, "fingerprint": fp} for doc_id, fp in enumerate(fingerprints)
    ]
    records = make_df(spark, records, "doc_id long, fingerprint long")
    result = simhash.find_hamming_neighbours(records, radius, chunk_size=8)
    distinct = sorted(set(fingerprints))
    assert collect_sorted(
        result, "fingerprint", "documents", "neighbours.fingerprint"
    ) == [
        (
            fp,
            fingerprints.count(fp),
            [other for other in distinct if 0 < hamming_distance(fp, other) <= radius],
        )
        for fp in distinct
    ]


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_table_masks_tolerate_three_flipped_bits_at_any_scale(count):
    masks = simhash._table_masks(count, 3)
    rng = random.Random(0)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 2000
    for _ in range(500):
        flipped = sum(2**bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped == 0 for mask in masks)


def test_near_duplicates_include_exact_matches_and_skip_null_fingerprints(spark):
    fingerprints = [0b1111, 0, 0, 0b1, None, -1]
    records = [
        {"doc_id": doc_id, "fingerprint": fp} for doc_id, fp in enumerate(fingerprints)
    ]
    records = make_df(spark, records, "doc_id long, fingerprint long, n_near string")
    assert collect_sorted(
        simhash.with_near_duplicates(records), "doc_id", "n_near", "first_near_id"
    ) == [
        (0, 1, 0),
        (1, 2, 1),
        (2, 2, 1),
        (3, 3, 0),
        (4, None, None),
        (5, 0, 5),
    ]
