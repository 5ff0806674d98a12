"""SimHash fingerprinting (Charikar, 2002) and Hamming search (Manku, Jain and Das Sarma, 2007).

Implemented entirely with Spark SQL expressions.
"""

import math
from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from hirelake.llm.batches import repartition_small_input
from hirelake.llm.texts import sanitize_text
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

BITS = 64
RADIUS = 3
TERM = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"
# A term's weight is its length times its frequency. Both are capped so that short, frequent
# stop words cannot dominate the fingerprint.
FULL_WEIGHT_LENGTH = 16
FULL_WEIGHT_FREQUENCY = 3
FINGERPRINTS_PER_CHUNK = 256


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute a 64-bit SimHash `fingerprint` of the full `text`, grouped by `keys`.

    Terms are lowercased words and runs of symbols. Each bit is a weighted majority vote over the
    term hashes. Ties resolve to 0, so null or empty text has fingerprint 0. Null keys are grouped
    like any other value. Rows with the same key are aggregated, so duplicating a key's row does not
    change its fingerprint. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def pack_hash_and_weight(term: Column) -> Column:
        weight = least(length(term), lit(FULL_WEIGHT_LENGTH))
        return xxhash64(term).bitwiseAND(-FULL_WEIGHT_LENGTH).bitwiseOR(weight - 1)

    def is_within_frequency_cap(term: Column, index: Column) -> Column:
        return ~term.eqNullSafe(get("terms", index - FULL_WEIGHT_FREQUENCY))

    terms = transform(
        regexp_extract_all(lower(sanitize_text()), lit(TERM), 0), pack_hash_and_weight
    )
    weighted_hashes = (
        repartition_small_input(documents.select(*keys, "text"))
        .select(*keys, sort_array(terms).alias("terms"))
        .select(
            *keys,
            explode_outer(F.filter("terms", is_within_frequency_cap)).alias("term"),
        )
        .select(
            *keys,
            xxhash64("term").alias("hash"),
            zeroifnull(pmod("term", lit(FULL_WEIGHT_LENGTH)) + 1).alias("weight"),
        )
    )
    # Each 64-bit sum packs the counters for two bit positions into its low and high halves.
    half = BITS // 2
    bit_sums = [
        expr(
            f"sum((shiftrightunsigned(hash, {bit}) & {2**half + 1}) * weight) AS tally_{bit}"
        )
        for bit in range(half)
    ]
    majority_bits = [
        f"if((shiftrightunsigned(tally_{bit % half}, {bit // half * half}) & {2**half - 1}) * 2"
        f" > weight, shiftleft(1L, {bit}), 0)"
        for bit in range(BITS)
    ]
    return (
        weighted_hashes.groupBy(*keys)
        .agg(F.sum("weight").alias("weight"), *bit_sums)
        .select(*keys, expr(" | ".join(majority_bits)).alias("fingerprint"))
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    return lpad(lower(F.hex(fingerprint)), BITS // 4, "0")


def find_hamming_neighbours(
    df: DataFrame, radius: int = RADIUS, chunk_size: int = FINGERPRINTS_PER_CHUNK
) -> DataFrame:
    """Return each distinct `fingerprint` with its `documents` count, `first_id` and `neighbours`.

    `neighbours` lists all other fingerprints within Hamming distance `radius`, each with the same
    first three fields. Its size is bounded by the radius, regardless of how many documents share a
    fingerprint. Null fingerprints are dropped.

    Fingerprints are split into bit blocks, and neighbours differ in at most `radius` of them. One
    hash table is keyed on each combination of the remaining blocks, so neighbours are guaranteed to
    share a bucket in at least one table.

    Args:
        df: One row per document, with `doc_id` and `fingerprint` columns.
        chunk_size: Larger buckets are split into chunks of this size, compared in separate tasks.
    """
    distinct_fingerprints = materialize(
        df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id")),
        "distinct_fingerprints",
    )
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in _table_masks(distinct_fingerprints.count(), radius)
        )
    )
    fingerprint = col("fingerprint")
    bucket_keys = ["table", "key"]
    entries = distinct_fingerprints.select(
        "*", posexplode(masks).alias("table", "mask")
    ).select(
        *distinct_fingerprints.columns,
        "table",
        fingerprint.bitwiseAND(col("mask")).alias("key"),
    )
    candidate_buckets = entries.groupBy(*bucket_keys).count().where("count > 1")
    candidate_buckets = candidate_buckets.select(
        *bucket_keys, ceil(col("count") / chunk_size).alias("chunks")
    )
    entries = materialize(
        lookup(entries, materialize(candidate_buckets, "buckets"), bucket_keys),
        "entries",
    )

    chunks = entries.groupBy(
        *bucket_keys, pmod(xxhash64(fingerprint), "chunks").alias("chunk")
    ).agg(collect_list(struct(*distinct_fingerprints.columns)).alias("members"))
    probes = entries.select(
        fingerprint,
        *bucket_keys,
        explode(sequence(lit(0), col("chunks") - 1)).alias("chunk"),
    )

    def is_first_match(candidate: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        masked_diffs = transform(masks, lambda mask: diff_bits.bitwiseAND(mask))
        first_table = array_position(masked_diffs, 0) - 1
        return bit_count(diff_bits).between(1, radius) & (first_table == col("table"))

    matches = probes.join(chunks, [*bucket_keys, "chunk"]).select(
        fingerprint, F.filter("members", is_first_match).alias("found")
    )
    neighbours = matches.groupBy(fingerprint).agg(
        flatten(collect_list("found")).alias("neighbours")
    )
    return distinct_fingerprints.join(neighbours, "fingerprint", "left").withColumn(
        "neighbours", sort_array(coalesce("neighbours", array()))
    )


def with_near_duplicates(df: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add the near-duplicate columns `n_near` and `first_near_id`.

    `n_near` counts the other rows within `radius`, and `first_near_id` is the minimum ID across
    those rows and the row itself. Both are null for a null fingerprint, and overwrite existing
    columns of the same name. `df` needs `doc_id` and `fingerprint`, and is ideally materialized.
    """
    neighbour_counts = col("neighbours.documents")
    duplicate_stats = find_hamming_neighbours(df, radius).select(
        "fingerprint",
        aggregate(neighbour_counts, col("documents") - 1, lambda acc, x: acc + x).alias(
            "n_near"
        ),
        least("first_id", array_min("neighbours.first_id")).alias("first_near_id"),
    )
    duplicate_stats = materialize(duplicate_stats, "near_documents")
    return lookup(
        df.drop("n_near", "first_near_id"), duplicate_stats, ["fingerprint"], "left"
    )


def _table_masks(count: int, radius: int) -> list[int]:
    """Return one bitmask per hash table, selecting the leading blocks of its permutation.

    More blocks mean longer keys but more tables. The block count minimizes the expected cost,
    assuming that storing an entry costs as much as comparing it against one chunk.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"The radius must be from 0 to {BITS // 4 - 1}")

    def estimate_cost(num_blocks: int) -> float:
        bucket_size = count / 2 ** (BITS * (num_blocks - radius) / num_blocks)
        return math.comb(num_blocks, radius) * (FINGERPRINTS_PER_CHUNK + bucket_size)

    block_count = min(range(radius + 1, BITS + 1), key=estimate_cost)
    boundaries = [BITS * block // block_count for block in range(block_count + 1)]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    masks = [
        sum(key_blocks)
        for key_blocks in combinations(block_masks, block_count - radius)
    ]
    return [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]
