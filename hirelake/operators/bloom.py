"""A blocked Bloom filter stored as a table (Putze, Sanders and Singler, 2007).

Spark's built-in Bloom filter is a single object that must fit in one process. Here each block is a
row, and each key sets one bit in every word of one block. The filter is built with an aggregation
and probed with a join, so it scales with the number of keys. At 12 bits per key, the false positive
rate is about 0.5 percent.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, lit, pmod, xxhash64

from hirelake.functions.bits import WORD_BITS, single_bit

BITS_PER_KEY = 12
WORDS = tuple(f"word_{index}" for index in range(8))


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter over `key` with one row per block, each carrying the total `block_count`."""
    block_count = max(
        math.ceil(df.count() * BITS_PER_KEY / (WORD_BITS * len(WORDS))), 1
    )
    return (
        df.groupBy(_block_index(key, block_count).alias("block"))
        .agg(*(bit_or(_bit_mask(key, word)).alias(word) for word in WORDS))
        .withColumn("block_count", lit(block_count).cast("long"))
    )


def might_contain(
    bloom_filter: DataFrame, df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add `output_col`, false only if the key is definitely absent. Expects distinct keys."""
    first_block = bloom_filter.select("block_count").first()
    if first_block is None:
        return df.withColumn(output_col, lit(False))
    bit_checks = (col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in WORDS)
    return (
        df.withColumn("block", _block_index(key, first_block.block_count))
        .join(bloom_filter, "block", "left")
        .select(
            *df.columns,
            coalesce(reduce(operator.and_, bit_checks), lit(False)).alias(output_col),
        )
    )


def _block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


def _bit_mask(key: str, word: str) -> Column:
    return single_bit(pmod(xxhash64(lit(word), key), lit(WORD_BITS)))
