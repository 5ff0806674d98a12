"""Joins and row replication that handle data skew."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from hirelake.operators.frequent import MIN_ERROR, approx_frequent_values
from hirelake.operators.sizing import can_broadcast, get_shuffle_partitions

# A key is hot if its rows alone would fill this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.5
# Salted keys hash to arbitrary partitions, so split each partition's worth of rows across this
# many salt values to balance the load.
SALTS_PER_PARTITION = 16
COPIES_PER_CHUNK = 1000


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return a mapping from each hot key's hash to its approximate fraction of all rows.

    Eagerly scans the key columns, unless `rows` is small enough to broadcast. The result has at
    most four entries per shuffle partition.
    """
    if can_broadcast(rows):
        return {}
    share = max(
        HOT_PARTITION_SHARE / get_shuffle_partitions(rows.sparkSession), 2 * MIN_ERROR
    )
    frequent = approx_frequent_values(
        rows, xxhash64(*keys), share, error=share / 2
    ).collect()
    return {row.value: row.approx_rows / row.total_rows for row in frequent}


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys."""
    hot_keys = find_hot_keys(rows, keys)
    return xxhash64(*keys).isin(list(hot_keys)) if hot_keys else None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, float] | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one row per key.

    A small lookup table is broadcast to avoid shuffling `rows`. Otherwise the join is salted: each
    hot key gets a number of salt values proportional to its row count, and its lookup row is
    replicated for each one. Other keys use a single salt value, so the lookup table barely grows.

    Args:
        table: Ideally read from files or returned by `materialize_if_large`. Spark overestimates
            the size of most other DataFrames.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        hot: Precomputed `find_hot_keys` result for `rows`, to skip the hot key scan.
    """
    if can_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    salting = _JoinSalting(rows, keys, hot)
    return salting.join(salting.deal(rows), table, how)


@contextmanager
def repeated_lookup(
    rows: DataFrame, sized_like: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner `lookup` of `rows` against tables no larger than `sized_like`.

    If a shuffle is needed, `rows` is shuffled once and cached, so each join only shuffles the
    lookup table. Spark recomputes any cached partitions lost to an executor failure.
    """
    if can_broadcast(sized_like):
        yield lambda table: rows.join(broadcast(table), list(keys))
        return
    salting = _JoinSalting(rows, keys)
    salted = salting.deal(rows).repartition(
        get_shuffle_partitions(rows.sparkSession), *salting.join_keys
    )
    salted = salted.sortWithinPartitions(*salting.join_keys).persist()
    try:
        yield lambda table: salting.join(salted, table, "inner")
    finally:
        salted.unpersist()


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its positive `count_col` value, splitting large counts across tasks."""
    chunk_offsets = sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_CHUNK))
    chunks = rows.withColumn("first_copy", explode(chunk_offsets))
    chunk_size = least(col(count_col) - col("first_copy"), lit(COPIES_PER_CHUNK))
    return (
        chunks.repartition(get_shuffle_partitions(rows.sparkSession), *chunks.columns)
        .withColumn("copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_col, "first_copy", "copy")
    )


class _JoinSalting:
    """Key salting for one join. Skipped without hot keys to avoid shuffling a bucketed table."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        hot: Mapping[int, float] | None = None,
    ):
        total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        hashes_by_salt_count = defaultdict(list)
        for key_hash, share in (
            find_hot_keys(rows, keys) if hot is None else hot
        ).items():
            hashes_by_salt_count[2 ** math.ceil(math.log2(share * total_salts))].append(
                key_hash
            )
        salt_counts = [
            when(xxhash64(*keys).isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ]
        self._count = coalesce(*salt_counts, lit(1)) if salt_counts else None
        self.join_keys = [*keys, "lane"] if salt_counts else list(keys)

    def deal(self, rows: DataFrame) -> DataFrame:
        if self._count is None:
            return rows
        # The partition id spreads out duplicate rows. Unlike a random salt, it is stable on retry.
        salt = pmod(F.hash(spark_partition_id(), *rows.columns), self._count)
        return rows.withColumn("lane", when(self._count > 1, salt).otherwise(0))

    def join(self, salted: DataFrame, table: DataFrame, how: str) -> DataFrame:
        if self._count is not None:
            table = table.withColumn("lane", explode(sequence(lit(0), self._count - 1)))
        return salted.join(table, self.join_keys, how).drop("lane")
