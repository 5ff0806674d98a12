"""Table size estimates and the broadcast and partitioning decisions based on them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hirelake.workspace import materialize

# Typical Parquet row group size. Files can only be split across tasks at row group boundaries.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Spark's limit on the number of buckets per table.
MAX_PARTITIONS = 100_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by `explain("cost")`, based on file sizes for a materialized table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether `table` is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to get a reliable size estimate, unless it can already be broadcast.

    Spark estimates the size of a filtered or aggregated DataFrame from its input. If that estimate
    exceeds the broadcast threshold, the written files show whether the actual result is within it.
    """
    return df if can_broadcast(df) else materialize(df, label)


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Filter a large DataFrame to the keys in `filter_df` using a broadcast semi join.

    Use this before a join on `key` so that only matching rows are shuffled. Returns `df` unchanged
    if it can be broadcast itself or if the keys are too large to broadcast.
    """
    keys_df = filter_df.select(key)
    if can_broadcast(df) or not can_broadcast(keys_df):
        return df
    return df.join(broadcast(keys_df), key, "left_semi").select(*df.columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, bytes_per_partition: int) -> int:
    """Estimate a partition count from a materialized table's size, with at least one per core."""
    num_partitions = math.ceil(estimate_size_bytes(df) / bytes_per_partition)
    return min(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
        MAX_PARTITIONS,
    )


def spread(df: DataFrame, split_bytes: int = ROW_GROUP_BYTES) -> DataFrame:
    """Repartition a small batch input across all cores before expensive per-row work.

    Large inputs already have enough splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= cores * split_bytes:
        return df
    return df.repartition(cores)
