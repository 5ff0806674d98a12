"""Helpers for writing tables partitioned by day or month."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, zeroifnull


def partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that produces a few evenly sized files per partition.

    Rebalancing sends a small partition to one task and splits a skewed one across several, whereas
    repartitioning by the columns would send the largest partition to a single task.
    """
    return df.hint("rebalance", *columns).write.partitionBy(*columns)


def partition_overwrite_writer(
    df: DataFrame, *columns: str, rebalance: bool = True
) -> DataFrameWriter:
    """Return a writer that dynamically overwrites only the partitions present in `df`.

    With `rebalance=False` there is no shuffle, and each task writes its own partition fragments.
    """
    writer = (
        partitioned_writer(df, *columns)
        if rebalance
        else df.write.partitionBy(*columns)
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def count_rows_and_fragments(df: DataFrame, *columns: str) -> tuple[int, int]:
    """Count rows and fragments, where a fragment is one task's rows for one output partition."""
    fragments = df.select(*columns).groupBy(spark_partition_id(), *columns).count()
    return tuple(fragments.agg(zeroifnull(F.sum("count")), count("*")).first())
