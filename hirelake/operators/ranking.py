"""Posting counts and top-N rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number


def count_jobs(postings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return `job_count` per group. Keys are not normalized, and nulls form their own group."""
    return postings.groupBy(*keys).agg(F.count("*").alias("job_count"))


def order_by_job_count_desc(tiebreaker: str) -> list[Column]:
    """Return a deterministic sort order: `job_count` descending, then `tiebreaker`, nulls last."""
    return [desc("job_count"), asc_nulls_last(tiebreaker)]


def top(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the top `count` rows with their rank as `place`. Each task emits only its top rows."""
    rank = row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(count).select(rank, "*").orderBy("place")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top `count` rows of each group with their rank as `place`.

    Spark plans a filter on `row_number` as a per-group limit that also runs before the shuffle, so
    the task handling a large group receives at most `count` of its rows from each upstream task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= count)
