"""Approximate heavy-hitter detection without counting every distinct value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A frequent-items sketch tracking n values has a count error below this factor * total rows / n.
SKETCH_ERROR_FACTOR = 3
# Per-task sketches are first merged in this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 256
# Spark's sketch tracks at most a million values, which puts a lower bound on the error.
MIN_ERROR = SKETCH_ERROR_FACTOR / 999_999


def approx_frequent_values(
    df: DataFrame, value: Column, share: float, error: float
) -> DataFrame:
    """Return each `value` whose `approx_rows` is at least `share` of `total_rows`, ignoring nulls.

    Runs in a single scan, with each task emitting one bounded-size sketch.

    Args:
        error: Maximum error in `approx_rows`, as a fraction of all rows; at most half of `share`.
    """
    max_items_tracked = lit(math.ceil(SKETCH_ERROR_FACTOR / error))
    max_results = lit(math.ceil(1 / (share - error)))
    partial_sketch = call_function(
        "approx_top_k_accumulate", "value", max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    estimates = call_function("approx_top_k_estimate", "sketch", max_results)
    return (
        df.select(value.alias("value"))
        .dropna()
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(partial_sketch.alias("sketch"), count("*").alias("total_rows"))
        # Group by a constant so empty input yields no groups: Spark fails to combine zero sketches.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(inline(estimates).alias("value", "approx_rows"), "total_rows")
        .where(col("approx_rows") >= col("total_rows") * share)
    )
