"""Exact percentiles per group, without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from hirelake.operators.ordered import with_running_total
from hirelake.operators.sizing import materialize_if_large


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a non-null `value`, and one column per entry in `quantiles`.

    For n sorted values, quantile q is the value at zero-based rank (n - 1) * q, using linear
    interpolation. Spark's built-in `percentile` holds all of a group's distinct values in one
    task's memory. This instead counts each distinct value and then ranks the values in slices.
    """
    value_counts = (
        df.select(*keys, value.alias("value"))
        .where(col("value").isNotNull())
        .groupBy(*keys, "value")
        .count()
    )
    ranked = with_running_total(
        materialize_if_large(value_counts, "value_counts"), keys, ["value"], "count"
    )
    return ranked.groupBy(*keys).agg(
        *(
            _interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def _interpolate_percentile(quantile: float) -> Column:
    position = (col("group_total") - 1) * quantile
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def _value_at_rank(rank: Column) -> Column:
    return F.max(when(col("total_before") <= rank, col("value")))
