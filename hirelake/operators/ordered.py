"""Skew-tolerant window calculations for groups that may be too large for one task.

A regular window sends each group to a single task. Here hot groups are first range-partitioned into
evenly sized slices. The window runs within each slice, and the group's other slices contribute one
summary row each. All other groups are treated as a single slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from hirelake.operators.skew import hot_key_condition
from hirelake.workspace import materialize

_SLICE_CONTEXT_COLUMNS = ("slice", "before_slice", "after_slice")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `total_before` (the sum of `value_col` over the group's earlier rows) and `group_total`.

    `order_by` must be unique within a group, and `value_col` must contain non-null integers.
    """
    sliced = _with_slice_context(df, keys, order_by, col(value_col), F.sum)
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    before_slice = zeroifnull("before_slice")
    after_slice = zeroifnull("after_slice")
    totals = {
        "total_before": before_slice
        + zeroifnull(F.sum(value_col).over(preceding_window)),
        "group_total": before_slice + F.sum(value_col).over(full_window) + after_slice,
    }
    return sliced.withColumns(totals).drop(*_SLICE_CONTEXT_COLUMNS)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's non-key columns; null for a group's first row.

    `order_by` must be unique within a group.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    row_struct = struct(*order_by, *value_cols)
    sliced = _with_slice_context(df, keys, order_by, row_struct, F.max)
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    previous = coalesce(lag(row_struct).over(slice_window), "before_slice")
    return sliced.withColumn("previous", previous).drop(*_SLICE_CONTEXT_COLUMNS)


def _with_slice_context(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Add each row's `slice`, plus `value` aggregated over its group's earlier and later slices."""
    typed_null = when(lit(False), value)
    unsliced = df.withColumns(
        dict(zip(_SLICE_CONTEXT_COLUMNS, (lit(0), typed_null, typed_null), strict=True))
    )
    is_hot_key = hot_key_condition(df, keys)
    if is_hot_key is None:
        return unsliced

    # Range boundaries are nondeterministic across evaluations, so materialize the slices once.
    range_partitioned = df.where(is_hot_key).repartitionByRange(*keys, *order_by)
    sliced = materialize(
        range_partitioned.withColumn("slice", spark_partition_id()), "slices"
    )
    # Wrap the keys in a struct to make the join null-safe.
    sliced = sliced.withColumn("group", struct(*keys))

    slice_aggregates = sliced.groupBy("group", "slice").agg(
        agg_func(value).alias("part")
    )
    preceding_window = Window.partitionBy("group").rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_expr = agg_func(col("part"))
    context = slice_aggregates.select(
        "group",
        "slice",
        agg_expr.over(preceding_window.orderBy("slice")).alias("before_slice"),
        agg_expr.over(preceding_window.orderBy(desc("slice"))).alias("after_slice"),
    )
    # Safe to broadcast: at most one row per hot group plus one per shuffle partition.
    with_context = sliced.join(broadcast(context), ["group", "slice"]).drop("group")
    return unsliced.where(~is_hot_key).unionByName(with_context)
