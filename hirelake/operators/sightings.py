"""Deduplicate listings by id.

An *observation* is all rows for one id in one snapshot. It is *resolved* (the `settled` column) if
those rows are identical. If they conflict, there is no way to tell which is correct, so the listing
must come from another day.

Listings are shuffled once, by id. All windows here, and any downstream join or aggregation on id,
reuse that partitioning. Hot ids are pre-aggregated before the shuffle to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, struct

from hirelake.feeds import latest_day_first, load_order
from hirelake.operators.listings import drop_null_ids
from hirelake.operators.sizing import can_broadcast, materialize_if_large
from hirelake.operators.skew import hot_key_condition, lookup
from hirelake.schema import CONTENT_FIELDS, FEED_DAY_KEYS, LISTING_COLUMNS

OBSERVATION_KEYS = ("id", *FEED_DAY_KEYS)


def with_resolved_flag(
    listings: DataFrame, keys: Sequence[str], snapshot_order: Column
) -> DataFrame:
    """Add `turn` and a `settled` flag for resolved observations. Null ids are never resolved.

    The other seven fields are packed into the `content` struct. For hot ids, only the min and max
    rows of each observation are kept, flagged as `condensed`; they are equal if and only if all
    rows are. `get_unresolved_listings` restores the dropped rows.

    Args:
        keys: Partition keys of downstream windows, so they need no additional sort.
        snapshot_order: A numeric sort key for each snapshot, lowest first. Added as `turn`.
    """
    observation_window = Window.partitionBy(*keys, "turn")
    is_consistent = F.min("content").over(observation_window) == F.max("content").over(
        observation_window
    )
    return (
        _preaggregate_hot_ids(
            listings.select(*OBSERVATION_KEYS, struct(*CONTENT_FIELDS).alias("content"))
        )
        .repartition("id")
        .withColumn("turn", snapshot_order)
        .withColumn("settled", col("id").isNotNull() & is_consistent)
    )


def take_until_resolved(
    listings: DataFrame, keys: Sequence[str], snapshot_order: Column
) -> DataFrame:
    """Return one row of each key's first resolved observation and the unresolved rows before it."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_resolved_flag(listings, keys, snapshot_order)
        .withColumn("settled_before", count_if("settled").over(preceding_window))
        .where(col("settled_before") == 0)
        .drop("turn", "settled_before")
    )


def get_earliest_listings(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first resolved listing for each key, in daily load order."""
    return get_resolved_listings(
        take_until_resolved(drop_null_ids(listings), keys, load_order())
    )


def get_latest_listings(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest resolved listing for each key, breaking same-day ties by feed order."""
    return get_resolved_listings(
        take_until_resolved(drop_null_ids(listings), keys, latest_day_first())
    )


def get_resolved_listings(flagged_df: DataFrame) -> DataFrame:
    return _select_listing_columns(flagged_df.where("settled"))


def get_unresolved_listings(flagged_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Return all distinct `listings` that belong to unresolved observations in `flagged_df`.

    Spark only scans `listings` if one of those observations was pre-aggregated (`condensed`).
    """
    unresolved = flagged_df.where(~col("settled"))
    observation_key = struct(*OBSERVATION_KEYS).alias("sighting")
    condensed_keys = materialize_if_large(
        unresolved.where("condensed").select(observation_key), "condensed"
    )
    if not can_broadcast(condensed_keys) and condensed_keys.isEmpty():
        return _select_listing_columns(unresolved).distinct()
    restored = lookup(
        listings.select("*", observation_key), condensed_keys, ["sighting"], "left_semi"
    )
    return (
        _select_listing_columns(unresolved)
        .unionByName(restored.select(*LISTING_COLUMNS))
        .distinct()
    )


def _preaggregate_hot_ids(df: DataFrame) -> DataFrame:
    unaggregated = df.withColumn("condensed", lit(False))
    is_hot_key = hot_key_condition(df, ["id"])
    if is_hot_key is None:
        return unaggregated
    min_max_rows = (
        df.where(is_hot_key)
        .groupBy(*OBSERVATION_KEYS)
        .agg(array(F.min("content"), F.max("content")).alias("extremes"))
        .select(
            *OBSERVATION_KEYS,
            explode("extremes").alias("content"),
            lit(True).alias("condensed")
        )
    )
    return unaggregated.where(~is_hot_key).unionByName(min_max_rows)


def _select_listing_columns(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.select(*FEED_DAY_KEYS, "id", "content.*")
