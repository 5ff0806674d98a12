"""All-or-nothing daily loads: a single primary key violation rejects the whole load.

A duplicate id is only a violation if it is not stored yet, so each load's outcome depends on
earlier loads. Running the loads sequentially would scan the store once per load. Instead, outcomes
are computed from the ids alone, and all accepted loads are appended together.
"""

import logging
from collections.abc import Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    forall,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from hirelake.feeds import load_order
from hirelake.operators.listings import with_stored_flag
from hirelake.plans.load import plan_load
from hirelake.schema import FEED_DAY_KEYS
from hirelake.sources.store import PostingStore
from hirelake.workspace import materialize

log = logging.getLogger(__name__)


def load_all_or_nothing(listings: DataFrame, store: PostingStore) -> DataFrame:
    """Load each feed day in order, rejecting any whose new rows have a null or duplicate id.

    A rejected load inserts nothing and does not block later loads. Returns one row per load:
    `staged_rows`, `unseen_rows`, `status` (`loaded` or `refused`) and `inserted_rows`.
    """
    store.create()
    listings = listings.withColumn("turn", load_order())
    candidates = materialize(_get_candidate_ids(listings, store.ids()), "candidates")
    rejected_loads = _find_rejected_loads(candidates)
    if rejected_loads:
        log.warning(
            "%d daily loads are refused for null or repeated ids", len(rejected_loads)
        )

    is_accepted = ~col("turn").isin(sorted(rejected_loads))
    store.append_unseen(plan_load(listings.where(is_accepted), store.ids()).inserts)

    staged_counts = listings.groupBy(*FEED_DAY_KEYS, "turn").agg(
        count("*").alias("staged_rows")
    )
    unseen_rows = zeroifnull("unseen_rows")
    return staged_counts.join(
        _count_new_rows(candidates, rejected_loads), "turn", "left"
    ).select(
        *FEED_DAY_KEYS,
        "staged_rows",
        unseen_rows.alias("unseen_rows"),
        when(is_accepted, "loaded").otherwise("refused").alias("status"),
        when(is_accepted, unseen_rows).otherwise(0).alias("inserted_rows"),
    )


def _get_candidate_ids(listings: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Return the sorted `loads` of each new id (including null), with a `row_count` per load.

    Rows are aggregated per load first, so the array has at most one element per feed and day.
    """
    loads_by_id = (
        listings.groupBy("id", "turn")
        .agg(count("*").alias("row_count"))
        .groupBy("id")
        .agg(sort_array(collect_list(struct("turn", "row_count"))).alias("loads"))
    )
    new_ids = with_stored_flag(loads_by_id, stored_ids).where(~col("stored"))
    return new_ids.select(col("id").isNull().alias("null_id"), "loads")


def _find_rejected_loads(candidates: DataFrame) -> set[int]:
    """Return the sequence number (`turn`) of each rejected load.

    A load starts as pending if it has a null or duplicate id. It is rejected if, for any such id,
    all earlier loads containing it are rejected. It is accepted if every such id is in an earlier
    accepted load. Each iteration resolves at least the earliest pending load, and usually many.
    """
    prior_load_count = when(col("null_id"), 0).otherwise(col("place"))
    potential_violations = materialize(
        candidates.select("*", posexplode("loads").alias("place", "load"))
        .where(col("null_id") | (col("load.row_count") > 1))
        .select(
            "load.turn",
            F.slice("loads.turn", 1, prior_load_count).alias("listed_before"),
        )
        .distinct(),
        "doubts",
    )

    def all_prior_loads_in(load_numbers: Set[int]) -> Column:
        return forall(
            "listed_before", lambda load_number: load_number.isin(sorted(load_numbers))
        )

    rejected_loads: set[int] = set()
    pending_loads = {
        row.turn for row in potential_violations.select("turn").distinct().collect()
    }
    while pending_loads:
        outcomes = potential_violations.groupBy("turn").agg(
            bool_or(all_prior_loads_in(rejected_loads)).alias("refused"),
            bool_and(~all_prior_loads_in(rejected_loads | pending_loads)).alias(
                "accepted"
            ),
        )
        resolved = outcomes.where(col("refused") | col("accepted")).collect()
        rejected_loads |= {row.turn for row in resolved if row.refused}
        pending_loads -= {row.turn for row in resolved}
    return rejected_loads


def _count_new_rows(candidates: DataFrame, rejected_loads: Set[int]) -> DataFrame:
    """Count the rows in each load whose id is null or absent from all earlier accepted loads."""
    accepted_loads = F.filter(
        "loads.turn", lambda load_number: ~load_number.isin(sorted(rejected_loads))
    )
    inserted_in = col("inserted_in")
    return (
        candidates.withColumn(
            "inserted_in", when(~col("null_id"), array_min(accepted_loads))
        )
        .select(inserted_in, inline("loads"))
        .where(inserted_in.isNull() | (col("turn") <= inserted_in))
        .groupBy("turn")
        .agg(F.sum("row_count").alias("unseen_rows"))
    )
