"""Posting history on each feed. The insert-only store keeps only the first day's version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    product,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from hirelake.feeds import load_order
from hirelake.operators.listings import (
    FEED_ID_KEYS,
    build_snapshot_calendar,
    drop_null_ids,
)
from hirelake.operators.normalize import normalize
from hirelake.operators.sightings import get_earliest_listings, with_resolved_flag
from hirelake.schema import FEED_DAY_KEYS


def build_version_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from its first day until the next's."""
    version_window = Window.partitionBy(*FEED_ID_KEYS).orderBy("turn")
    content = col("content")
    return (
        with_resolved_flag(drop_null_ids(listings), FEED_ID_KEYS, load_order())
        .where("settled")
        .withColumn("edited", ~content.eqNullSafe(lag(content).over(version_window)))
        .where("edited")
        .select(
            "feed",
            "id",
            row_number().over(version_window).alias("version"),
            col("run_date").alias("valid_from"),
            lead("run_date").over(version_window).alias("valid_to"),
            "content.*",
        )
    )


def find_listing_intervals(listings: DataFrame) -> DataFrame:
    """Find each run of consecutive feed snapshots containing an id, ignoring missing snapshots.

    Rows are deduplicated first, so each window partition has at most one row per day.
    """
    posting_window = Window.partitionBy(*FEED_ID_KEYS)
    snapshots_missed = col("snapshot") - row_number().over(
        posting_window.orderBy("snapshot")
    )
    return (
        drop_null_ids(listings)
        .select(*FEED_DAY_KEYS, "id")
        .distinct()
        .join(broadcast(build_snapshot_calendar(listings)), list(FEED_DAY_KEYS))
        .withColumn("snapshots_missed", snapshots_missed)
        .groupBy(*FEED_ID_KEYS, "snapshots_missed")
        .agg(
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
            count("*").alias("snapshots"),
            bool_or("is_latest").alias("still_listed"),
        )
        .withColumn("spell", row_number().over(posting_window.orderBy("first_seen")))
        .select(
            "feed",
            "id",
            "spell",
            "first_seen",
            "last_seen",
            "snapshots",
            "still_listed",
        )
    )


def estimate_time_on_market(listings: DataFrame) -> DataFrame:
    """Estimate each feed's `surviving_share` of postings listed for more than `days_listed`.

    Uses the Kaplan-Meier estimator. A posting that is still listed is right-censored, so it is
    `at_risk` only before its latest observed day. Postings in a feed's first snapshot are excluded
    because their age is unknown.
    """
    feed_window = Window.partitionBy("feed")
    run_date = col("run_date")
    longer_listed_window = feed_window.orderBy(desc("days_listed")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    survival_probability = product(1 - zeroifnull(try_divide("delisted", "at_risk")))
    return (
        drop_null_ids(listings)
        .join(broadcast(build_snapshot_calendar(listings)), list(FEED_DAY_KEYS))
        .groupBy(*FEED_ID_KEYS)
        .agg(
            (datediff(F.max(run_date), F.min(run_date)) + 1).alias("days_listed"),
            F.min("snapshot").alias("first_snapshot"),
            bool_or("is_latest").alias("still_listed"),
        )
        .where(col("first_snapshot") > 1)
        .groupBy("feed", "days_listed")
        .agg(
            count("*").alias("postings"),
            count_if(~col("still_listed")).alias("delisted"),
        )
        .withColumn(
            "at_risk",
            col("delisted") + zeroifnull(F.sum("postings").over(longer_listed_window)),
        )
        .withColumn(
            "surviving_share",
            survival_probability.over(feed_window.orderBy("days_listed")),
        )
        .select("feed", "days_listed", "at_risk", "delisted", "surviving_share")
    )


def compute_arrival_lag(listings: DataFrame) -> DataFrame:
    """Compute each feed's distribution of days between a posting's date and its first snapshot."""
    lag_days = col("lag_days")
    earliest = normalize(
        get_earliest_listings(listings, FEED_ID_KEYS), keep=FEED_DAY_KEYS
    )
    counts = earliest.groupBy(
        "feed", datediff("run_date", "date_posted").alias("lag_days")
    ).agg(count("*").alias("job_count"))
    dated_count = F.sum(when(lag_days.isNotNull(), col("job_count")))
    feed_window = Window.partitionBy("feed")
    share = dated_count.over(
        feed_window.orderBy(lag_days.asc_nulls_first())
    ) / dated_count.over(feed_window)
    return counts.withColumn("cumulative_share", share)
