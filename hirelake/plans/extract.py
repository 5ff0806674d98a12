"""Extract job that converts landed responses into daily CSV snapshots."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, zeroifnull

from hirelake.concurrency import run_concurrently
from hirelake.feeds import Feed, union_feeds
from hirelake.functions.dates import utc_date
from hirelake.operators.decode import (
    decode_payloads,
    is_failed_payload,
    deduplicate_payloads,
    explode_listings,
)
from hirelake.operators.listings import to_staged
from hirelake.schema import FEED_DAY_KEYS
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.snapshots import SnapshotFolder
from hirelake.workspace import materialize

log = logging.getLogger(__name__)


def extract(
    payloads: Mapping[Feed, DataFrame],
    snapshots: SnapshotFolder,
    rejects: RejectsFolder,
    run_dates: Sequence[date] | None = None,
) -> dict[Feed, list[date]]:
    """Stage the payloads for `run_dates` (default: all) and return the staged dates per feed.

    Failed payloads are quarantined. A rerun overwrites the snapshots for its dates. If a feed day
    has no valid payload, no snapshot is written and any existing one is preserved.
    """
    decoded = _decode_payloads(payloads, run_dates)
    staged_days, _ = run_concurrently(
        snapshots.spark,
        partial(_write_snapshots, decoded, payloads.keys(), snapshots),
        partial(rejects.quarantine, decoded.where(is_failed_payload())),
    )
    return staged_days


def restage_late_days(
    payloads: Mapping[Feed, DataFrame],
    snapshots: SnapshotFolder,
    rejects: RejectsFolder,
) -> DataFrame:
    """Stage on-time payloads, then restage only the feed days with late-arriving records.

    A payload is late if it was fetched after its `run_date`. Returns, per feed day, the snapshot's
    row count after each pass and whether the second pass `replaced` it.
    """
    decoded = _decode_payloads(payloads)
    is_late = utc_date(col("fetched_at")) > col("run_date")
    has_late_records = count_if(is_late & (col("record_count") > 0)) > 0
    feed_days = decoded.groupBy(*FEED_DAY_KEYS).agg(has_late_records.alias("replaced"))

    run_concurrently(
        snapshots.spark,
        partial(_write_snapshots, decoded.where(~is_late), payloads.keys(), snapshots),
        partial(rejects.quarantine, decoded.where(is_failed_payload())),
    )
    feed_days = materialize(
        with_row_count(feed_days, snapshots, "first_rows"), "first_pass"
    )

    # At most one row per feed and day, so this is small enough to broadcast.
    affected = broadcast(feed_days.where("replaced"))
    _write_snapshots(
        decoded.join(affected, [*FEED_DAY_KEYS], "left_semi"),
        payloads.keys(),
        snapshots,
    )
    feed_days = with_row_count(feed_days, snapshots, "final_rows")
    return feed_days.select(*FEED_DAY_KEYS, "first_rows", "final_rows", "replaced")


def with_row_count(
    feed_days: DataFrame, snapshots: SnapshotFolder, count_col: str
) -> DataFrame:
    """Add the row count read back from each feed day's snapshot, or 0 if it has no snapshot."""
    joined = feed_days.join(
        snapshots.listings().groupBy(*FEED_DAY_KEYS).count(), [*FEED_DAY_KEYS], "left"
    )
    return joined.withColumn(count_col, zeroifnull("count")).drop("count")


def _decode_payloads(
    payloads: Mapping[Feed, DataFrame], run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Decode and deduplicate payloads once, for reuse by the quarantine and snapshot writes."""
    date_filter = (
        lit(True) if run_dates is None else col("run_date").isin(list(run_dates))
    )
    filtered = {feed: df.where(date_filter) for feed, df in payloads.items()}
    decoded = union_feeds(lambda feed: decode_payloads(filtered[feed], feed), filtered)
    return materialize(deduplicate_payloads(decoded), "decoded")


def _write_snapshots(
    decoded: DataFrame, feeds: Collection[Feed], snapshots: SnapshotFolder
) -> dict[Feed, list[date]]:
    """Write one snapshot for each feed day with a valid payload, even if it has no records."""
    listings = explode_listings(decoded)
    daily_counts = decoded.groupBy(*FEED_DAY_KEYS).agg(
        F.sum("record_count").alias("records"),
        count_if(is_failed_payload()).alias("bad"),
    )
    write_tasks = (
        partial(snapshots.write, feed, to_staged(listings, feed)) for feed in feeds
    )
    totals, *_ = run_concurrently(snapshots.spark, daily_counts.collect, *write_tasks)

    staged_days = {}
    for feed in feeds:
        feed_totals = sorted(row for row in totals if row.feed == feed.name)
        snapshots.write_empty(
            feed, [row.run_date for row in feed_totals if row.records == 0]
        )
        staged_days[feed] = [
            row.run_date for row in feed_totals if row.records is not None
        ]
        if failed_count := sum(row.bad for row in feed_totals):
            log.warning(
                "%d bad payloads of the %s feed gave no rows", failed_count, feed.name
            )
    return staged_days
