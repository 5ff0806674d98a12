"""Checkpointed multi-day load that can resume after an interruption at any point."""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from hirelake.operators.listings import count_by_feed_day, collect_run_dates
from hirelake.plans.load import load_listings
from hirelake.schema import FEED_DAY_KEYS
from hirelake.sources.ledger import Ledger
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.store import PostingStore
from hirelake.workspace import materialize, tidied_up


def load_pending_days(
    listings: DataFrame,
    store: PostingStore,
    ledger: Ledger,
    rejects: RejectsFolder,
    days_per_batch: int = 7,
    after_append: Callable[[Sequence[date]], None] | None = None,
    editions: DataFrame | None = None,
) -> Counter[tuple[str, date]]:
    """Load the feed days not yet recorded in `ledger`, in batches, oldest first.

    Each batch is checkpointed after its append. If the job fails during the append or before the
    checkpoint, the next run retries the batch and skips the ids that were already written.
    Returns the number of postings inserted per feed day.

    Args:
        days_per_batch: Larger batches mean fewer store scans but more reprocessing after a failure.
        after_append: Callback invoked with each batch's dates before the checkpoint, for example to
            notify consumers. If it raises, the job stops and the batch stays pending.
        editions: Snapshot versions from `SnapshotFolder.editions`, so that restaged days become
            pending again. If omitted, each feed day in `listings` is loaded only once.
    """
    feed_days = listings.select(*FEED_DAY_KEYS) if editions is None else editions
    pending = materialize(ledger.pending(feed_days), "pending_days")
    inserted_counts = Counter()
    for days in batched(collect_run_dates(pending), days_per_batch):
        in_batch = col("run_date").between(days[0], days[-1])
        # One row per feed and day in the batch, so it is small enough to broadcast.
        batch = pending.where(in_batch)
        batch_listings = listings.where(in_batch).join(
            broadcast(batch), list(FEED_DAY_KEYS), "left_semi"
        )
        with tidied_up(batch_listings.sparkSession):
            inserted_counts += count_by_feed_day(
                load_listings(batch_listings, store, rejects)
            )
        if after_append:
            after_append(days)
        ledger.record(batch)
    return inserted_counts
