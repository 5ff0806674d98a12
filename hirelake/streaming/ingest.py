"""Streaming ingestion: decode payloads as they land, then load them into the store.

The stream keeps no ids in its state. The store is the single source of truth for known ids, so
postings are never dropped as late data, and batch jobs can alternate with this one on the same store.
"""

from collections.abc import Mapping

from hirelake.feeds import Feed, union_feeds
from hirelake.operators.decode import (
    decode_payloads,
    is_failed_payload,
    deduplicate_payloads,
    explode_listings,
)
from hirelake.plans.load import load_listings
from hirelake.sources.landing import LandingFolder
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.store import PostingStore
from hirelake.streaming.journal import Journal, MicroBatch


def ingest_landed(
    landings: Mapping[Feed, LandingFolder],
    store: PostingStore,
    rejects: RejectsFolder,
    progress_folder: str,
    every_seconds: int | None = None,
) -> None:
    """Ingest the payloads that have landed since the last run with this `progress_folder`.

    The job is safe to interrupt at any point. Its journal tracks which files have been decoded and
    which micro-batches have been loaded, and loading is idempotent.

    The result matches the batch job if complete days arrive in order. Otherwise, each id is loaded
    from the first micro-batch that has a valid listing for it.

    Args:
        every_seconds: Polling interval for new files. If set, run continuously.
    """

    def load_batch(batch: MicroBatch) -> None:
        rejects.quarantine(deduplicate_payloads(batch.rows.where(is_failed_payload())))
        load_listings(explode_listings(batch.rows), store, rejects)

    decoded = union_feeds(
        lambda feed: decode_payloads(landings[feed].stream(), feed), landings
    )
    Journal(decoded.sparkSession, progress_folder).follow(
        decoded, load_batch, every_seconds
    )
