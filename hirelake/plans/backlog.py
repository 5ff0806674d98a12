"""Multi-day backlog processing, where a failure in one feed does not block the other."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.feeds import FEEDS, Feed
from hirelake.operators.listings import count_by_feed_day
from hirelake.plans.extract import extract
from hirelake.plans.resumable_load import load_pending_days
from hirelake.sources.ledger import Ledger
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.snapshots import SnapshotFolder
from hirelake.sources.store import PostingStore

_REPORT_SCHEMA = (
    "feed string, run_date date, status string, bad_payloads long, staged_rows long,"
    " inserted_rows long, store_rows long"
)


class FailedLoadsError(FileNotFoundError):
    """Raised when feed days have no snapshot. The rest are loaded, and `report` covers them all."""

    def __init__(self, failures: Sequence[str], report: DataFrame):
        super().__init__(f"No snapshot for {', '.join(failures)}")
        self.report = report


def process_backlog(
    payloads: Mapping[Feed, DataFrame],
    snapshots: SnapshotFolder,
    store: PostingStore,
    ledger: Ledger,
    rejects: RejectsFolder,
    run_dates: Sequence[date],
    days_per_batch: int = 7,
) -> DataFrame:
    """Stage the payloads for `run_dates` and load any new or replaced snapshots for those dates.

    Returns one row per feed day. Its `status` is `loaded` if it has a snapshot, `fetch_failed` if
    it only has failed payloads, and `missing` otherwise. `store_rows` is the store's row count
    after that feed day is processed.

    Raises:
        FailedLoadsError: If any feed day is not `loaded`, after all loads have been attempted.
    """
    extract(payloads, snapshots, rejects, run_dates)
    feed_filter = col("feed").isin([feed.name for feed in payloads])
    in_scope = feed_filter & col("run_date").isin(list(run_dates))
    snapshot_versions = snapshots.editions().where(in_scope)
    staged_days = {
        feed: sorted(set(snapshots.days(feed)) & set(run_dates)) for feed in payloads
    }
    listings = snapshots.listings(staged_days)

    store.create()
    store_rows = store.read().count()
    inserted = load_pending_days(
        listings, store, ledger, rejects, days_per_batch, editions=snapshot_versions
    )
    failed = count_by_feed_day(rejects.payloads().where(in_scope))
    staged = count_by_feed_day(listings)

    report_rows, failures = [], []
    for day, feed in product(sorted(run_dates), filter(payloads.__contains__, FEEDS)):
        key = (feed.name, day)
        status = (
            "loaded"
            if day in staged_days[feed]
            else "fetch_failed" if failed[key] else "missing"
        )
        store_rows += inserted[key]
        report_rows.append(
            (*key, status, failed[key], staged[key], inserted[key], store_rows)
        )
        if status != "loaded":
            failures.append(f"{feed.name} {day} ({status})")
    report = snapshots.spark.createDataFrame(report_rows, _REPORT_SCHEMA)
    if failures:
        raise FailedLoadsError(failures, report)
    return report
