"""Entry points that run this package's jobs against a directory of tables.

Input tables are read-only. Jobs that write use their own overlay of the store, in a new
subdirectory of the cluster's shared directory.
"""

import math
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.concurrency import run_concurrently
from hirelake.feeds import ARRAY, ENVELOPE, FEEDS, Feed
from hirelake.lake import Lake
from hirelake.operators.constraints import profile_columns, find_violations
from hirelake.operators.listings import collect_run_dates
from hirelake.operators.normalize import normalize
from hirelake.operators.sizing import estimate_partition_count
from hirelake.plans import extract, fetch, ingest, maintenance, sync
from hirelake.plans.backlog import FailedLoadsError, process_backlog
from hirelake.plans.level_summary import LevelSummary, load_and_summarize
from hirelake.plans.reporting_tables import ReportingTables
from hirelake.plans.resumable_load import load_pending_days
from hirelake.plans.retry import quarantined_calls, retry_calls
from hirelake.plans.strict_load import load_all_or_nothing
from hirelake.reports.dashboard import union_reports
from hirelake.sources.branch_store import OverlayStore
from hirelake.sources.http import recorded_answer
from hirelake.sources.ledger import Ledger
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.snapshots import SnapshotFolder
from hirelake.sources.table_store import BYTES_PER_BUCKET, TableStore
from hirelake.sources.tables import FeedTables
from hirelake.workspace import new_folder_path, unique_name

BACKLOG_DAYS_PER_STEP = 92


def fetch_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each endpoint once by replaying its latest recorded response."""
    tables = FeedTables(spark, data_dir)
    endpoints = fetch.with_recorded_responses(tables.endpoints(), tables.calls())
    responses = fetch.fetch(endpoints, recorded_answer, new_folder_path(spark, "fetch"))
    return responses.select("endpoint_id", "url", "http_status", "body", "error")


def extract_envelope_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the envelope feed's daily snapshots from its payloads, and read them back."""
    return _extract_feed(FeedTables(spark, data_dir), ENVELOPE)


def extract_array_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the array feed's daily snapshots from its payloads, and read them back."""
    return _extract_feed(FeedTables(spark, data_dir), ARRAY)


def restage_late_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restage days with late-arriving payloads and return snapshot row counts before and after."""
    payloads = FeedTables(spark, data_dir).payloads_by_feed()
    return extract.restage_late_days(
        payloads, _new_snapshot_folder(spark), _new_rejects_folder(spark)
    )


def normalize_envelope_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all staged rows from the envelope feed."""
    return normalize(FeedTables(spark, data_dir).listings(ENVELOPE), keep=["run_date"])


def normalize_array_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all staged rows from the array feed."""
    return normalize(FeedTables(spark, data_dir).listings(ARRAY), keep=["run_date"])


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that would violate the store's constraints."""
    tables = FeedTables(spark, data_dir)
    postings = normalize(tables.listings(), keep=["feed", "run_date"])
    return find_violations(postings, tables.postings().select("id"))


def create_postings_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a store, call `create` again, and profile the resulting columns."""
    postings = FeedTables(spark, data_dir).postings()
    name = f"{unique_name('jobs')}.postings"
    buckets = estimate_partition_count(postings, BYTES_PER_BUCKET)
    store = TableStore(spark, new_folder_path(spark, "store"), name, buckets)
    store.create()
    store.append(postings)
    store.create()
    return profile_columns(store.read())


def ingest_envelope_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the envelope feed's payloads into the store and return the inserted postings."""
    return _ingest_feed(FeedTables(spark, data_dir), ENVELOPE)


def ingest_array_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the array feed's payloads into the store and return the inserted postings."""
    return _ingest_feed(FeedTables(spark, data_dir), ARRAY)


def run_feeds_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds, publish the dashboard, and return the union of its four reports."""
    tables = FeedTables(spark, data_dir)
    reports = ingest.ingest_and_publish(
        tables.payloads_by_feed(),
        _new_snapshot_folder(spark),
        OverlayStore.of(tables.postings()),
        _new_rejects_folder(spark),
        new_folder_path(spark, "reports"),
    )
    return union_reports(reports)


def load_days_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily loads with strict key enforcement and return the outcome of each."""
    tables = FeedTables(spark, data_dir)
    return load_all_or_nothing(tables.listings(), OverlayStore.of(tables.postings()))


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between an append and its checkpoint, then resume the load.

    Returns the final store contents.
    """
    tables = FeedTables(spark, data_dir)
    listings = tables.listings()
    store = OverlayStore.of(tables.postings())
    ledger = Ledger(spark, new_folder_path(spark, "ledger"))
    rejects = _new_rejects_folder(spark)
    days_per_batch = max(math.ceil(len(collect_run_dates(listings)) / 2), 1)

    def interrupt(days: Sequence[date]) -> None:
        raise InterruptedError(f"Stopped after appending the days up to {days[-1]}")

    with suppress(InterruptedError):
        load_pending_days(
            listings, store, ledger, rejects, days_per_batch, after_append=interrupt
        )
    load_pending_days(listings, store, ledger, rejects, 2 * days_per_batch)
    return store.read()


def upsert_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged versions and return all stored postings with their `action`."""
    tables = FeedTables(spark, data_dir)
    return maintenance.upsert_latest(
        tables.listings(), OverlayStore.of(tables.postings())
    )


def repair_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix stale levels, remote flags and salary midpoints, and return the old and new values."""
    return maintenance.repair_derived(
        OverlayStore.of(FeedTables(spark, data_dir).postings())
    )


def refresh_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged days and return cumulative metrics by level as of each day."""
    tables = FeedTables(spark, data_dir)
    store = OverlayStore.of(tables.postings())
    summary = LevelSummary(spark, new_folder_path(spark, "level_summary"))
    load_and_summarize(tables.listings(), store, summary, _new_rejects_folder(spark))
    return summary.read()


def partition_store_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store partitioned by month and return summary statistics for each partition."""
    postings = FeedTables(spark, data_dir).postings()
    monthly = maintenance.export_by_month(postings, new_folder_path(spark, "by_month"))
    return maintenance.compute_monthly_totals(monthly)


def run_feeds_independently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all staged and landed days independently per feed. Return each feed day's status."""
    tables = FeedTables(spark, data_dir)
    snapshots = _new_snapshot_folder(spark)
    run_concurrently(
        spark, *(partial(snapshots.write, feed, tables.staged(feed)) for feed in FEEDS)
    )
    days = collect_run_dates(
        tables.listings().unionByName(tables.calls(), allowMissingColumns=True)
    )
    num_days = (days[-1] - days[0]).days + 1 if days else 0
    try:
        return process_backlog(
            tables.payloads_by_feed(),
            snapshots,
            OverlayStore.of(tables.postings()),
            Ledger(spark, new_folder_path(spark, "ledger")),
            _new_rejects_folder(spark),
            [days[0] + timedelta(days=offset) for offset in range(num_days)],
            BACKLOG_DAYS_PER_STEP,
        )
    except FailedLoadsError as error:
        return error.report


def retry_quarantined_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry quarantined payloads using recorded responses and return what each retry recovered."""
    tables = FeedTables(spark, data_dir)
    lake = Lake(spark, new_folder_path(spark, "lake"))
    landings = lake.landings()
    snapshots = lake.snapshots()
    rejects = lake.rejects()
    run_concurrently(
        spark,
        partial(extract.extract, tables.payloads_by_feed(), snapshots, rejects),
        *(
            partial(landing.land, tables.payloads(feed))
            for feed, landing in landings.items()
        ),
    )
    calls = quarantined_calls(rejects, tables.endpoints())
    calls = calls.join(tables.second_answers(), ["feed", "payload_id"], "left")
    return retry_calls(
        calls, recorded_answer, landings, snapshots, rejects, lake.folder("retries")
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that are missing, duplicated, mismatched or extra in the store's replica."""
    tables = FeedTables(spark, data_dir)
    return sync.reconcile(tables.postings(), tables.copied_postings())


def _extract_feed(tables: FeedTables, feed: Feed) -> DataFrame:
    snapshots = _new_snapshot_folder(tables.spark)
    extract.extract(
        {feed: tables.payloads(feed)}, snapshots, _new_rejects_folder(tables.spark)
    )
    return snapshots.read(feed)


def _ingest_feed(tables: FeedTables, feed: Feed) -> DataFrame:
    snapshots = _new_snapshot_folder(tables.spark)
    rejects = _new_rejects_folder(tables.spark)
    store = OverlayStore.of(tables.postings())
    ingest.ingest({feed: tables.payloads(feed)}, snapshots, store, rejects)
    return store.own_rows()


def _new_snapshot_folder(spark: SparkSession) -> SnapshotFolder:
    return SnapshotFolder(spark, new_folder_path(spark, "snapshots"))


def _new_rejects_folder(spark: SparkSession) -> RejectsFolder:
    return RejectsFolder(spark, new_folder_path(spark, "rejects"))
