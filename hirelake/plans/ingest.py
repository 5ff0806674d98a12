"""End-to-end daily pipeline: extract, load and publish."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame

from hirelake.feeds import Feed
from hirelake.plans.extract import extract
from hirelake.plans.load import load_snapshots
from hirelake.reports.dashboard import publish_dashboard
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.snapshots import SnapshotFolder
from hirelake.sources.store import PostingStore


def ingest(
    payloads: Mapping[Feed, DataFrame],
    snapshots: SnapshotFolder,
    store: PostingStore,
    rejects: RejectsFolder,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Stage and load the payloads for `run_dates` (default: all) and return the inserted postings.

    If a requested feed day has neither a valid payload nor a snapshot, raises `FileNotFoundError`
    after loading all the others.
    """
    with _staged(payloads, snapshots, rejects, run_dates) as available_days:
        return load_snapshots(snapshots, store, available_days, rejects)


def ingest_and_publish(
    payloads: Mapping[Feed, DataFrame],
    snapshots: SnapshotFolder,
    store: PostingStore,
    rejects: RejectsFolder,
    report_folder: str,
    run_dates: Sequence[date] | None = None,
) -> dict[str, DataFrame]:
    """Run ingestion, publish the dashboard for the full store, and return its reports by name.

    The error for a missing feed day is deferred until the dashboard is published.
    """
    with _staged(payloads, snapshots, rejects, run_dates) as available_days:
        load_snapshots(snapshots, store, available_days, rejects)
        return publish_dashboard(store.read(), report_folder)


def _staged(
    payloads: Mapping[Feed, DataFrame],
    snapshots: SnapshotFolder,
    rejects: RejectsFolder,
    run_dates: Sequence[date] | None,
) -> AbstractContextManager[dict]:
    staged = extract(payloads, snapshots, rejects, run_dates)
    return snapshots.available(
        staged if run_dates is None else dict.fromkeys(payloads, run_dates)
    )
