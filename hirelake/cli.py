"""Fetch, stage, load and report on job-posting feeds. Every command is safe to rerun."""

import logging
import os
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hirelake.catalog import discover_queries
from hirelake.feeds import FEEDS, Feed, feed_rank
from hirelake.lake import STORE_NAME, Lake
from hirelake.operators.constraints import ConstraintError
from hirelake.plans import extract, fetch, ingest, load, maintenance, sync
from hirelake.plans.backlog import process_backlog
from hirelake.plans.reporting_tables import ReportingTables
from hirelake.plans.resumable_load import load_pending_days
from hirelake.plans.retry import quarantined_calls, retry_calls
from hirelake.plans.strict_load import load_all_or_nothing
from hirelake.reports.dashboard import publish_dashboard
from hirelake.schema import ENDPOINT_SCHEMA, POSTING_SCHEMA
from hirelake.session import build_session
from hirelake.sources.database_store import DatabaseStore
from hirelake.sources.http import http_get
from hirelake.sources.ledger import Ledger
from hirelake.sources.store import PostingStore
from hirelake.sources.table_store import TableStore
from hirelake.streaming.ingest import ingest_landed
from hirelake.workspace import tidied_up

log = logging.getLogger(__name__)

# Credentials come from the environment, because command lines show up in logs and process lists.
CREDENTIAL_ENV_VARS = {"user": "HIRELAKE_DB_USER", "password": "HIRELAKE_DB_PASSWORD"}
MAX_DISPLAY_ROWS = 50


class JobError(RuntimeError):
    """Raised when a command must exit with a failure status."""


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    spark = build_session(f"hirelake {args.command}")
    try:
        with tidied_up(spark):
            args.run(JobContext(spark, args))
    except (FileNotFoundError, ConstraintError, JobError) as exc:
        print(f"hirelake {args.command}: {exc}", file=sys.stderr)
        return 1
    return 0


class JobContext:
    """Resolves a command's options into its inputs, stores and output."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark, self.options = spark, options

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.options.root)

    @property
    def feeds(self) -> list[Feed]:
        return [feed for feed in FEEDS if self.options.feed in (None, feed.name)]

    @property
    def run_dates(self) -> list[date] | None:
        return None if self.options.all_days else self.options.date or [_today()]

    @contextmanager
    def listings(self) -> Iterator[DataFrame]:
        """Yield the rows of the requested snapshots, then raise on exit if any were missing."""
        snapshots = self.lake.snapshots()
        with snapshots.available(
            dict.fromkeys(self.feeds, self.run_dates)
        ) as available_dates:
            yield snapshots.listings(available_dates)

    def ledger(self) -> Ledger:
        return Ledger(
            self.spark, self.lake.folder(f"progress/{self.options.table}/backfill")
        )

    def table_store(self) -> TableStore:
        store = self.lake.store(self.options.table, self.options.buckets)
        store.create()
        return store

    def store(self) -> PostingStore:
        if not self.options.database:
            return self.table_store()
        credentials = {
            option: os.environ[env_var]
            for option, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        store = DatabaseStore(
            self.spark, self.options.database, self.options.table, credentials
        )
        store.create()
        return store

    def deliver(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(MAX_DISPLAY_ROWS, truncate=60)


def _create_store(job: JobContext) -> None:
    """Create the schema and the postings table if they do not exist."""
    log.info("%s holds %d postings", job.options.table, job.store().read().count())


def _fetch(job: JobContext) -> None:
    """Call each endpoint once and write its response or error to the landing zone."""
    run_date = job.options.date or _today()
    endpoints = _read_endpoints(job.spark, job.options.endpoints)
    responses = fetch.fetch(endpoints, http_get, job.lake.folder(f"calls/{run_date}"))
    fetch.land_responses(responses, run_date, job.lake.landings())
    call_count, error_count = responses.select(count("*"), count("error")).first()
    log.info("%d of %d calls failed", error_count, call_count)
    if error_count == call_count:
        raise JobError("No call succeeded")


def _extract(job: JobContext) -> None:
    """Write daily CSV snapshots from the landed responses."""
    lake = job.lake
    payloads = lake.payloads(job.feeds)
    staged = extract.extract(payloads, lake.snapshots(), lake.rejects(), job.run_dates)
    requested = product(job.feeds, job.run_dates or ())
    if failed := [
        f"{feed.name} {day}" for feed, day in requested if day not in staged[feed]
    ]:
        raise JobError(f"No good response came for {', '.join(failed)}")


def _load(job: JobContext) -> None:
    """Append new postings from the snapshots and quarantine rows that violate the key."""
    with job.listings() as listings:
        inserted_df = load.load_listings(listings, job.store(), job.lake.rejects())
        log.info("Inserted %d postings", inserted_df.count())


def _load_strictly(job: JobContext) -> None:
    """Like load, but reject the whole daily snapshot if any row violates the key."""
    with job.listings() as listings:
        status_df = load_all_or_nothing(listings, job.store()).orderBy(
            "run_date", "feed"
        )
        if rejected := status_df.where(col("status") == "refused").collect():
            raise JobError(
                "Refused " + ", ".join(f"{row.feed} {row.run_date}" for row in rejected)
            )


def _backfill(job: JobContext) -> None:
    """Load all snapshots that have not been backfilled yet, in resumable batches."""
    lake = job.lake
    # Read snapshot versions before listing files, so a version is never newer than the loaded rows.
    versions = lake.snapshots().editions()
    load_pending_days(
        lake.snapshots().listings(),
        job.store(),
        job.ledger(),
        lake.rejects(),
        editions=versions,
    )


def _ingest(job: JobContext) -> None:
    """Run the full daily job: extract, load and publish."""
    lake = job.lake
    ingest.ingest_and_publish(
        lake.payloads(job.feeds),
        lake.snapshots(),
        job.store(),
        lake.rejects(),
        lake.folder("reports"),
        job.run_dates,
    )


def _catch_up(job: JobContext) -> None:
    """Extract and load a date range independently per feed, and report status by feed and day."""
    lake = job.lake
    start = job.options.since
    end = job.options.until or _today()
    run_dates = [
        start + timedelta(days=offset) for offset in range((end - start).days + 1)
    ]
    report = process_backlog(
        lake.payloads(),
        lake.snapshots(),
        job.store(),
        job.ledger(),
        lake.rejects(),
        run_dates,
    )
    job.deliver(report)


def _retry(job: JobContext) -> None:
    """Retry the request for each quarantined payload and restage the recovered days."""
    lake = job.lake
    calls = quarantined_calls(
        lake.rejects(), _read_endpoints(job.spark, job.options.endpoints)
    )
    report = retry_calls(
        calls,
        http_get,
        lake.landings(),
        lake.snapshots(),
        lake.rejects(),
        lake.folder("retries"),
    )
    job.deliver(report)


def _stream(job: JobContext) -> None:
    """Ingest the responses that have landed since the last run."""
    lake = job.lake
    checkpoint_dir = lake.folder(f"progress/{job.options.table}/stream")
    ingest_landed(
        lake.landings(), job.store(), lake.rejects(), checkpoint_dir, job.options.every
    )


def _publish(job: JobContext) -> None:
    """Write and display the four dashboard reports."""
    for name, report in publish_dashboard(
        job.store().read(), job.lake.folder("reports")
    ).items():
        print(name)
        report.show(MAX_DISPLAY_ROWS, truncate=False)


def _publish_tables(job: JobContext) -> None:
    """Add the store's new postings to the fact and dimension tables."""
    ReportingTables(job.spark, job.lake.folder("reporting")).refresh(job.store().read())


def _reconcile(job: JobContext) -> None:
    """List the ids of postings that differ between the store and a Parquet copy."""
    copy_df = job.spark.read.schema(POSTING_SCHEMA).parquet(job.options.copy)
    job.deliver(sync.reconcile(job.store().read(), copy_df))


def _upsert(job: JobContext) -> None:
    """Upsert the latest listing for each id into the store."""
    with job.listings() as listings:
        merged_df = maintenance.upsert_latest(listings, job.table_store())
        log.info(
            "Postings by action: %s",
            dict(merged_df.groupBy("action").count().collect()),
        )


def _repair(job: JobContext) -> None:
    """Recompute level, remote flag and salary midpoint where they are stale."""
    log.info(
        "Repaired %d postings", maintenance.repair_derived(job.table_store()).count()
    )


def _compact(job: JobContext) -> None:
    """Rewrite the store with one file per bucket."""
    job.table_store().compact()


def _export_months(job: JobContext) -> None:
    """Export the store, partitioned by posting month."""
    maintenance.export_by_month(job.store().read(), job.lake.folder("by_month"))


def _sync(job: JobContext) -> None:
    """Copy missing postings from the Parquet store to a database, or vice versa."""
    stores = [job.table_store(), job.store()]
    source, target = stores if job.options.to == "database" else reversed(stores)
    counts = dict(
        sync.copy_missing_postings(source, target).groupBy("absent").count().collect()
    )
    log.info("Copied %d postings", counts.get(True, 0))
    if mismatch_count := counts.get(False):
        raise JobError(
            f"{mismatch_count} postings are in both stores, with different content"
        )


def _sql(job: JobContext) -> None:
    """Run a SQL query with the store registered as the `postings` view."""
    job.store().read().createOrReplaceTempView("postings")
    job.deliver(job.spark.sql(job.options.statement))


def _query(job: JobContext) -> None:
    """Run a built-in query against a directory of tables."""
    job.deliver(discover_queries()[job.options.name](job.spark, job.options.tables))


def _build_parser() -> ArgumentParser:
    root, days, table, database, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    root.add_argument("--root", required=True, help="the folder that holds all data")
    days.add_argument(
        "--feed", choices=[feed.name for feed in FEEDS], help="default: all feeds"
    )
    group = days.add_mutually_exclusive_group()
    group.add_argument(
        "--date", type=date.fromisoformat, nargs="+", help="default: today in UTC"
    )
    group.add_argument(
        "--all-days", action="store_true", help="every day that there is data for"
    )
    table.add_argument(
        "--table", default=STORE_NAME, help="the store (default: %(default)s)"
    )
    table.add_argument(
        "--buckets", type=int, help="of a new Parquet store; one for each 500 MB"
    )
    database.add_argument(
        "--database", metavar="JDBC_URL", help="keep the store in this database"
    )
    output.add_argument(
        "--output", help="write all rows to this new folder, rather than show some"
    )

    parser = ArgumentParser(prog="hirelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[JobContext], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.description = handler.__doc__
        subparser.set_defaults(run=handler)
        return subparser

    store_args = (root, table, database)
    add_command("create-store", _create_store, *store_args)
    fetch_parser = add_command("fetch", _fetch, root)
    for command in (fetch_parser, add_command("retry", _retry, root, output)):
        command.add_argument(
            "--endpoints", required=True, help="CSV file of endpoint_id,feed,url"
        )
    fetch_parser.add_argument(
        "--date", type=date.fromisoformat, help="default: today in UTC"
    )
    add_command("extract", _extract, root, days)
    add_command("load", _load, *store_args, days)
    add_command("load-strictly", _load_strictly, *store_args, days)
    add_command("backfill", _backfill, *store_args)
    add_command("ingest", _ingest, *store_args, days)
    catch_up_parser = add_command("catch-up", _catch_up, *store_args, output)
    catch_up_parser.add_argument("--since", type=date.fromisoformat, required=True)
    catch_up_parser.add_argument(
        "--until", type=date.fromisoformat, help="default: today in UTC"
    )
    stream_parser = add_command("stream", _stream, *store_args)
    stream_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running"
    )
    add_command("publish", _publish, *store_args)
    add_command("publish-tables", _publish_tables, *store_args)
    add_command("reconcile", _reconcile, *store_args, output).add_argument(
        "copy", help="its folder"
    )
    add_command("upsert", _upsert, root, table, days)
    add_command("repair", _repair, root, table)
    add_command("compact", _compact, root, table)
    add_command("export-months", _export_months, *store_args)
    sync_parser = add_command("sync", _sync, root, table)
    sync_parser.add_argument("--database", metavar="JDBC_URL", required=True)
    sync_parser.add_argument("--to", choices=["parquet", "database"], required=True)
    add_command("sql", _sql, *store_args, output).add_argument("statement")
    query_parser = add_command("query", _query, output)
    query_parser.formatter_class, query_parser.epilog = (
        RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see below"
    )
    query_parser.add_argument("--tables", required=True, help="the folder of tables")
    return parser


def _format_query_list() -> str:
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }
    return "\n".join(f"{name:29} {summary}" for name, summary in summaries.items())


def _read_endpoints(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(ENDPOINT_SCHEMA)
    endpoints = reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    if bad_row := endpoints.where(
        feed_rank().isNull() | col("endpoint_id").isNull()
    ).first():
        raise JobError(
            f"Every endpoint needs an id and a known feed, unlike {bad_row.asDict()}"
        )
    return endpoints


def _today() -> date:
    return datetime.now(UTC).date()
