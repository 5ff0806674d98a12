"""Daily CSV snapshots, the staging layer between extract and load."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from hirelake.feeds import FEEDS, Feed, union_feeds
from hirelake.operators.listings import to_listings
from hirelake.sources import files
from hirelake.sources.partitions import (
    count_rows_and_fragments,
    partition_overwrite_writer,
)

# Read and write RFC 4180 CSV to preserve quotes, commas, line breaks and surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so file size determines the size of a read task.
ROWS_PER_FILE = 1_000_000
# Compacting files that average at least this many rows is not worth a full shuffle.
MIN_ROWS_PER_FILE = 10_000
# Gzip writes of at least this many rows. The files are not splittable anyway, so read parallelism
# is unaffected.
COMPRESSION_THRESHOLD_ROWS = 100_000


@dataclass(frozen=True)
class SnapshotFolder:
    """One snapshot per feed and day, in `<root>/feed=<name>/run_date=<yyyy-MM-dd>`."""

    spark: SparkSession
    root: str

    def days(self, feed: Feed) -> list[date]:
        """Return the run dates for which the feed has a snapshot."""
        run_dates = files.list_partition_values(
            self.spark, self._feed_folder(feed), "run_date"
        )
        return [date.fromisoformat(day) for day in run_dates]

    def editions(self) -> DataFrame:
        """Return each snapshot's `feed`, `run_date` and `edition` hash, which changes on restaging.

        Only file names are hashed, since every write generates new ones.
        """

        def hash_files(feed: Feed, day: date) -> str:
            file_names = files.list_child_names(self.spark, self._day_folder(feed, day))
            return sha256("/".join(file_names).encode()).hexdigest()

        rows = [
            (feed.name, day, hash_files(feed, day))
            for feed in FEEDS
            for day in self.days(feed)
        ]
        return self.spark.createDataFrame(
            rows, "feed string, run_date date, edition string"
        )

    @contextmanager
    def available(
        self, days_by_feed: Mapping[Feed, Sequence[date] | None]
    ) -> Iterator[dict]:
        """Yield each feed's requested days that have a snapshot. `None` requests all days.

        Missing days raise `FileNotFoundError` only after the `with` block completes, so a missing
        snapshot in one feed does not block the others.
        """
        existing = {feed: set(self.days(feed)) for feed in days_by_feed}
        requested = {
            feed: existing[feed] if days is None else set(days)
            for feed, days in days_by_feed.items()
        }
        yield {feed: sorted(requested[feed] & existing[feed]) for feed in days_by_feed}
        self._refuse(
            (feed, day)
            for feed in days_by_feed
            for day in requested[feed] - existing[feed]
        )

    def write(self, feed: Feed, staged: DataFrame) -> None:
        """Overwrite the snapshot of each `run_date` in `staged`, leaving other days unchanged.

        Scans `run_date` first and shuffles only if the write would otherwise produce small files.
        Large writes are compressed as `.csv.gz`.
        """
        df = staged.select(*feed.staged_schema.fieldNames())
        row_count, fragment_count = count_rows_and_fragments(df, "run_date")
        needs_rebalance = row_count < fragment_count * MIN_ROWS_PER_FILE
        compression = "gzip" if row_count >= COMPRESSION_THRESHOLD_ROWS else None
        writer = partition_overwrite_writer(df, "run_date", rebalance=needs_rebalance)
        writer = writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        writer.csv(self._feed_folder(feed), compression=compression)

    def write_empty(self, feed: Feed, days: Iterable[date]) -> None:
        """Write a header-only snapshot for each day, overwriting any existing one."""
        for day in days:
            writer = self._no_rows(feed).drop("run_date").write.mode("overwrite")
            writer.options(**_CSV_OPTIONS).csv(self._day_folder(feed, day))

    def read(self, feed: Feed, days: Sequence[date] | None = None) -> DataFrame:
        """Read the given days (default: all), raising `FileNotFoundError` if any is missing."""
        existing = set(self.days(feed))
        requested = existing if days is None else set(days)
        self._refuse((feed, day) for day in requested - existing)
        if not requested:
            return self._no_rows(feed)
        reader = self.spark.read.schema(feed.staged_schema).options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            basePath=self._feed_folder(feed),
        )
        return reader.csv([self._day_folder(feed, day) for day in sorted(requested)])

    def listings(
        self, days: Mapping[Feed, Sequence[date] | None] | None = None
    ) -> DataFrame:
        """Read the given days per feed (default: all snapshots) into the common listing schema."""
        days = days or dict.fromkeys(FEEDS)
        return union_feeds(
            lambda feed: to_listings(self.read(feed, days[feed]), feed), days
        )

    def _refuse(self, missing: Iterable[tuple[Feed, date]]) -> None:
        if folders := sorted(self._day_folder(feed, day) for feed, day in missing):
            raise FileNotFoundError(f"No snapshot at {', '.join(folders)}")

    def _no_rows(self, feed: Feed) -> DataFrame:
        return self.spark.createDataFrame([], feed.staged_schema).limit(0)

    def _feed_folder(self, feed: Feed) -> str:
        return f"{self.root}/feed={feed.name}"

    def _day_folder(self, feed: Feed, day: date) -> str:
        return f"{self._feed_folder(feed)}/run_date={day.isoformat()}"
