"""Replay recorded tables through a streaming job, stopping and restarting it halfway."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from hirelake.concurrency import run_concurrently
from hirelake.feeds import FEEDS, Feed, union_feeds
from hirelake.operators.listings import to_listings
from hirelake.sources.landing import LandingFolder
from hirelake.sources.tables import FeedTables
from hirelake.streaming.journal import BatchHandler, Journal
from hirelake.workspace import new_folder_path


class Replay[Name]:
    """Writes each table to a new landing folder in two batches, split on a date column."""

    def __init__(self, tables: Mapping[Name, DataFrame], date_column: str = "run_date"):
        self._spark = next(iter(tables.values())).sparkSession
        self._tables = tables
        self._day = col(date_column)
        self.landings = {
            name: LandingFolder(
                self._spark, new_folder_path(self._spark, "landing"), df.schema
            )
            for name, df in tables.items()
        }
        for landing in self.landings.values():
            landing.create()

    def stream(self, name: Name) -> DataFrame:
        return self.landings[name].stream()

    def run(self, job: Callable[[], object]) -> None:
        """Land the rows up to the median date and run `job`, then land the rest and run it again."""
        epoch_day_dfs = (
            df.select(unix_date(self._day)) for df in self._tables.values()
        )
        days = reduce(DataFrame.union, epoch_day_dfs).dropna().distinct().collect()
        median_day = median_low([epoch_day for (epoch_day,) in days] or [0])
        in_first_half = self._day <= date_from_unix_date(lit(median_day))
        for predicate in (in_first_half, ~in_first_half | self._day.isNull()):
            self._land(predicate)
            job()

    def through(self, stream: DataFrame, handler: BatchHandler) -> Journal:
        """Replay a stream of the landing folders through `handler` and return the new journal."""
        journal = Journal(self._spark, new_folder_path(self._spark, "journal"))
        self.run(lambda: journal.follow(stream, handler))
        return journal

    def _land(self, predicate: Column) -> None:
        write_tasks = (
            partial(self.landings[name].land, df.where(predicate))
            for name, df in self._tables.items()
        )
        run_concurrently(self._spark, *write_tasks)


class SnapshotReplay(Replay[Feed]):
    """Replays the staged rows of all feeds, copying only the `fields` that the job reads."""

    def __init__(self, tables: FeedTables, fields: Sequence[str]):
        self._fields = fields
        columns = {
            feed: ["run_date", *map(feed.snapshot_column, fields)] for feed in FEEDS
        }
        super().__init__(
            {feed: tables.staged(feed).select(columns[feed]) for feed in FEEDS}
        )

    def listings(self, *feeds: Feed) -> DataFrame:
        """Union the given feeds (all by default) into one stream with normalized column names."""
        return union_feeds(
            lambda feed: to_listings(self.stream(feed), feed, self._fields),
            feeds or FEEDS,
        )
