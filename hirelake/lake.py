"""Standard directory layout of the data lake, with all job data under one root."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hirelake.feeds import FEEDS, Feed
from hirelake.schema import PAYLOAD_SCHEMA
from hirelake.sources.landing import LandingFolder
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.snapshots import SnapshotFolder
from hirelake.sources.table_store import TableStore

STORE_NAME = "jobs.postings"


@dataclass(frozen=True)
class Lake:
    """A data lake root on any file system accessible to the whole cluster."""

    spark: SparkSession
    root: str

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def landings(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, LandingFolder]:
        """Return each feed's landing directory, partitioned by date. Create it if missing."""
        landings = {}
        for feed in feeds:
            path = self.folder(f"payloads/{feed.name}")
            landings[feed] = LandingFolder(
                self.spark, path, PAYLOAD_SCHEMA, ["run_date"]
            )
            landings[feed].create()
        return landings

    def payloads(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return {feed: landing.read() for feed, landing in self.landings(feeds).items()}

    def snapshots(self) -> SnapshotFolder:
        return SnapshotFolder(self.spark, self.folder("snapshots"))

    def rejects(self) -> RejectsFolder:
        return RejectsFolder(self.spark, self.folder("rejects"))

    def store(
        self, name: str = STORE_NAME, num_buckets: int | None = None
    ) -> TableStore:
        return TableStore(self.spark, self.folder(f"stores/{name}"), name, num_buckets)
