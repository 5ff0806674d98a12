"""Readers for a folder of Parquet tables covering every pipeline stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hirelake.feeds import FEEDS, Feed, union_feeds
from hirelake.operators.listings import to_listings
from hirelake.schema import ENDPOINT_SCHEMA, PAYLOAD_SCHEMA, POSTING_SCHEMA


@dataclass(frozen=True)
class FeedTables:
    """Reader for the tables in `folder`. Each is a file or a folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def endpoints(self) -> DataFrame:
        return self._read("feed_endpoints", ENDPOINT_SCHEMA)

    def payloads(self, feed: Feed) -> DataFrame:
        return self._read(f"{feed.name}_payloads", PAYLOAD_SCHEMA)

    def payloads_by_feed(self) -> dict[Feed, DataFrame]:
        return {feed: self.payloads(feed) for feed in FEEDS}

    def calls(self) -> DataFrame:
        """Union the payloads of all feeds, adding a `feed` column."""
        return union_feeds(
            lambda feed: self.payloads(feed).withColumn("feed", lit(feed.name))
        )

    def second_answers(self) -> DataFrame:
        """Return each call's recorded retry response as `recorded_status` and `recorded_body`."""
        columns = ("payload_id", "http_status", "body")
        schema = StructType([PAYLOAD_SCHEMA[name] for name in columns])

        def read_retries(feed: Feed) -> DataFrame:
            responses = self._read(f"{feed.name}_retries", schema).select(
                lit(feed.name), "*"
            )
            return responses.toDF(
                "feed", "payload_id", "recorded_status", "recorded_body"
            )

        return union_feeds(read_retries).dropDuplicates(["feed", "payload_id"])

    def staged(self, feed: Feed) -> DataFrame:
        return self._read(f"{feed.name}_staged", feed.staged_schema)

    def listings(self, *feeds: Feed) -> DataFrame:
        """Read the staged rows of the given feeds (default: all) into the common listing schema."""
        return union_feeds(
            lambda feed: to_listings(self.staged(feed), feed), feeds or FEEDS
        )

    def postings(self) -> DataFrame:
        return self._read("stored_postings", POSTING_SCHEMA)

    def copied_postings(self) -> DataFrame:
        return self._read("copied_postings", POSTING_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
