"""Operations on listings: snapshot rows from all feeds, mapped to a common schema."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number

from hirelake.feeds import Feed
from hirelake.functions.text import empty_to_null
from hirelake.schema import FEED_DAY_KEYS, LISTING_FIELDS

# Feeds share one id space in the store, but an id's history is tracked per feed.
# The id comes first because sorting is fastest when the leading column resolves most comparisons.
ID_KEYS = ("id",)
FEED_ID_KEYS = ("id", "feed")


def to_listings(
    staged: DataFrame, feed: Feed, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Map a feed's snapshot rows to the common schema, adding `feed` and nulling empty strings."""
    columns = (
        empty_to_null(col(feed.snapshot_column(name))).alias(name) for name in fields
    )
    return staged.select(lit(feed.name).alias("feed"), "run_date", *columns)


def to_staged(listings: DataFrame, feed: Feed) -> DataFrame:
    """Select a feed's listings and map them back to its snapshot column names."""
    feed_listings = listings.where(feed.is_source()).select(*LISTING_FIELDS, "run_date")
    return feed_listings.toDF(*feed.staged_schema.fieldNames())


def drop_null_ids(listings: DataFrame) -> DataFrame:
    return listings.where(col("id").isNotNull())


def with_stored_flag(df: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Add a `stored` flag for ids in `stored_ids`. Intended for input already partitioned by id."""
    joined = df.join(stored_ids.withColumn("stored", lit(True)), "id", "left")
    return joined.withColumn("stored", col("stored").isNotNull())


def collect_run_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct `run_date` values. Safe to collect, with one row per day."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def count_by_feed_day(df: DataFrame) -> Counter[tuple[str, date]]:
    """Count rows by `feed` and `run_date`. Safe to collect, with one row per feed and day."""
    counts = df.groupBy(*FEED_DAY_KEYS).count().collect()
    return Counter({(feed, run_date): count for feed, run_date, count in counts})


def build_snapshot_calendar(listings: DataFrame) -> DataFrame:
    """Return each non-empty feed day with its `snapshot` number, `previous_date` and `is_latest`.

    The result has one row per feed and day, so it is always small enough to broadcast.
    """
    feed_window = Window.partitionBy("feed").orderBy("run_date")
    return (
        listings.select(*FEED_DAY_KEYS)
        .distinct()
        .withColumns(
            {
                "snapshot": row_number().over(feed_window),
                "previous_date": lag("run_date").over(feed_window),
                "is_latest": lead("run_date").over(feed_window).isNull(),
            }
        )
    )
