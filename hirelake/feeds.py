"""Per-feed configuration. Jobs are generic and parameterized by a `Feed`."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_date, when
from pyspark.sql.types import DateType, StringType, StructField, StructType

from hirelake.functions.dates import date_as_written, utc_date_of_iso_text
from hirelake.schema import LISTING_FIELDS


@dataclass(frozen=True)
class Feed:
    """The layout of one feed's responses and snapshots.

    Attributes:
        name: The feed identifier used in paths and `feed` columns.
        records_key: The key that holds the array of records, or None if the body is that array.
        preamble: The number of leading array elements that are not records.
        json_keys: The record keys to extract, in the order of `LISTING_FIELDS`.
        snapshot_columns: The header of the feed's CSV snapshots, in the same order.
        read_date: Parses the feed's date string into a date.
    """

    name: str
    records_key: str | None
    preamble: int
    json_keys: tuple[str, ...]
    snapshot_columns: tuple[str, ...]
    read_date: Callable[[Column], Column]

    @property
    def tags_key(self) -> str:
        return self.json_keys[LISTING_FIELDS.index("tags")]

    @property
    def record_schema(self) -> StructType:
        """An all-string schema, because feeds may send the same field as a number or a string."""
        return _string_schema(self.json_keys)

    @property
    def staged_schema(self) -> StructType:
        return _string_schema(self.snapshot_columns).add("run_date", DateType())

    def snapshot_column(self, field: str) -> str:
        """Return this feed's snapshot column name for a field in `LISTING_FIELDS`."""
        return self.snapshot_columns[LISTING_FIELDS.index(field)]

    def is_source(self) -> Column:
        """Return whether a row's `feed` matches this feed."""
        return col("feed") == self.name


ENVELOPE = Feed(
    name="envelope",
    records_key="jobs",
    preamble=0,
    # Field names defined by this feed's API.
    json_keys=(
        "id",
        "jobTitle",
        "pubDate",
        "companyName",
        "jobGeo",
        "jobIndustry",
        "annualSalaryMin",
        "annualSalaryMax",
    ),
    snapshot_columns=(
        "id",
        "jobtitle",
        "pubdate",
        "companyname",
        "jobgeo",
        "jobindustry",
        "annualsalarymin",
        "annualsalarymax",
    ),
    read_date=date_as_written,
)

ARRAY = Feed(
    name="array",
    records_key=None,
    preamble=1,
    # Field names defined by this feed's API.
    json_keys=(
        "id",
        "position",
        "date",
        "company",
        "location",
        "tags",
        "salary_min",
        "salary_max",
    ),
    snapshot_columns=LISTING_FIELDS,
    read_date=utc_date_of_iso_text,
)

# In load order: if several feeds list an id on the same day, the first takes precedence.
FEEDS = (ENVELOPE, ARRAY)


def by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Select the feed-specific expression that matches each row's `feed`."""
    return coalesce(*(when(feed.is_source(), build_expr(feed)) for feed in FEEDS))


def feed_rank() -> Column:
    """Return the zero-based position of each row's `feed` in the load order."""
    return by_feed(lambda feed: lit(FEEDS.index(feed)))


def load_order() -> Column:
    """Return a numeric sort key that orders daily loads by `run_date`, then by feed."""
    return unix_date("run_date") * len(FEEDS) + feed_rank()


def latest_day_first() -> Column:
    """Return a numeric sort key that orders snapshots by `run_date` descending, then by feed."""
    return -unix_date("run_date") * len(FEEDS) + feed_rank()


def union_feeds(
    build_df: Callable[[Feed], DataFrame], feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Build a DataFrame for each feed and union them by column name."""
    return reduce(DataFrame.unionByName, map(build_df, feeds))


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
