"""Detect id collisions and duplicate vacancies across the two feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    datediff,
    desc,
    last,
    least,
    min_by,
    struct,
    when,
)

from hirelake.feeds import ARRAY, ENVELOPE, Feed, load_order
from hirelake.functions.text import fold
from hirelake.operators.listings import FEED_ID_KEYS
from hirelake.operators.normalize import normalize
from hirelake.operators.sightings import get_earliest_listings
from hirelake.operators.sizing import materialize_if_large
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

MAX_DAYS_APART = 7


def find_id_collisions(listings: DataFrame) -> DataFrame:
    """Return the ids used by both feeds, with the feed loaded first and a `same_posting` flag.

    When `same_posting` is false, the key collision causes the load to drop a posting.
    """

    def get_first_listing(feed: Feed) -> Column:
        listing = struct("run_date", "position_title", "company")
        return F.min(when(feed.is_source(), listing)).alias(feed.name)

    def field_matches(field: str) -> Column:
        return fold(col(ENVELOPE.name)[field]).eqNullSafe(fold(col(ARRAY.name)[field]))

    return (
        get_earliest_listings(listings, FEED_ID_KEYS)
        .groupBy("id")
        .agg(
            get_first_listing(ENVELOPE),
            get_first_listing(ARRAY),
            min_by("feed", load_order()).alias("first_feed"),
        )
        .dropna(subset=[ENVELOPE.name, ARRAY.name])
        .select(
            "id",
            col("envelope.run_date").alias("envelope_date"),
            col("array.run_date").alias("array_date"),
            col("envelope.position_title").alias("envelope_title"),
            col("array.position_title").alias("array_title"),
            "first_feed",
            (field_matches("position_title") & field_matches("company")).alias(
                "same_posting"
            ),
        )
    )


def match_vacancies(
    listings: DataFrame, max_days_apart: int = MAX_DAYS_APART
) -> DataFrame:
    """Match each array posting to the nearest-dated envelope posting for the same vacancy.

    A vacancy is keyed by normalized company, title and location. To avoid a many-to-many join, the
    match is computed once per vacancy and date, then joined back to the postings.
    """
    vacancy_key = struct(
        *(fold(col(name)).alias(name) for name in ("company", "job_title", "location"))
    )
    postings = materialize(
        normalize(get_earliest_listings(listings, FEED_ID_KEYS), keep=["feed"])
        .dropna(subset=["company", "job_title", "date_posted"])
        .select("feed", "id", vacancy_key.alias("vacancy"), "date_posted"),
        "first_listed",
    )
    matches = _nearest_envelope_posting(postings).where(
        F.abs("days_apart") <= max_days_apart
    )
    matched = lookup(
        postings.where(ARRAY.is_source()),
        materialize_if_large(matches, "matches"),
        ["vacancy", "date_posted"],
    )
    return matched.select(
        col("id").alias("array_id"),
        "envelope_id",
        "days_apart",
        (col("id") == col("envelope_id")).alias("same_id"),
    )


def _nearest_envelope_posting(postings: DataFrame) -> DataFrame:
    """Return the nearest envelope posting for each vacancy and date that has array postings.

    Pre-aggregation limits each window partition to one row per day.
    """
    daily_postings = postings.groupBy("vacancy", "date_posted").agg(
        F.min(when(ENVELOPE.is_source(), struct("id", "date_posted"))).alias("offer"),
        bool_or(ARRAY.is_source()).alias("sought"),
    )

    def find_candidate(order: Column) -> Column:
        posting = last("offer", ignorenulls=True).over(
            Window.partitionBy("vacancy").orderBy(order)
        )
        days_apart = datediff("date_posted", posting["date_posted"])
        candidate = struct(
            F.abs(days_apart).alias("distance"),
            posting["id"].alias("envelope_id"),
            days_apart.alias("days_apart"),
        )
        return when(posting.isNotNull(), candidate)

    nearest = least(
        find_candidate(asc("date_posted")), find_candidate(desc("date_posted"))
    )
    return (
        daily_postings.withColumn("nearest", nearest)
        .where("sought")
        .select("vacancy", "date_posted", "nearest.envelope_id", "nearest.days_apart")
    )
