"""Audit which listings the insert-only load inserts and which it skips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when

from hirelake.feeds import load_order
from hirelake.operators.listings import FEED_ID_KEYS, with_stored_flag
from hirelake.operators.normalize import normalize
from hirelake.operators.sightings import get_latest_listings
from hirelake.schema import FEED_DAY_KEYS, LISTING_FIELDS

# The stored columns that come from a feed; the others are derived from these.
COMPARED_COLUMNS = (
    "date_posted",
    "salary_min",
    "salary_max",
    "job_industry",
    "job_title",
    "company",
    "location",
)


def audit_loads(listings: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Count each daily load's rows by outcome, assigning each row to the first matching category.

    `repeated_rows` are exact duplicates, `null_id_rows` have no id, `known_rows` have an id stored
    before that load, `conflict_rows` share an id but differ, and the rest are `inserted_rows`.
    """
    id_counts = (
        listings.groupBy(*FEED_DAY_KEYS, *LISTING_FIELDS)
        .count()
        .groupBy(*FEED_DAY_KEYS, "id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .withColumn("turn", load_order())
    )
    variant_count = col("variants")
    load_number = col("turn")
    # After aggregation, each window partition has at most one row per feed and day.
    first_valid_load = F.min(when(variant_count == 1, load_number)).over(
        Window.partitionBy("id")
    )
    outcome = (
        when(col("id").isNull(), "null_id")
        .when(col("stored") | (first_valid_load < load_number), "known")
        .when(variant_count > 1, "conflict")
        .otherwise("inserted")
    )
    return (
        with_stored_flag(id_counts, stored_ids)
        .withColumn("fate", outcome)
        .groupBy(*FEED_DAY_KEYS)
        .agg(
            F.sum("row_count").alias("staged_rows"),
            F.sum(col("row_count") - variant_count).alias("repeated_rows"),
            *(
                F.sum(when(col("fate") == name, variant_count).otherwise(0)).alias(
                    f"{name}_rows"
                )
                for name in ("null_id", "known", "conflict", "inserted")
            ),
        )
    )


def find_ignored_updates(listings: DataFrame, postings: DataFrame) -> DataFrame:
    """Find stored postings that differ from their latest feed listing, with the changed fields."""
    latest = normalize(get_latest_listings(listings, FEED_ID_KEYS), keep=FEED_DAY_KEYS)
    changed_fields = (
        when(~latest[name].eqNullSafe(postings[name]), name)
        for name in COMPARED_COLUMNS
    )
    return (
        latest.join(postings, "id")
        .select(
            "feed",
            "id",
            "run_date",
            concat_ws(",", *changed_fields).alias("changed_fields"),
            postings["average_salary"].alias("stored_average"),
            latest["average_salary"].alias("latest_average"),
        )
        .where(col("changed_fields") != "")
    )
