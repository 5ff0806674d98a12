"""Maintenance jobs that rewrite the store, unlike the append-only daily load."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    lower,
    struct,
    xxhash64,
)

from hirelake.concurrency import run_concurrently
from hirelake.operators.listings import ID_KEYS
from hirelake.operators.normalize import build_derived_columns, normalize
from hirelake.operators.sightings import get_latest_listings
from hirelake.schema import POSTING_COLUMNS
from hirelake.sources import files
from hirelake.sources.folder_store import FolderStore
from hirelake.sources.partitions import partition_overwrite_writer
from hirelake.workspace import materialize

UNDATED_PARTITION = "undated"


def upsert_latest(listings: DataFrame, store: FolderStore) -> DataFrame:
    """Upsert the latest listing for each id into the store.

    Returns all stored postings with their `action`: `inserted`, `updated` or `unchanged`.
    """
    store.create()
    return store.merge(
        materialize(normalize(get_latest_listings(listings, ID_KEYS)), "latest")
    )


def repair_derived(store: FolderStore) -> DataFrame:
    """Recompute level, remote flag and salary midpoint. Return changed rows' old and new values."""
    derived_columns = build_derived_columns(lower("job_title"), lower("location"))
    derived_struct = struct(*derived_columns)
    repaired = materialize(
        store.read()
        .withColumn("old", derived_struct)
        .withColumns(derived_columns)
        .where(~derived_struct.eqNullSafe(col("old"))),
        "repaired",
    )
    if not repaired.isEmpty():
        store.update(derived_columns)
    return repaired.select(
        "id",
        col("old.level").alias("old_level"),
        col("level").alias("new_level"),
        col("old.remote").alias("old_remote"),
        col("remote").alias("new_remote"),
        col("old.average_salary").alias("old_average"),
        col("average_salary").alias("new_average"),
    )


def export_by_month(postings: DataFrame, folder: str) -> DataFrame:
    """Write the postings partitioned by `posted_month` and return them as read back.

    A rerun overwrites the partitions. Raises `RuntimeError` if the output does not match the input.
    """
    spark = postings.sparkSession
    month = coalesce(date_format("date_posted", "yyyy-MM"), lit(UNDATED_PARTITION))
    monthly = postings.select(*POSTING_COLUMNS, month.alias("posted_month"))
    expected, _ = run_concurrently(
        spark,
        lambda: _compute_checksums(monthly),
        lambda: partition_overwrite_writer(monthly, "posted_month").parquet(folder),
    )

    # Clear partitions from earlier exports whose postings have all moved to other months.
    for stale_month in (
        set(files.list_partition_values(spark, folder, "posted_month"))
        - expected.keys()
    ):
        empty_df = monthly.drop("posted_month").limit(0)
        empty_df.write.mode("overwrite").parquet(f"{folder}/posted_month={stale_month}")

    written = spark.read.schema(monthly.schema).parquet(folder)
    if _compute_checksums(written) != expected:
        raise RuntimeError(
            f"The postings in {folder} differ from those that were exported"
        )
    return written


def compute_monthly_totals(monthly: DataFrame) -> DataFrame:
    """Return posting counts and the date range for each partition written by `export_by_month`."""
    return monthly.groupBy("posted_month").agg(
        count("*").alias("job_count"),
        F.min("date_posted").alias("first_date"),
        F.max("date_posted").alias("last_date"),
        count("average_salary").alias("salaried_count"),
    )


def _compute_checksums(monthly: DataFrame) -> dict[str, Row]:
    """Return the row count and an order-independent checksum for each month."""
    row_hash = xxhash64(*POSTING_COLUMNS).cast("decimal(38,0)")
    checksums = monthly.groupBy("posted_month").agg(count("*"), F.sum(row_hash))
    return {row.posted_month: row for row in checksums.collect()}
