"""Sync and reconcile two stores, such as the Parquet table and a dashboard's database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from hirelake.schema import POSTING_COLUMNS
from hirelake.sources.store import PostingStore
from hirelake.workspace import materialize


def differences(postings: DataFrame, store: PostingStore) -> DataFrame:
    """Return postings that are missing from the store (`absent`) or differ from the stored row.

    The result is materialized, so later changes to the store do not affect it.
    """
    posting = struct(*POSTING_COLUMNS)
    stored = store.read().select("id", posting.alias("stored"))
    mismatches = postings.join(stored, "id", "left").where(
        ~posting.eqNullSafe(col("stored"))
    )
    is_absent = col("stored").isNull().alias("absent")
    return materialize(mismatches.select(*POSTING_COLUMNS, is_absent), "differences")


def copy_missing_postings(source: PostingStore, target: PostingStore) -> DataFrame:
    """Append the `source` postings missing from `target`, and return the `differences` found.

    Like the daily load, this is insert-only: postings that differ between stores are not updated.
    """
    target.create()
    diff = differences(source.read(), target)
    target.append_unseen(diff.where("absent"))
    return diff


def reconcile(postings: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the ids that do not match exactly between a store and an unconstrained replica.

    `status` is the first match among `missing_in_copy`, `missing_in_store`, `differs` and
    `repeated`. `changed_fields` lists the fields that differ in any of the id's `copy_rows`.

    The replica is first aggregated to the min and max of each field per id. Both equal the stored
    value if and only if all values do, so even a heavily duplicated id reaches the join as a single
    row.
    """
    fields = [name for name in POSTING_COLUMNS if name != "id"]
    copy_rows = col("copy_rows")
    field_stats = (
        struct(F.min(name), F.max(name), count(name)).alias(name) for name in fields
    )
    replica_stats = replica.groupBy("id").agg(
        count("*").alias("copy_rows"), *field_stats
    )

    def name_if_changed(name: str) -> Column:
        stored = col("stored")[name]
        actual_stats = col(name)
        expected_stats = struct(
            stored, stored, when(stored.isNull(), 0).otherwise(copy_rows)
        )
        return when(actual_stats != expected_stats, name)

    changed_fields = nullif(concat_ws(",", *map(name_if_changed, fields)), lit(""))
    status = (
        when(copy_rows.isNull(), "missing_in_copy")
        .when(isnull("stored"), "missing_in_store")
        .when(changed_fields.isNotNull(), "differs")
        .when(copy_rows > 1, "repeated")
    )
    return (
        postings.select("id", struct(*fields).alias("stored"))
        .join(replica_stats, "id", "full")
        .select(
            "id",
            status.alias("status"),
            "copy_rows",
            changed_fields.alias("changed_fields"),
        )
        .dropna(subset="status")
        .fillna({"copy_rows": 0})
        .withColumn(
            "changed_fields", when(col("status") == "differs", col("changed_fields"))
        )
    )
