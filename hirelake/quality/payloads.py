"""Health checks for endpoints and their responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, inline, struct, when

from hirelake.feeds import Feed, by_feed, union_feeds
from hirelake.functions.json_text import deduplicate_entries
from hirelake.operators.decode import (
    call_error,
    classify_payloads,
    decode_payloads,
    describe_payloads,
    is_failed_payload,
    deduplicate_payloads,
)
from hirelake.operators.listings import with_stored_flag
from hirelake.operators.ordered import with_running_total
from hirelake.operators.sizing import materialize_if_large
from hirelake.operators.skew import lookup
from hirelake.schema import FEED_DAY_KEYS
from hirelake.sources.rejects import RejectsFolder
from hirelake.workspace import materialize


def triage(payloads: Mapping[Feed, DataFrame], rejects: RejectsFolder) -> DataFrame:
    """Return each response's `outcome` and `record_count`, and quarantine failed payloads."""
    classified = union_feeds(
        lambda feed: classify_payloads(payloads[feed], feed), payloads
    )
    deduplicated = materialize(deduplicate_payloads(classified), "triage")
    rejects.quarantine(deduplicated.where(is_failed_payload()))
    return deduplicated.select(
        "feed", "payload_id", "run_date", "outcome", "record_count"
    )


def detect_schema_drift(payloads: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the record count and first and last seen dates for each feed, JSON key and type.

    A renamed field appears as a key that is not `extracted`; the load would just read it as null.
    """
    described = union_feeds(
        lambda feed: describe_payloads(payloads[feed], feed), payloads
    )
    record_fields = inline(deduplicate_entries(col("record"))).alias(
        "json_key", "json_type"
    )
    return (
        deduplicate_payloads(described)
        .select(*FEED_DAY_KEYS, explode("records").alias("record"))
        .select(*FEED_DAY_KEYS, record_fields)
        .groupBy("feed", "json_key", "json_type")
        .agg(
            count("*").alias("record_count"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
        )
        .withColumn(
            "extracted", by_feed(lambda feed: col("json_key").isin(*feed.json_keys))
        )
    )


def find_endpoint_outages(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Find each run of consecutive failed calls to an endpoint, with its recovery time.

    Calls are grouped by their count of prior successes, which is the same for a run of failures
    and the success that ends it.
    """
    endpoint_keys = ["feed", "endpoint_id"]
    order_cols = ["fetched_at", "payload_id"]
    succeeded = call_error(col("http_status")).isNull().cast("int")
    outcomes = calls.select(
        *endpoint_keys, *order_cols, succeeded.alias("succeeded")
    ).distinct()
    failed = col("succeeded") == 0
    outages = (
        with_running_total(
            materialize_if_large(outcomes, "call_outcomes"),
            endpoint_keys,
            order_cols,
            "succeeded",
        )
        .groupBy(*endpoint_keys, "total_before")
        .agg(
            F.min(struct(*order_cols)).alias("first_call"),
            count_if(failed).alias("failed_calls"),
            F.max(when(~failed, col("fetched_at"))).alias("recovered_at"),
        )
        .where(col("failed_calls") > 0)
    )
    return lookup(
        outages, endpoints.select("endpoint_id", "url"), ["endpoint_id"], "left"
    ).select(
        "feed",
        col("first_call.payload_id").alias("first_payload_id"),
        "endpoint_id",
        "url",
        col("first_call.fetched_at").alias("started_at"),
        "failed_calls",
        "recovered_at",
    )


def compute_endpoint_yield(
    payloads: Mapping[Feed, DataFrame], endpoints: DataFrame, stored_ids: DataFrame
) -> DataFrame:
    """Count calls, records and ids per endpoint, to show which endpoints are worth calling.

    `new_ids` counts the `distinct_ids` that are not stored. `exclusive_ids` counts the new ids that
    no other endpoint returned, which would be lost without this one. An endpoint that was called
    but is no longer in `endpoints` has a null `feed` and `url`.
    """
    decoded = union_feeds(lambda feed: decode_payloads(payloads[feed], feed), payloads)
    calls = materialize(
        deduplicate_payloads(
            decoded.withColumn("ids", col("records.id")).drop("records", "body")
        ),
        "delivered_ids",
    )
    call_counts = calls.groupBy("endpoint_id").agg(
        count("*").alias("calls"),
        count_if(is_failed_payload()).alias("bad_calls"),
        F.sum("record_count").alias("records"),
    )
    fetched_ids = calls.select("endpoint_id", explode("ids").alias("id")).where(
        col("id") != ""
    )
    is_new = ~col("stored")
    id_counts = (
        with_stored_flag(fetched_ids.distinct(), stored_ids)
        # After deduplication, each window partition has at most one row per endpoint.
        .withColumn("sources", count("*").over(Window.partitionBy("id")))
        .groupBy("endpoint_id")
        .agg(
            count("*").alias("distinct_ids"),
            count_if(is_new).alias("new_ids"),
            count_if(is_new & (col("sources") == 1)).alias("exclusive_ids"),
        )
    )
    metrics = call_counts.join(id_counts, "endpoint_id", "left")
    return endpoints.join(metrics, "endpoint_id", "full").fillna(0)
