"""Batch handlers that maintain running metrics. Each step writes a full snapshot to `figures`.

No watermarks are used, so late data is always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length, struct, zeroifnull

from hirelake.functions.dates import utc_hour
from hirelake.operators.decode import call_error
from hirelake.operators.level_totals import (
    merge_level_totals,
    totals_to_metrics,
    compute_level_totals,
)
from hirelake.operators.listings import drop_null_ids
from hirelake.operators.ranking import count_jobs, order_by_job_count_desc, top
from hirelake.operators.sizing import prefilter_by_keys
from hirelake.reports.dashboard import TOP_N_COMPANIES
from hirelake.streaming.journal import MicroBatch

METRICS_TABLE = "figures"


def level_report(step: MicroBatch) -> None:
    """Update the running posting count, minimum salary bounds and mean midpoint for each level."""
    batch_totals = compute_level_totals(step.rows, "level")
    totals = step.save(
        "totals",
        merge_level_totals(
            batch_totals.union(step.previous("totals", batch_totals)), "level"
        ),
    )
    step.save(METRICS_TABLE, totals_to_metrics(totals, "level"))


def leading_companies(step: MicroBatch, count: int = TOP_N_COMPANIES) -> None:
    """Update the top `count` companies by distinct listing ids, with their rank in `place`.

    Counts never decrease, so the only candidates are the previous top companies and those with new
    postings in this batch.
    """
    keys = ["id", "company"]
    new_postings = step.save_unseen(
        "postings", drop_null_ids(step.rows).select(*keys), keys
    )
    # Wrap the company in a struct to make the comparison null-safe.
    increments = step.save(
        "gains", count_jobs(new_postings, struct("company").alias("name"))
    )
    updated_counts = (
        increments.union(
            prefilter_by_keys(step.earlier("gains", increments), increments, "name")
        )
        .groupBy("name.company")
        .agg(F.sum("job_count").alias("job_count"))
    )
    candidates = updated_counts.union(step.previous(METRICS_TABLE, updated_counts))
    candidates = candidates.groupBy("company").agg(
        F.max("job_count").alias("job_count")
    )
    step.save(METRICS_TABLE, top(candidates, order_by_job_count_desc("company"), count))


def select_call_metrics(calls: DataFrame) -> DataFrame:
    """Select only the columns `fetch_health` needs, to avoid copying response bodies."""
    return calls.select(
        "feed",
        "payload_id",
        utc_hour(col("fetched_at")).alias("hour_start"),
        call_error(col("http_status")).alias("error"),
        zeroifnull(octet_length("body")).alias("body_bytes"),
    )


def fetch_health(step: MicroBatch) -> None:
    """Update call, failure and byte totals per feed and UTC hour.

    Expects the output of `select_call_metrics`. Duplicate payloads are counted once.
    """
    batch_totals = (
        step.save_unseen("calls", step.rows, ["payload_id", "feed"])
        .groupBy("feed", "hour_start")
        .agg(
            F.count("*").alias("calls"),
            count_if(col("error") == "no_response").alias("no_response"),
            count_if(col("error") == "http_error").alias("http_errors"),
            F.sum("body_bytes").alias("body_bytes"),
        )
    )
    by_feed_hour = batch_totals.union(
        step.previous(METRICS_TABLE, batch_totals)
    ).groupBy("feed", "hour_start")
    step.save(
        METRICS_TABLE,
        by_feed_hour.agg(
            *(F.sum(name).alias(name) for name in batch_totals.columns[2:])
        ),
    )
