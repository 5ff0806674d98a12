"""Retry the endpoint calls for quarantined payloads and restage only the affected days."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    xxhash64,
    zeroifnull,
)

from hirelake.feeds import Feed, union_feeds
from hirelake.operators.decode import SUCCESS_OUTCOMES, classify_payloads
from hirelake.operators.listings import count_by_feed_day
from hirelake.operators.skew import lookup
from hirelake.plans.extract import extract, with_row_count
from hirelake.schema import FEED_DAY_KEYS
from hirelake.sources.http import Transport, call_endpoints
from hirelake.sources.landing import LandingFolder
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.snapshots import SnapshotFolder
from hirelake.workspace import materialize, save_table, unique_name

CALL_KEYS = ["feed", "payload_id", "run_date"]


def quarantined_calls(rejects: RejectsFolder, endpoints: DataFrame) -> DataFrame:
    """Return each quarantined payload with its `first_outcome` and endpoint `url`, if known."""
    calls = rejects.payloads().select(
        *CALL_KEYS, "endpoint_id", col("outcome").alias("first_outcome")
    )
    urls = endpoints.select("endpoint_id", "url")
    return lookup(calls.dropDuplicates(CALL_KEYS), urls, ["endpoint_id"], "left")


def retry_calls(
    calls: DataFrame,
    transport: Transport,
    landings: Mapping[Feed, LandingFolder],
    snapshots: SnapshotFolder,
    rejects: RejectsFolder,
    folder: str,
) -> DataFrame:
    """Retry each of the `quarantined_calls` that has a URL, saving all responses in `folder`.

    A successful response is landed under the original run date. That day is restaged before the
    original payload is released from quarantine. The new payload id is derived from the original
    id, so rerunning an interrupted job does not count the response twice.

    Returns each call's `retry_outcome` and `recovered_rows`, whether its day was `restaged`, and
    the `snapshot_rows` of that day.
    """
    calls = materialize(calls, "quarantined_calls")
    responses = call_endpoints(
        calls.dropna(subset="url"), transport, keep=["payload_id", "run_date"]
    )
    responses = save_table(responses, folder, unique_name("answers"))
    classified = union_feeds(
        lambda feed: classify_payloads(responses.where(feed.is_source()), feed)
    )
    classified = materialize(
        classified.select(*CALL_KEYS, "outcome", "record_count"), "judged_answers"
    )
    successful = classified.where(col("outcome").isin(*SUCCESS_OUTCOMES))

    recovered = responses.join(successful, CALL_KEYS, "left_semi")
    recovered = recovered.withColumn("payload_id", xxhash64(lit("retry"), "payload_id"))
    restaged_days = count_by_feed_day(successful)
    affected_payloads = {}
    for feed, landing in landings.items():
        landing.land(recovered.where(feed.is_source()))
        days = [day for name, day in restaged_days if name == feed.name]
        affected_payloads[feed] = landing.read().where(col("run_date").isin(days))
    extract(affected_payloads, snapshots, rejects)
    rejects.release(successful)

    report = calls.join(classified, CALL_KEYS, "left")
    restaged = (count("record_count") > 0).alias("restaged")
    days = with_row_count(
        report.groupBy(*FEED_DAY_KEYS).agg(restaged), snapshots, "snapshot_rows"
    )
    # Small enough to broadcast: one row per feed and day.
    return report.join(
        broadcast(materialize(days, "retried_days")), list(FEED_DAY_KEYS)
    ).select(
        *CALL_KEYS,
        "url",
        "first_outcome",
        coalesce("outcome", lit("no_response")).alias("retry_outcome"),
        zeroifnull("record_count").alias("recovered_rows"),
        "restaged",
        "snapshot_rows",
    )
