"""Fetch job that calls every endpoint and writes the responses to the landing zone."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from hirelake.feeds import Feed, feed_rank
from hirelake.operators.sizing import materialize_if_large
from hirelake.operators.skew import lookup
from hirelake.sources.http import Transport, call_endpoints
from hirelake.sources.landing import LandingFolder
from hirelake.workspace import save_table


def fetch(endpoints: DataFrame, transport: Transport, folder: str) -> DataFrame:
    """Call each endpoint once and save responses and errors so reads do not repeat the requests."""
    return save_table(call_endpoints(endpoints, transport), folder, "responses")


def land_responses(
    responses: DataFrame, run_date: date, landings: Mapping[Feed, LandingFolder]
) -> None:
    """Write saved responses to the landing folders as `run_date` payloads for the extract job."""
    payloads = responses.withColumns(
        {"payload_id": xxhash64("endpoint_id", "fetched_at"), "run_date": lit(run_date)}
    )
    for feed, landing in landings.items():
        landing.land(payloads.where(feed.is_source()))


def with_recorded_responses(endpoints: DataFrame, calls: DataFrame) -> DataFrame:
    """Add each endpoint's latest recorded response for the `recorded_answer` transport to replay.

    The latest call is selected without reading response bodies, so only its body is shuffled.
    """
    recency = struct("fetched_at", "payload_id", (-feed_rank()).alias("precedence"))
    ranked = calls.withColumn("recency", recency)
    latest = ranked.groupBy("endpoint_id").agg(F.max("recency").alias("recency"))
    recorded_responses = (
        lookup(
            ranked,
            materialize_if_large(latest, "latest_calls"),
            ["endpoint_id", "recency"],
        )
        .select(
            "endpoint_id",
            col("http_status").alias("recorded_status"),
            col("body").alias("recorded_body"),
        )
        .dropDuplicates(["endpoint_id"])
    )
    return endpoints.join(recorded_responses, "endpoint_id", "left")
