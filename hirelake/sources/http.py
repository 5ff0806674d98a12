"""HTTP requests to feed endpoints, run on the executors."""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake import __version__
from hirelake.operators.decode import call_error
from hirelake.schema import ENDPOINT_SCHEMA

HEADERS = {"User-Agent": f"hirelake/{__version__}"}
TIMEOUT_SECONDS = 10

Endpoint = Mapping[str, Any]
TransportResponse = tuple[int, str | None]
# Takes an endpoint row, headers and a timeout. Returns the response status and body for any status
# code, and raises if no response is received.
Transport = Callable[[Endpoint, Mapping[str, str], float], TransportResponse]

_RESPONSE_SCHEMA = (
    StructType([*ENDPOINT_SCHEMA])
    .add("fetched_at", "timestamp")
    .add("http_status", "integer")
    .add("body", "string")
    .add("detail", "string")
)


def http_get(
    endpoint: Endpoint, headers: Mapping[str, str], timeout: float
) -> TransportResponse:
    """Send a single GET request to the endpoint's `url`. Implements `Transport`."""
    if not endpoint["url"].lower().startswith(("http://", "https://")):
        raise ValueError("Only http and https addresses are called")
    request = urllib.request.Request(
        endpoint["url"], headers=dict(headers), method="GET"
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status, _decode_body(response.read(), charset)
    except urllib.error.HTTPError as exc:
        return exc.code, None


def recorded_answer(
    endpoint: Endpoint, headers: Mapping[str, str], timeout: float
) -> TransportResponse:
    """Replay the endpoint's `recorded_status` and `recorded_body`. Implements `Transport`."""
    if endpoint["recorded_status"] is None:
        raise TimeoutError(f"No answer within {timeout} seconds")
    return endpoint["recorded_status"], endpoint["recorded_body"]


def call_endpoints(
    endpoints: DataFrame, transport: Transport, keep: Sequence[str] = ()
) -> DataFrame:
    """Call each endpoint once, without retrying. A failure is recorded in that endpoint's row.

    Adds `fetched_at`, `http_status`, `error`, `body` (on success) and `detail` (if there was no
    response). Every action on the result repeats the requests, so write it out first.

    Args:
        keep: Extra passthrough columns that distinguish multiple calls to the same endpoint.
    """
    schema = StructType([*_RESPONSE_SCHEMA, *(endpoints.schema[name] for name in keep)])
    num_partitions = endpoints.sparkSession.sparkContext.defaultParallelism
    error = call_error(col("http_status"))
    return (
        endpoints.repartition(num_partitions, "endpoint_id", *keep)
        .mapInArrow(
            partial(_call_endpoint_batches, transport, to_arrow_schema(schema)), schema
        )
        .withColumns({"error": error, "body": when(error.isNull(), col("body"))})
    )


def _decode_body(body: bytes, charset: str) -> str:
    """Decode the body, falling back to UTF-8 if Python does not support the declared charset."""
    try:
        return body.decode(charset, errors="replace")
    except (LookupError, ValueError):
        return body.decode(errors="replace")


def _call_endpoint_batches(
    transport: Transport, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per response, so a task holds only one body in memory at a time."""
    for batch in batches:
        for endpoint in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(
                [_call_endpoint(transport, endpoint)], schema
            )


def _call_endpoint(transport: Transport, endpoint: Endpoint) -> dict[str, Any]:
    response = {**endpoint, "fetched_at": datetime.now(UTC)}
    try:
        response["http_status"], response["body"] = transport(
            endpoint, HEADERS, TIMEOUT_SECONDS
        )
    except Exception as exc:
        response["detail"] = repr(exc)
    return response
