"""Decode landed HTTP responses into snapshot rows.

Valid bodies are parsed once. Only malformed or ambiguous ones are re-parsed to identify their
contents.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    transform_values,
    when,
    zip_with,
)

from hirelake.feeds import Feed
from hirelake.functions import json_text
from hirelake.functions.tags import format_tag_list
from hirelake.functions.text import empty_to_null
from hirelake.operators.sizing import spread
from hirelake.schema import FEED_DAY_KEYS, LISTING_FIELDS

MIN_ERROR_STATUS = 400
SUCCESS_OUTCOMES = ("ok", "empty")

# Deduplication key: within a feed, rows that match on these columns are the same response.
PAYLOAD_KEY = ("payload_id", "endpoint_id", "run_date")


def call_error(http_status: Column) -> Column:
    """Return `no_response` or `http_error` for a failed request, and null for a successful one."""
    return when(http_status.isNull(), "no_response").when(
        http_status >= MIN_ERROR_STATUS, "http_error"
    )


def is_failed_payload() -> Column:
    return ~col("outcome").isin(*SUCCESS_OUTCOMES)


def classify_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Add `feed`, `outcome` and, for successful payloads, `record_count`.

    The outcome is the first match among `no_response`, `http_error`, `not_json`, `wrong_shape`
    (no record array), `bad_record` (a record is not an object), `empty` and `ok`. Only failed
    payloads keep their `body`, so successful bodies are never carried past the scan.
    """
    records = _parse_records(col("body"), feed, "struct<id:string>")
    return _with_outcome(payloads, feed, records).drop("records")


def decode_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Like `classify_payloads`, but add `records` as listing structs for successful payloads."""
    return _with_outcome(payloads, feed, *_build_decode_expressions(feed))


def describe_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Like `classify_payloads`, but add `records` as maps from each key to its JSON type."""
    record_maps = _parse_records(
        json_text.pad_string_values(col("body")), feed, "map<string,string>"
    )

    def infer_field_types(record: Column) -> Column:
        return transform_values(record, lambda _, value: json_text.type_name(value))

    return _with_outcome(payloads, feed, transform(record_maps, infer_field_types))


def deduplicate_payloads(classified: DataFrame) -> DataFrame:
    """Deduplicate responses that landed more than once."""
    return classified.dropDuplicates([*PAYLOAD_KEY, "feed"])


def explode_listings(decoded: DataFrame) -> DataFrame:
    """Explode decoded payloads into one listing per record."""
    fields = (empty_to_null(col(name)).alias(name) for name in LISTING_FIELDS)
    return decoded.select(*FEED_DAY_KEYS, inline("records")).select(
        *FEED_DAY_KEYS, *fields
    )


def _with_outcome(
    payloads: DataFrame,
    feed: Feed,
    parsed_records: Column,
    output_records: Column | None = None,
) -> DataFrame:
    """Classify by `parsed_records`, then substitute any `output_records` before clearing `body`."""
    is_failed = is_failed_payload()
    records = col("records")
    return (
        spread(payloads)
        .withColumn(
            "records", when(col("http_status") < MIN_ERROR_STATUS, parsed_records)
        )
        .withColumn("outcome", _classify_outcome(feed))
        .withColumns(
            {
                "feed": lit(feed.name),
                "body": when(is_failed, col("body")),
                "records": when(
                    ~is_failed, records if output_records is None else output_records
                ),
                "record_count": when(~is_failed, size(records).cast("long")),
            }
        )
    )


@cache
def _classify_outcome(feed: Feed) -> Column:
    body, records = col("body"), col("records")
    body_outcome = (
        when(size(records) == 0, "empty")
        .when(forall(records, isnotnull), "ok")
        .when(_parse_elements(body, feed, "string").isNotNull(), "bad_record")
        .when(json_text.is_json(body), "wrong_shape")
        .otherwise("not_json")
    )
    return coalesce(call_error(col("http_status")), body_outcome)


def _parse_records(body: Column, feed: Feed, record_type: str) -> Column:
    """Parse the record array. It is null or contains a null unless every record is an object."""
    parsed_array = _parse_elements(body, feed, record_type)
    if not feed.preamble:
        return parsed_array
    # The preamble may not match the record schema, so fall back to parsing records individually.
    parsed_individually = transform(
        _parse_elements(body, feed, "string"),
        lambda text: _parse_object(text, record_type),
    )
    return coalesce(
        parsed_array, when(~_has_quoted_object(body, feed), parsed_individually)
    )


def _parse_elements(body: Column, feed: Feed, element_type: str) -> Column:
    """Return the elements after the preamble, or null if the body is not the expected JSON."""
    if feed.records_key is None:
        elements = json_text.parse_single_value(body, f"array<{element_type}>")
    else:
        envelope_type = f"struct<`{feed.records_key}`:array<{element_type}>>"
        elements = json_text.parse_single_value(body, envelope_type)[feed.records_key]
    return F.filter(elements, lambda _, index: index >= feed.preamble)


def _parse_object(text: Column, record_type: str) -> Column:
    return when(text.startswith("{"), json_text.parse(text, record_type))


def _has_quoted_object(body: Column, feed: Feed) -> Column:
    """Check for string elements like "{}", which look the same as objects when parsed as text."""
    padded = _parse_elements(json_text.pad_quoted_objects(body), feed, "string")
    return json_text.may_have_string_starting_with(body, "{") & exists(
        padded, lambda text: text.startswith(" ")
    )


@cache
def _build_decode_expressions(feed: Feed) -> tuple[Column, Column]:
    """Build the parsed-record and listing expressions. Cached to avoid hundreds of JVM calls."""
    body, records = col("body"), col("records")

    def parse_body(text: Column) -> Column:
        return _parse_records(text, feed, feed.record_schema.simpleString())

    def may_have_reformatted_number(record: Column) -> Column:
        return reduce(
            or_,
            (
                json_text.may_be_reformatted_number(record[key])
                for key in feed.json_keys
            ),
        )

    def to_listing(record: Column, type_probe: Column) -> Column:
        fields = dict(
            zip(LISTING_FIELDS, (record[key] for key in feed.json_keys), strict=True)
        )
        is_array = type_probe[feed.tags_key].startswith("[")
        formatted_tags = format_tag_list(
            json_text.parse(fields["tags"], "array<string>")
        )
        fields["tags"] = when(is_array, formatted_tags).otherwise(fields["tags"])
        return struct(*(value.alias(name) for name, value in fields.items()))

    quoted = parse_body(json_text.quote_fractions(body, feed.json_keys))
    verbatim_records = when(
        exists(records, may_have_reformatted_number), quoted
    ).otherwise(records)
    # A tags value that is a string but looks like an array must be left unchanged.
    padded = parse_body(json_text.pad_string_values(body))
    type_probes = when(
        json_text.may_have_string_starting_with(body, "["), padded
    ).otherwise(records)
    return parse_body(body), zip_with(verbatim_records, type_probes, to_listing)
