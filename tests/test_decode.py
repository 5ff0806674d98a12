"""Tests for response decoding. All bodies are synthetic, and some are intentionally malformed."""

import json
import re
from collections import Counter
from itertools import chain
from random import Random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from hirelake.feeds import ARRAY, ENVELOPE, FEEDS, Feed
from hirelake.operators.decode import (
    classify_payloads,
    decode_payloads,
    explode_listings,
)
from hirelake.quality.payloads import detect_schema_drift
from hirelake.schema import LISTING_FIELDS
from tests.support import sort_rows, payload, payloads, collect_sorted

OUTCOMES = {
    ENVELOPE: {
        '{"jobs":[{}]}': "ok",
        ' {"n":1,\n"jobs":[{"id":1}]}\n': "ok",
        '{"jobs":[]}': "empty",
        '{"jobs":[{},7]}': "bad_record",
        '{"jobs":[{},null]}': "bad_record",
        '{"jobs":[""]}': "bad_record",
        '{"jobs":["{}"]}': "bad_record",
        '{"jobs":[[]]}': "bad_record",
        '{"jobs":{}}': "wrong_shape",
        '{"jobs":"[]"}': "wrong_shape",
        '{"Jobs":[]}': "wrong_shape",
        '[{"jobs":[]}]': "wrong_shape",
        "null": "wrong_shape",
        '{"jobs":[{}]': "not_json",
        '{"jobs":[]} x': "not_json",
        '{"jobs":[{"id":NaN}]}': "not_json",
        '{"jobs":[{"other":"\\x"}]}': "not_json",
        "{'jobs':[]}": "not_json",
        '{"jobs":[{"id":"x"}]},null],"ended":true} <html>': "not_json",
        "": "not_json",
        None: "not_json",
    },
    ARRAY: {
        "[{},{}]": "ok",
        '["notice",{}]': "ok",
        '["{}",{"id":"{"}]': "ok",
        "[[1],{}]": "ok",
        "[]": "empty",
        "[7]": "empty",
        '[7,"{}"]': "bad_record",
        '[7,"\\u007b}"]': "bad_record",
        "[{},null]": "bad_record",
        "{}": "wrong_shape",
        '"[]"': "wrong_shape",
        "[],[]": "not_json",
        "[{},{},]": "not_json",
        "<html></html>": "not_json",
        '[0,{"id":"x"}],null],"ended":true} <html>': "not_json",
        '7,"hirelake: end of text"] <html>': "not_json",
    },
}


def make_numbered_payloads(spark, bodies):
    return payloads(spark, *(payload(index, body) for index, body in enumerate(bodies)))


def decoded(spark, feed: Feed, bodies, *fields: str) -> list[tuple]:
    listings_df = explode_listings(
        decode_payloads(make_numbered_payloads(spark, bodies), feed)
    )
    return collect_sorted(listings_df, *(fields or LISTING_FIELDS))


@pytest.mark.parametrize("classify", [classify_payloads, decode_payloads])
@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_classifies_each_body_with_expected_outcome(spark, feed, classify):
    bodies = list(OUTCOMES[feed])
    classified = collect_sorted(
        classify(make_numbered_payloads(spark, bodies), feed), "payload_id", "outcome"
    )
    assert {
        bodies[payload_id]: outcome for payload_id, outcome in classified
    } == OUTCOMES[feed]


def test_parser_limits_nesting_depth_and_number_length(spark):
    values = ["[" * 900 + "]" * 900, "9" * 1000, "[" * 1100 + "]" * 1100, "9" * 1200]
    payloads_df = make_numbered_payloads(
        spark, (f'[0,{{"unused":{value}}}]' for value in values)
    )
    outcomes = collect_sorted(
        classify_payloads(payloads_df, ARRAY), "payload_id", "outcome"
    )
    assert outcomes == list(enumerate(["ok", "ok", "not_json", "not_json"]))


def test_http_status_takes_precedence_over_body(spark):
    rows = [
        payload(n, "[0,{}]", http_status=status)
        for n, status in enumerate([None, 399, 400])
    ]
    classified_df = classify_payloads(payloads(spark, *rows), ARRAY)
    assert collect_sorted(
        classified_df, "http_status", "outcome", "record_count", "body"
    ) == [
        (None, "no_response", None, "[0,{}]"),
        (399, "ok", 1, None),
        (400, "http_error", None, "[0,{}]"),
    ]


def test_array_feed_skips_first_element_even_if_it_is_a_posting(spark):
    bodies = [[{"id": "a"}, {"id": "b"}], [{"id": "c"}, {"id": "d"}, {}]]
    assert decoded(spark, ARRAY, bodies, "id") == [(None,), ("b",), ("d",)]


def test_preserves_original_number_formatting(spark):
    numbers = [
        "-0.50",
        "12500000.0",
        "1E5",
        "1e999",
        "80000",
        "80000.0",
        "98765432109876543210",
    ]
    bodies = [f'[null,{{"salary_min" : {number}}}]' for number in numbers]
    assert decoded(spark, ARRAY, bodies, "salary_min") == [
        (number,) for number in numbers
    ]


def test_formats_tags_as_list_only_for_json_arrays(spark):
    cases = [
        (["a", None, "it's", 7], "['a', None, 'it's', '7']"),
        ([], "[]"),
        ('["a"]', '["a"]'),
        ("Ops", "Ops"),
        ("", None),
    ]
    records = [{"id": n, "jobIndustry": tags} for n, (tags, _) in enumerate(cases)]
    rows = decoded(spark, ENVELOPE, [{"jobs": records}], "id", "tags")
    assert [tags for _, tags in rows] == [expected for _, expected in cases]


def test_duplicate_json_key_uses_last_value(spark):
    body = '[0,{"id":"first","ID":"other","id":2}]'
    assert decoded(spark, ARRAY, [body], "id") == [("2",)]
    drift_df = detect_schema_drift({ARRAY: make_numbered_payloads(spark, [body])})
    assert collect_sorted(drift_df, "json_key", "json_type", "extracted") == [
        ("ID", "string", False),
        ("id", "number", True),
    ]


TEXTS = st.lists(st.sampled_from([*'"\\{}[]:, \n1.é🚀', "id", "true"]), max_size=4).map(
    "".join
)
SCALARS = (
    st.none() | st.booleans() | st.integers() | st.sampled_from([0.5, 80000.0]) | TEXTS
)
VALUES = (
    SCALARS
    | st.lists(SCALARS, max_size=3)
    | st.dictionaries(TEXTS, SCALARS, max_size=2)
)
RECORDS = st.dictionaries(st.sampled_from(ARRAY.json_keys) | TEXTS, VALUES, max_size=5)
ARRAYS = st.tuples(VALUES, st.lists(RECORDS, max_size=3)).map(
    lambda pair: [pair[0], *pair[1]]
)
TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def to_staged_value(key: str, value) -> str | None:
    def to_text(item) -> str:
        """Serialize non-string values as compact JSON, escaping characters beyond U+FFFF."""
        if isinstance(item, str):
            return item
        compact_json = json.dumps(item, separators=(",", ":"), ensure_ascii=False)
        return compact_json.replace("🚀", "\\uD83D\\uDE80")

    if key in (ARRAY.tags_key, ENVELOPE.tags_key) and isinstance(value, list):
        return (
            "["
            + ", ".join("None" if tag is None else f"'{to_text(tag)}'" for tag in value)
            + "]"
        )
    return None if value is None else to_text(value) or None


@given(documents=st.lists(ARRAYS, min_size=25, max_size=25))
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
def test_fields_and_types_match_stdlib_json_parser(spark, documents):
    bodies = [
        json.dumps(document, indent=index % 2 or None, ensure_ascii=index % 3 == 0)
        for index, document in enumerate(documents)
    ]
    records = [record for document in documents for record in document[1:]]
    expected = (
        tuple(to_staged_value(key, record.get(key)) for key in ARRAY.json_keys)
        for record in records
    )
    assert decoded(spark, ARRAY, bodies) == sort_rows(expected)

    members = (member for record in records for member in record.items())
    type_counts = Counter(
        (key, TYPE_NAMES.get(type(value), "number")) for key, value in members
    )
    drift_rows = detect_schema_drift(
        {ARRAY: make_numbered_payloads(spark, bodies)}
    ).collect()
    assert {
        (row.json_key, row.json_type): row.record_count for row in drift_rows
    } == type_counts


def generate_corrupted_bodies(feed: Feed, count: int, seed: int) -> list[str]:
    """Generate valid bodies, then delete, replace or insert up to three tokens in each."""
    rng = Random(seed)
    tokens = [
        *'{}[],:" \n\\',
        "null",
        "7",
        "0.5",
        "NaN",
        '""',
        '"{}"',
        '"[1]"',
        "{}",
        "[]",
        "'a'",
    ]
    records = [
        {"id": 1, feed.tags_key: ["a", None], "x": {"id": [2]}},
        {"id": "b:"},
        {},
    ]
    bodies = []
    for _ in range(count):
        sample = rng.choices(records, k=rng.randrange(4))
        preamble = rng.choice([{}, "notice", None, [1]])
        valid_body = json.dumps(
            {"jobs": sample, "n": 1} if feed.records_key else [preamble, *sample]
        )
        parts = re.findall(r'"[^"]*"|\w+|\{}|\S', valid_body)
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(parts) + 1)
            parts[index : index + rng.randrange(2)] = rng.sample(
                tokens, rng.randrange(2)
            )
        bodies.append("".join(parts))
    return bodies


def reference_decode(feed: Feed, body: str) -> tuple[str, list[dict]]:
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "not_json", []
    if feed.records_key:
        document = (
            document.get(feed.records_key) if isinstance(document, dict) else None
        )
    if not isinstance(document, list):
        return "wrong_shape", []
    records = document[feed.preamble :]
    if not all(isinstance(record, dict) for record in records):
        return "bad_record", []
    return "ok" if records else "empty", records


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_decoding_corrupted_bodies_matches_stdlib_json_parser(spark, feed):
    bodies = generate_corrupted_bodies(feed, count=2000, seed=1)
    outcomes, records = zip(
        *(reference_decode(feed, body) for body in bodies), strict=True
    )
    classified_df = classify_payloads(make_numbered_payloads(spark, bodies), feed)
    assert collect_sorted(classified_df, "payload_id", "outcome") == list(
        enumerate(outcomes)
    )
    assert decoded(spark, feed, bodies) == sort_rows(
        tuple(to_staged_value(key, record.get(key)) for key in feed.json_keys)
        for record in chain.from_iterable(records)
    )
