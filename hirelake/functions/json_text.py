"""Strict JSON parsing built on `from_json`.

On its own `from_json` is lenient: it stops after the first value, accepts single quotes, and
returns the same text for the string `"[1]"` and the array `[1]`. These helpers close those gaps
while keeping the parsing in the JVM. Two limits of Spark's parser still apply: it treats input as
invalid if values are nested about 1,000 levels deep or a number has over 1,000 digits.
"""

import re
import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    transform,
    when,
)

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel is random, so a payload cannot spoof the end of its wrapper document.
_END_SENTINEL = f"end_{secrets.token_hex()}"
_FRACTIONAL_NUMBER = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse(text: Column, schema: str) -> Column:
    """Call `from_json` with its non-standard JSON extensions disabled."""
    return from_json(text, schema, _STRICT_OPTIONS)


def parse_single_value(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON value of the given type. Return null for any other input.

    The text is embedded in a wrapper document. The parser only reaches the end of the wrapper
    without an error if the text is not truncated and has no trailing content.
    """
    wrapper = from_json(
        concat(lit('{"pair":['), text, lit(f',null],"{_END_SENTINEL}":true}}')),
        f"pair array<{data_type}>, {_END_SENTINEL} boolean, error string",
        {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["error"].isNull()
            & parsed[_END_SENTINEL]
            & (size(parsed["pair"]) == 2)
        )
        return when(is_valid, get(parsed["pair"], 0))

    # As an array element, the wrapper is parsed only once however often it is referenced.
    return get(transform(array(wrapper), extract_if_valid), 0)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type. Never returns null."""
    pair = parse(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')), "array<string>")
    return F.slice(pair, 2, 2).eqNullSafe(array(lit(_END_SENTINEL)))


def may_be_reformatted_number(value: Column) -> Column:
    """Return whether a value parsed as a string may be a float that the parser reformatted.

    The parser turns `12500000.50` into `1.25000005E7`, and `1e999` into `"Infinity"`.
    """
    is_candidate = value.contains(".") | value.startswith('"')
    return is_candidate & value.rlike(r'\A(?:-?\d++\.\d|"-?Infinity")')


def quote_fractions(text: Column, keys: Iterable[str]) -> Column:
    """Quote floating-point values under `keys`, so parsing preserves their original formatting."""
    key_pattern = "|".join(map(re.escape, keys))
    colon_pattern = rf':(?=\s*+-?\d++[.eE])(?<="(?:{key_pattern})"\s{{0,99}}:)'
    return regexp_replace(
        text, rf"{colon_pattern}(\s*+)({_FRACTIONAL_NUMBER})", ':$1"$2"'
    )


def may_have_string_starting_with(text: Column, char: str) -> Column:
    """Return false only if no JSON string starts with `char`. Much cheaper than parsing."""
    escape_prefix = f"\\u{ord(char):04x}"[:-1]
    return text.contains(f'"{char}') | text.contains(escape_prefix)


def pad_quoted_objects(text: Column) -> Column:
    """Prepend a space to strings that start with a brace, to distinguish them from objects."""
    return regexp_replace(text, r'"(?=\{|\\u007[bB])', '" ')


def pad_string_values(text: Column) -> Column:
    """Prepend a space to each string field value, so `type_name` can identify it as a string.

    If a string just ends in a colon, the space is inserted outside it and has no effect.
    """
    return regexp_replace(text, r':\s*+"', "$0 ")


def type_name(value: Column) -> Column:
    """Return the JSON type of a value that was parsed as a string after `pad_string_values`."""
    return (
        when(value.startswith(" "), "string")
        .when(value.isNull(), "null")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def deduplicate_entries(json_map: Column) -> Column:
    """Return the entries of an object parsed as a map, keeping the last value for each key."""
    keys = map_keys(json_map)
    entries = map_entries(json_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )
