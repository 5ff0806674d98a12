"""Small text helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, as in a CSV file. Whitespace-only strings are kept."""
    return when(text != "", text)


def fold(text: Column) -> Column:
    """Normalize text for comparison by trimming and lowercasing it."""
    return lower(trim(text))


def collapse_spaces(text: Column) -> Column:
    return regexp_replace(text, " {2,}", " ")


def words(text: Column) -> Column:
    """Split Unicode text into lowercase words, preserving `c++` and `c#`. Null returns `[]`."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+[+#]*"), 0)
    return coalesce(tokens, array())
