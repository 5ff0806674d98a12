"""Convert industry and skill tags between their array, snapshot and store formats."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    trim,
)

# List syntax in a snapshot's tag string. These characters are stripped from stored tags.
LIST_SYNTAX_CHARS = "[]'"


def format_tag_list(tags: Column) -> Column:
    """Serialize an array in the snapshot format: `['data', 'SQL', None]`."""
    quoted = transform(tags, lambda tag: concat(lit("'"), tag, lit("'")))
    return concat(lit("["), array_join(quoted, ", ", "None"), lit("]"))


def format_industry(snapshot_tags: Column) -> Column:
    """Convert a snapshot tag string to the store format: `data, r&amp;d`.

    Every ampersand is escaped, even one that already starts an HTML entity. Existing rows were
    written this way, and new rows must match to be grouped with them.
    """
    text = lower(replace(trim(snapshot_tags), lit("&"), lit("&amp;")))
    for char in LIST_SYNTAX_CHARS:
        text = replace(text, lit(char))
    return text


def posting_tags() -> Column:
    """Return the distinct, non-empty tags in `job_industry`, or an empty array if it is null."""
    tags = regexp_extract_all("job_industry", lit("[^, ](?:[^,]*[^, ])?"), 0)
    return coalesce(array_distinct(tags), array())


def has_tags() -> Column:
    """Return whether `job_industry` has any tags, without splitting it. Null input returns null."""
    return btrim("job_industry", lit(", ")) != ""
