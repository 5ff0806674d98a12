"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Spark's casts accept many more formats than feeds may use, so validate with these patterns first.
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_LEADING_DAY = rf"\A *({_DAY})(?:[T ]|\z)"
_ISO_TIMESTAMP = rf"\A{_DAY}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:Z|[+-]\d\d:\d\d)\z"


def date_as_written(text: Column) -> Column:
    """Parse a leading `yyyy-MM-dd`, ignoring any time or offset. Return null if invalid."""
    return regexp_extract(text, _LEADING_DAY, 1).try_cast("date")


def utc_date_of_iso_text(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` plus `Z` or an offset to a UTC date. Return null if invalid."""
    # Most values are already in UTC, and parsing an offset costs more than everything else here.
    fast_path = text.try_cast("date")
    converted = utc_date(text.try_cast("timestamp"))
    day = when(text.endswith("+00:00"), fast_path).otherwise(converted)
    return when(text.rlike(_ISO_TIMESTAMP), day)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return timestamp_seconds(hours * SECONDS_PER_HOUR)


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
