"""Keyword-based seniority level and remote flag."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit, when

# Maps title keywords to seniority levels, in order of precedence.
LEVEL_KEYWORDS = {
    "junior": "junior",
    "intern": "intern",
    "senior": "senior",
    "lead": "lead",
    "manager": "manager",
    "director": "director",
    "chief": "c-level",
    "board member": "board member",
}
UNKNOWN_LEVEL = "unknown"

# Levels shown on the dashboard, in display order.
CHARTED_LEVELS = ("intern", "junior", "senior", "director", "manager", "lead")
# Sort rank for any other level.
OTHER_LEVEL_RANK = 4


def seniority_level(title: Column) -> Column:
    """Return a lowercase title's level by substring match, so `international` matches `intern`."""
    return _first_matching_level(title.contains)


def whole_word_level(title: Column) -> Column:
    """Return a lowercase title's level, matching whole words only."""
    return _first_matching_level(
        lambda keyword: title.rlike(f"(?<![a-z]){keyword}(?![a-z])")
    )


def level_keywords(title: Column) -> Column:
    """Return all level keywords found in a lowercase title, in order of precedence."""
    return F.filter(lit(list(LEVEL_KEYWORDS)), lambda keyword: title.contains(keyword))


def level_rank(level: Column) -> Column:
    """Return a level's one-based position on the dashboard."""
    position = array_position(lit(list(CHARTED_LEVELS)), level).cast("int")
    return when(position > 0, position).otherwise(OTHER_LEVEL_RANK)


def remote_flag(location: Column) -> Column:
    """Return `yes` if a lowercase location contains `remote`, otherwise `no` (even for null)."""
    return when(location.contains("remote"), "yes").otherwise("no")


def is_remote() -> Column:
    return col("remote") == "yes"


def _first_matching_level(matches: Callable[[str], Column]) -> Column:
    levels = (
        when(matches(keyword), level) for keyword, level in LEVEL_KEYWORDS.items()
    )
    return coalesce(*levels, lit(UNKNOWN_LEVEL))
