"""Normalize listings into postings. Row-wise only, so it never shuffles and supports streaming."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from hirelake.feeds import by_feed
from hirelake.functions.labels import remote_flag, seniority_level
from hirelake.functions.salary import midpoint, parse_salary_amount
from hirelake.functions.tags import format_industry
from hirelake.schema import POSTING_COLUMNS


def normalize(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each listing to a posting, appending the pass-through columns in `keep`.

    Unparseable dates and salaries become null. Ids and company names are left unchanged.
    """
    cleaned_cols, derived_cols = _build_cleaning_expressions()
    return (
        listings.withColumns(cleaned_cols)
        .withColumns(derived_cols)
        .select(*POSTING_COLUMNS, *keep)
    )


def build_derived_columns(
    lower_title: Column, lower_location: Column
) -> dict[str, Column]:
    """Build the expressions that derive `level`, `remote` and `average_salary`."""
    return {
        "level": seniority_level(lower_title),
        "remote": remote_flag(lower_location),
        "average_salary": midpoint(col("salary_min"), col("salary_max")),
    }


@cache
def _build_cleaning_expressions() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the cleaned and derived column expressions. Cached to avoid hundreds of JVM calls."""
    cleaned_cols = {
        "date_posted": by_feed(lambda feed: feed.read_date(col("date_posted"))),
        "salary_min": parse_salary_amount(col("salary_min")),
        "salary_max": parse_salary_amount(col("salary_max")),
        "job_industry": format_industry(col("tags")),
        "job_title": lower("position_title"),
        "location": lower("location"),
    }
    return cleaned_cols, build_derived_columns(col("job_title"), col("location"))
