"""Small query test cases with hand-computed results, covering ties, nulls and boundary values."""

import math
from datetime import UTC, date, datetime
from typing import NamedTuple

from hirelake.feeds import FEEDS
from hirelake.schema import LISTING_FIELDS
from tests.support import day, make_listing, posting


class Example(NamedTuple):
    """A query's input tables and expected rows, projected to `columns` (all columns by default)."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = ""


def stored(*rows: dict) -> dict:
    """Build the `stored_postings` table, defaulting each ID to the zero-based row index."""
    return {
        "stored_postings": [posting(str(index)) | row for index, row in enumerate(rows)]
    }


def staged(*rows: dict) -> dict:
    return {
        f"{feed.name}_staged": [
            {feed.snapshot_column(name): row.get(name) for name in LISTING_FIELDS}
            | {"run_date": row["run_date"]}
            for row in rows
            if row["feed"] == feed.name
        ]
        for feed in FEEDS
    }


def rows_with_salaries(*salaries: float | None, **columns) -> list[dict]:
    return [{"average_salary": salary, **columns} for salary in salaries]


def rows_with_dates(*dates: date | None, **columns) -> list[dict]:
    return [{"date_posted": date_posted, **columns} for date_posted in dates]


def cook(posting_id: str, feed: str, posted_day: int, **overrides) -> dict:
    fields = {"company": "Inn", "position_title": "Cook"} | overrides
    return make_listing(
        posting_id, 1, feed, date_posted=f"{day(posted_day)}T10:00:00+00:00", **fields
    )


def noon(day_of_month: int) -> datetime:
    return datetime(2025, 4, day_of_month, 12, tzinfo=UTC)


ENDPOINTS = {
    "feed_endpoints": [
        {"endpoint_id": n, "feed": "array", "url": f"u{n}"} for n in (1, 2)
    ]
}

STORE_EXAMPLES = {
    "salary_spread_by_level": Example(
        stored(
            *rows_with_salaries(10, 20, 20, salary_max=30),
            *rows_with_salaries(60, salary_max=math.inf),
            *rows_with_salaries(0, math.nan, salary_max=99),
            {"level": "lead"},
        ),
        [
            ("unknown", 6, 4, 17.5, 20.0, 30.0, 30.0),
            ("lead", 1, 0, None, None, None, None),
        ],
    ),
    "salary_outliers": Example(
        stored(*rows_with_salaries(19, 20, 90, 110, 500, 501, 0, math.inf)),
        [("0", "unknown", 19.0, 100.0, "low"), ("5", "unknown", 501.0, 100.0, "high")],
    ),
    "postings_by_location": Example(
        stored(
            *rows_with_salaries(10, 0, location=" oslo", remote="yes"),
            *rows_with_salaries(20, location="oslo", remote="Yes"),
            {"location": " "},
            {},
        ),
        [("oslo", 3, 0.6, 2, 15.0), (None, 2, 0.4, 0, None)],
    ),
    "remote_pay_gap": Example(
        stored(
            *rows_with_salaries(8e4, 5, job_title="cook", remote="yes"),
            *rows_with_salaries(2e4, job_title="cook"),
            *rows_with_salaries(5e4, job_title="clerk", remote="yes"),
            *rows_with_salaries(5e4, job_title="clerk"),
            *rows_with_salaries(9e5, job_title="only remote", remote="yes"),
        ),
        [("unknown", 2, 2, 2, 2.0)],
    ),
    "monthly_postings_by_level": Example(
        stored(
            *rows_with_salaries(0, 10, date_posted=date(2023, 12, 31), remote="yes"),
            *rows_with_dates(date(2024, 1, 1), date(2024, 3, 1), None),
        ),
        [
            (date(2023, 12, 1), "unknown", 2, 2, 1.0, 5.0),
            (date(2024, 1, 1), "unknown", 1, -1, 0.0, None),
            (date(2024, 3, 1), "unknown", 1, 1, 0.0, None),
        ],
    ),
    "level_remote_year_totals": Example(
        stored(*rows_with_dates(day(1), None, company="Inn")),
        [(by_year, year, 1, 1) for by_year in (0, 2, 4, 6) for year in (2025, None)]
        + [(all_years, None, 2, 1) for all_years in (1, 3, 5, 7)],
        "rolled_up posted_year job_count company_count",
    ),
    "rolling_posting_volume": Example(
        stored(
            *rows_with_dates(day(1), company="A"),
            *rows_with_dates(day(28), day(29), None, company="B"),
            *rows_with_dates(day(29)),
        ),
        [(day(1), 1, 1, 1), (day(28), 1, 2, 2), (day(29), 2, 3, 1)],
    ),
    "top_companies_by_level": Example(
        stored(*({"company": name} for name in [*"zzbaBéc", None]), {"level": "lead"}),
        [("unknown", 1, "z", 2, 0.25), ("lead", 1, None, 1, 1.0)]
        + [
            ("unknown", rank, name, 1, 0.125)
            for rank, name in enumerate("Babc", start=2)
        ],
    ),
    "company_hiring_profile": Example(
        stored(
            *rows_with_salaries(
                10,
                30,
                company="Inn",
                job_title="cook",
                date_posted=day(1),
                remote="yes",
            ),
            *rows_with_dates(
                day(9), None, company="Inn", level="lead", average_salary=0
            ),
            {},
        ),
        [("Inn", 4, 1, day(1), day(9), "lead", 0.5, 20.0)],
    ),
    "repost_pay_changes": Example(
        stored(
            *rows_with_salaries(0, company="Inn", job_title="cook", date_posted=day(8)),
            *rows_with_salaries(
                10, 15, company="Inn", job_title="cook", date_posted=day(1)
            ),
            *rows_with_dates(day(1), day(2), job_title="cook"),
        ),
        [("2", "1", 0, 1.5), ("0", "2", 7, None)],
    ),
    "salary_by_industry_tag": Example(
        stored(
            *rows_with_salaries(10, 0, job_industry="a, a,,r&amp;d", company="Inn"),
            *rows_with_salaries(20, job_industry=" a"),
            {},
        ),
        [("a", 3, 1, 2, 15.0), ("r&amp;d", 2, 1, 1, 10.0)],
    ),
    "top_tags_by_quarter": Example(
        stored(
            *rows_with_dates(day(0), job_industry=",".join("kjihgfedcba")),
            *rows_with_dates(day(1), None, job_industry="k"),
            *rows_with_dates(day(1)),
        ),
        [
            (date(2025, 1, 1), rank, tag, 1, 1.0, 0)
            for rank, tag in enumerate("abcdefghij", 1)
        ]
        + [(day(1), 1, "k", 1, 0.5, 1)],
    ),
    "frequent_tag_sets": Example(
        stored(
            *[{"job_industry": "c, b, a, d"}] * 4,
            *({"job_industry": tags} for tags in ["a,b,c", "b,a", "", "e", "e"]),
        ),
        [
            ("a,b", 2, 6, 0.75),
            ("a,c", 2, 5, 0.625),
            ("b,c", 2, 5, 0.625),
            ("a,b,c", 3, 5, 0.625),
        ],
    ),
    # A posting in the middle week gives a flat trend; one in the first week gives a negative slope.
    "forecast_weekly_postings": Example(
        stored(
            *rows_with_dates(date(2024, 2, 14), day(0), None),
            *rows_with_dates(date(2023, 1, 2), level="lead"),
        ),
        [
            (level, day(7 * week), forecast, 1)
            for level, forecast in [("unknown", 1 / 117), ("lead", 0.0)]
            for week in range(8)
        ],
    ),
}
