"""Tests for dashboard row ordering and the error bounds of the approximate reports."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from hirelake.quality.snapshots import SNAPSHOTS_PER_BLOCK, diff_consecutive_snapshots
from hirelake.reports import dashboard, queries, sketches
from hirelake.sources.tables import FeedTables
from tests.support import day, make_listing, listings, posting, postings, collect_sorted

LEVELS_IN_ORDER = [
    "intern",
    "junior",
    "senior",
    "Senior",
    "board member",
    "c-level",
    "director",
    "unknown",
    "manager",
    "lead",
]


@pytest.fixture(params=["sample", "awkward"])
def tables(request, spark, data_root, awkward) -> FeedTables:
    return (
        awkward
        if request.param == "awkward"
        else FeedTables(spark, str(data_root / "sf0.1"))
    )


def test_levels_are_sorted_in_dashboard_order(spark):
    df = postings(
        spark, *(posting(level, level=level) for level in sorted(LEVELS_IN_ORDER))
    )
    metrics_df = dashboard.level_figures(df)
    chart_levels = ["intern", "junior", "senior", "director", "manager", "lead"]
    assert [
        row.level for row in dashboard.jobs_by_level(metrics_df).collect()
    ] == chart_levels
    for report in (dashboard.min_salary_by_level, dashboard.max_salary_by_level):
        assert [row.level for row in report(metrics_df).collect()] == LEVELS_IN_ORDER


def test_max_salary_report_shows_lowest_salary_max_and_includes_zeros(spark):
    rows = [
        posting(str(amount), salary_max=amount, average_salary=amount)
        for amount in (0, 9)
    ]
    metrics_df = dashboard.level_figures(
        postings(spark, *rows, posting("bare", level="lead"))
    )
    assert collect_sorted(dashboard.max_salary_by_level(metrics_df)) == [
        ("lead", None, None, 6),
        ("unknown", 0.0, 4.5, 4),
    ]


def test_top_companies_breaks_ties_by_code_point_with_nulls_last(spark):
    companies = ["z", "z", None, None, "🚀", "ｚ", "a", "B", "a "]
    df = postings(
        spark, *(posting(str(n), company=name) for n, name in enumerate(companies))
    )
    assert dashboard.top_companies(df).collect() == [
        (1, "z", 2),
        (2, None, 2),
        (3, "B", 1),
        (4, "a", 1),
        (5, "a ", 1),
    ]


def test_republishing_overwrites_reports(spark, tmp_path):
    for level in ("lead", "intern"):
        dashboard.publish_dashboard(
            postings(spark, posting("a", level=level)), str(tmp_path)
        )
    assert len(list(tmp_path.iterdir())) == 4
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/jobs_by_level")) == [
        ("intern", 1, 1)
    ]


def test_snapshot_diff_is_correct_across_block_boundaries(spark):
    days = range(2 * SNAPSHOTS_PER_BLOCK + 3)
    rows = [
        row
        for n in days
        for row in (
            make_listing("same", n),
            make_listing("edited", n, tags=str(n)),
            make_listing(str(n), n),
        )
    ]
    assert collect_sorted(diff_consecutive_snapshots(listings(spark, *rows))) == [
        ("array", day(0), None, 3, 0, 0, 0),
        *(("array", day(n), day(n - 1), 1, 1, 1, 1) for n in days[1:]),
    ]


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    salaries_by_group = defaultdict(list)
    for *group, salary in collect_sorted(
        tables.postings(), "level", "remote", "average_salary"
    ):
        if salary is not None and 0 < salary < float("inf"):
            salaries_by_group[tuple(group)].append(salary)
    rows = queries.approx_salary_quantiles(spark, tables.folder).collect()
    assert len(rows) == 5 * len(salaries_by_group)
    for level, remote, percent, paid_count, salary in rows:
        salaries = salaries_by_group[level, remote]
        assert paid_count == len(salaries)
        assert 100 * sum(value < salary for value in salaries) <= (percent + 1) * len(
            salaries
        )
        assert 100 * sum(value <= salary for value in salaries) >= (percent - 1) * len(
            salaries
        )


def test_weekly_distinct_counts_are_within_five_percent(spark, tables):
    rows_by_feed_week = defaultdict(list)
    for feed, run_date, *values in collect_sorted(
        tables.listings(), "feed", "run_date", "id", "company"
    ):
        for name in (feed, "both"):
            rows_by_feed_week[
                name, run_date - timedelta(days=run_date.weekday())
            ].append(values)
    rows = queries.approx_distinct_listings(spark, tables.folder).collect()
    assert len(rows) == len(rows_by_feed_week)
    for feed, week_start, row_count, *estimates in rows:
        week_rows = rows_by_feed_week[feed, week_start]
        exact_counts = [
            len(set(column) - {None}) for column in zip(*week_rows, strict=True)
        ]
        assert row_count == len(week_rows)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_saving_daily_sketches_is_incremental_and_idempotent(spark, tmp_path):
    for n in (1, 2, 2):
        listings_df = listings(
            spark, make_listing("both days", n), make_listing(str(n), n)
        )
        sketches_df = sketches.save_daily_sketches(listings_df, str(tmp_path))
    weekly_df = sketches.estimate_weekly_distinct_counts(sketches_df)
    assert collect_sorted(weekly_df, "feed", "row_count", "approx_ids") == [
        ("array", 4, 3),
        ("both", 4, 3),
    ]


def test_finds_all_frequent_companies_with_bounded_count_error(spark, tables):
    counts = Counter(
        company
        for (company,) in collect_sorted(tables.listings(), "company")
        if company
    )
    total = counts.total()
    rows = queries.approx_frequent_companies(spark, tables.folder).collect()
    heavy_hitters = {
        company for company, count in counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.company for row in rows}
    for company, approx_rows, total_rows in rows:
        assert total_rows == total and counts[company] >= 0.004 * total
        assert approx_rows == pytest.approx(counts[company], abs=0.001 * total)


def test_id_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    stored_ids = {
        posting_id for (posting_id,) in collect_sorted(tables.postings(), "id")
    }
    listing_ids = {
        posting_id for (posting_id,) in collect_sorted(tables.listings(), "id")
    } - {None}
    rows = collect_sorted(queries.approx_known_id_filter(spark, tables.folder))
    matched_ids = {posting_id for posting_id, maybe_stored in rows if maybe_stored}
    assert [posting_id for posting_id, _ in rows] == sorted(listing_ids)
    assert listing_ids & stored_ids <= matched_ids
    assert len(matched_ids - stored_ids) <= 0.02 * len(listing_ids - stored_ids) + 5


def test_id_bloom_filter_uses_under_two_bytes_per_id(spark, tmp_path):
    sketches.save_id_bloom_filter(
        spark.range(100_000).selectExpr("string(id) AS id"), str(tmp_path)
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet")) < 200_000
    )
