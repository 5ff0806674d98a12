"""Tests for jobs that rewrite or summarize the store."""

import math
from datetime import date

import pytest

from hirelake.plans.level_summary import LevelSummary, load_and_summarize
from hirelake.plans.maintenance import export_by_month, repair_derived, upsert_latest
from hirelake.plans.sync import copy_missing_postings
from hirelake.reports.dashboard import level_figures
from tests.support import day, make_listing, listings, posting, postings, collect_sorted


def test_upsert_applies_latest_listing_and_is_idempotent(spark, store):
    store.append(
        postings(
            spark,
            *(
                posting(posting_id, company="Old")
                for posting_id in ("a", "same", "idle")
            )
        )
    )
    listings_df = listings(
        spark,
        make_listing("a", 1, company="Earlier"),
        make_listing("a", 2, "array", company="Loses the tie"),
        make_listing("a", 2, "envelope"),
        make_listing("same", company="Old"),
        make_listing("new", 1, company="Settled"),
        make_listing("new", 2, company="One"),
        make_listing("new", 2, company="Another"),
    )
    actions = dict(collect_sorted(upsert_latest(listings_df, store), "id", "action"))
    assert actions == {
        "a": "updated",
        "new": "inserted",
        "same": "unchanged",
        "idle": "unchanged",
    }
    expected_companies = {"a": None, "same": "Old", "idle": "Old", "new": "Settled"}
    assert dict(collect_sorted(store.read(), "id", "company")) == expected_companies

    files_before = sorted(store.read().inputFiles())
    assert (
        collect_sorted(upsert_latest(listings_df, store), "action")
        == [("unchanged",)] * 4
    )
    assert sorted(store.read().inputFiles()) == files_before


def test_repair_updates_only_stale_rows_and_is_idempotent(spark, store):
    nan_salaries = dict.fromkeys(
        ("salary_min", "salary_max", "average_salary"), math.nan
    )
    stale = posting(
        "stale", job_title="Team LEAD", location="Remote", salary_min=1, salary_max=3
    )
    store.append(
        postings(spark, stale, posting("bare"), posting("odd", **nan_salaries))
    )
    assert collect_sorted(repair_derived(store)) == [
        ("stale", "unknown", "lead", "no", "yes", None, 2.0)
    ]
    assert collect_sorted(store.read(), "id", "job_title", "level") == [
        ("bare", None, "unknown"),
        ("odd", None, "unknown"),
        ("stale", "Team LEAD", "lead"),
    ]
    assert repair_derived(store).isEmpty()


def test_copy_inserts_missing_postings_and_reports_mismatches(spark, new_store):
    source, target = new_store(), new_store()
    source.append(
        postings(spark, posting("same"), posting("edited", company="A"), posting("new"))
    )
    target.append(postings(spark, posting("same"), posting("edited"), posting("own")))
    diff_df = copy_missing_postings(source, target)
    assert collect_sorted(diff_df, "id", "absent") == [("edited", False), ("new", True)]
    companies_by_id = dict(collect_sorted(target.read(), "id", "company"))
    assert companies_by_id == dict.fromkeys(["same", "edited", "own", "new"])


def test_reexport_removes_posting_from_old_month_partition(spark, tmp_path):
    output_path = str(tmp_path / "by_month")
    export_by_month(
        postings(spark, posting("a", date_posted=date(2024, 1, 31))), output_path
    )
    updated_df = postings(
        spark, posting("a", date_posted=date(2024, 2, 1)), posting("b")
    )
    exported_df = export_by_month(updated_df, output_path)
    assert collect_sorted(exported_df, "id", "posted_month") == [
        ("a", "2024-02"),
        ("b", "undated"),
    ]


def test_summary_keeps_running_totals_without_double_counting(
    spark, store, rejects, tmp_path
):
    def salary_fields(amount: str) -> dict:
        return {"salary_min": amount, "salary_max": amount}

    store.append(
        postings(spark, posting("old", salary_min=10, average_salary=10, salary_max=10))
    )
    summary = LevelSummary(spark, str(tmp_path / "summary"))
    initial_rows = [make_listing("a", 1, **salary_fields("20"))]
    later_rows = [
        make_listing("old", 2),
        make_listing("b", 3, **salary_fields("0")),
        make_listing("c", 3),
    ]
    for rows in (initial_rows, initial_rows, initial_rows + later_rows):
        load_and_summarize(listings(spark, *rows), store, summary, rejects)
    assert collect_sorted(summary.read()) == [
        (day(1), "unknown", 2, 10.0, 10.0, 15.0),
        (day(2), "unknown", 2, 10.0, 10.0, 15.0),
        (day(3), "unknown", 4, 0.0, 0.0, 10.0),
    ]


def test_summary_counts_late_arriving_rows_in_next_day(spark, store, rejects, tmp_path):
    summary = LevelSummary(spark, str(tmp_path / "summary"))
    for rows in (
        [make_listing("a", 1)],
        [make_listing("late", 1, "envelope"), make_listing("b", 2)],
    ):
        load_and_summarize(listings(spark, *rows), store, summary, rejects)
    assert collect_sorted(summary.read(), "run_date", "job_count") == [
        (day(1), 1),
        (day(2), 3),
    ]


@pytest.mark.parametrize("job", ["repair", "upsert"])
def test_summary_reflects_rewrite_with_unchanged_row_count(
    spark, store, rejects, tmp_path, job
):
    store.append(postings(spark, posting("old", job_title="senior cook", level="mid")))
    summary = LevelSummary(spark, str(tmp_path / "summary"))
    load_and_summarize(listings(spark, make_listing("a", 1)), store, summary, rejects)
    if job == "repair":
        repair_derived(store)
    else:
        upsert_latest(
            listings(spark, make_listing("old", position_title="Senior Cook")), store
        )
    load_and_summarize(listings(spark, make_listing("b", 2)), store, summary, rejects)
    latest = [row[1:] for row in collect_sorted(summary.read()) if row[0] == day(2)]
    assert latest == collect_sorted(level_figures(store.read())) and latest[0][:2] == (
        "senior",
        1,
    )
