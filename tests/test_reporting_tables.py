"""Tests for the fact and dimension tables."""

import pytest

from hirelake.plans.reporting_tables import (
    DIMENSIONS,
    DIRECT_DIMENSIONS,
    ReportingTables,
)
from hirelake.schema import POSTING_COLUMNS
from tests.support import posting, postings, collect_sorted

TABLES = ("facts", "posting_tags", *DIMENSIONS)


@pytest.fixture
def reporting(spark, tmp_path) -> ReportingTables:
    return ReportingTables(spark, str(tmp_path / "reporting"))


def test_joining_facts_and_dimensions_reconstructs_postings(
    as_if_large, awkward, reporting
):
    reporting.refresh(awkward.postings())
    joined_df = reporting.read("facts")
    for name in DIRECT_DIMENSIONS:
        joined_df = joined_df.join(reporting.read(name), f"{name}_key", "left")
    columns = [name for name in POSTING_COLUMNS if name != "job_industry"]
    assert repr(collect_sorted(joined_df, *columns)) == repr(
        collect_sorted(awkward.postings(), *columns)
    )

    expected_tags = {
        (posting_id, tag.strip(" "))
        for posting_id, raw_tags in collect_sorted(
            awkward.postings(), "id", "job_industry"
        )
        for tag in (raw_tags or "").split(",")
        if tag.strip(" ")
    }
    posting_tags_df = reporting.read("posting_tags").join(
        reporting.read("tag"), "tag_key"
    )
    assert collect_sorted(posting_tags_df, "id", "tag") == sorted(expected_tags)


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, reporting, monkeypatch
):
    original_append = ReportingTables._append

    def fail_on_facts_append(self, table, *args) -> None:
        if table == "facts":
            raise InterruptedError
        original_append(self, table, *args)

    postings_df = postings(spark, posting("a", company="Inn", job_industry="x, y"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ReportingTables, "_append", fail_on_facts_append)
        reporting.refresh(postings_df)
    for _ in range(2):
        reporting.refresh(postings_df)
        assert [reporting.read(table).count() for table in TABLES] == [1, 2, 1, 0, 0, 2]
