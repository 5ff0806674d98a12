"""Tests for streams that stop after each input batch and resume from their checkpoints."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import lit

from hirelake.feeds import ARRAY, ENVELOPE
from hirelake.lake import Lake
from hirelake.schema import LISTING_SCHEMA, PAYLOAD_SCHEMA, POSTING_SCHEMA
from hirelake.sources.landing import LandingFolder
from hirelake.streaming import queries
from hirelake.streaming.alerts import (
    ALERTS_TABLE,
    contested_ids,
    pay_changes,
    unseen_ids,
)
from hirelake.streaming.ingest import ingest_landed
from hirelake.streaming.journal import Journal, MicroBatch
from hirelake.streaming.live_figures import (
    METRICS_TABLE,
    fetch_health,
    leading_companies,
    level_report,
    select_call_metrics,
)
from tests.support import (
    day,
    make_listing,
    listings,
    payload,
    payloads,
    plans_written,
    posting,
    postings,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def new_landing(spark, tmp_path):
    def create(schema, name: str = "landing") -> LandingFolder:
        landing = LandingFolder(spark, str(tmp_path / name), schema)
        landing.create()
        return landing

    return create


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    return Journal(spark, str(tmp_path / "a journal"))


def make_salary_listing(
    posting_id: str, day_num: int, salary_min: str, salary_max: str = "9"
) -> dict:
    return make_listing(
        posting_id, day_num, salary_min=salary_min, salary_max=salary_max
    )


def test_each_unseen_id_alerts_once_with_one_of_its_listings(
    spark, as_if_large, awkward
):
    listing_rows = set(collect_sorted(awkward.listings(), "id", "feed", "run_date"))
    stored_ids = {
        posting_id for (posting_id,) in collect_sorted(awkward.postings(), "id")
    }
    expected_ids = (
        {listing_row[0] for listing_row in listing_rows} - stored_ids - {None}
    )
    alerts = collect_sorted(queries.stream_unseen_ids(spark, awkward.folder))
    assert [row[0] for row in alerts] == sorted(expected_ids)
    assert set(alerts) <= listing_rows


def test_salary_range_state_survives_gaps_restarts_and_replays(
    spark, new_landing, journal
):
    landing = new_landing(LISTING_SCHEMA)
    batches = [
        [
            make_salary_listing("a", 1, "5"),
            make_salary_listing("a", 2, "5.0"),
            make_salary_listing("a\0b", 2, "1"),
        ],
        [
            make_salary_listing("a", 3, "6"),
            make_salary_listing("a", 3, "7"),
            make_salary_listing("a", 4, "n/a"),
        ],
        [
            make_salary_listing("a", 400, "0"),
            make_salary_listing("a", 400, "0"),
            make_salary_listing("a", 401, "5"),
        ],
        [
            make_salary_listing("a", 400, "0"),
            make_salary_listing("a\0c", 402, "2"),
            make_salary_listing("a\0b", 402, "1", "8"),
        ],
    ]
    for rows in batches:
        landing.land(listings(spark, *rows))
        journal.follow(landing.stream(), pay_changes)
    assert collect_sorted(journal.latest("last_ranges"), "id") == [("a\0b",), ("a\0c",)]
    assert collect_sorted(journal.appended(ALERTS_TABLE)) == [
        ("array", "a", day(400), 5.0, 9.0, 0.0, 9.0),
        ("array", "a", day(401), 0.0, 9.0, 5.0, 9.0),
        ("array", "a\0b", day(402), 1.0, 9.0, 1.0, 8.0),
    ]


def test_detects_id_collisions_when_one_feed_lags(spark, new_landing, journal):
    landing = new_landing(LISTING_SCHEMA)
    for feed, days in [
        ("envelope", [1, 2, 2, 30]),
        ("array", [3]),
        ("array", [3, 4, 29, 32]),
    ]:
        landing.land(
            listings(spark, *(make_listing("a", day_num, feed) for day_num in days))
        )
        journal.follow(landing.stream(), contested_ids)
    assert collect_sorted(journal.appended(ALERTS_TABLE)) == [
        ("a", day(2), day(3)),
        ("a", day(30), day(29)),
    ]


def test_metrics_are_published_atomically_and_count_rows_exactly_once(
    spark, new_landing, journal
):
    landing = new_landing(POSTING_SCHEMA)

    def run_and_get_metrics(*rows: dict, batch_fn=level_report) -> list[tuple]:
        landing.land(postings(spark, *rows))
        journal.follow(landing.stream(), batch_fn)
        return collect_sorted(journal.latest(METRICS_TABLE), "level", "job_count")

    def fail_before_commit(batch: MicroBatch) -> None:
        level_report(batch)
        raise InterruptedError

    assert run_and_get_metrics() == []
    first_rows = posting("a", level="lead"), posting("b")
    assert run_and_get_metrics(*first_rows) == [("lead", 1), ("unknown", 1)]
    with pytest.raises(InterruptedError):
        run_and_get_metrics(posting("c"), batch_fn=fail_before_commit)
    assert collect_sorted(journal.latest(METRICS_TABLE), "job_count") == [(1,), (1,)]
    assert run_and_get_metrics(posting("d")) == [("lead", 1), ("unknown", 3)]
    assert run_and_get_metrics(batch_fn=fail_before_commit) == [
        ("lead", 1),
        ("unknown", 3),
    ]


def test_top_n_ranking_keeps_fixed_size_and_allows_reentry(spark, new_landing, journal):
    landing = new_landing(LISTING_SCHEMA)
    rankings = []
    for batch in [
        {"A": "1", "B": "12", None: "12"},
        {"A": "123", None: "12"},
        {None: "234"},
    ]:
        rows = (
            make_listing(id_, company=company)
            for company, ids in batch.items()
            for id_ in ids
        )
        landing.land(listings(spark, *rows, make_listing(None, company="B")))
        journal.follow(landing.stream(), partial(leading_companies, count=2))
        rankings.append(collect_sorted(journal.latest(METRICS_TABLE)))
    assert rankings == [
        [(1, "B", 2), (2, None, 2)],
        [(1, "A", 3), (2, "B", 2)],
        [(1, None, 4), (2, "A", 3)],
    ]


@pytest.mark.parametrize(
    "fold", [unseen_ids, contested_ids, pay_changes, leading_companies]
)
def test_batch_function_stays_in_jvm_and_aggregates_hot_id_before_shuffle(
    spark, as_if_large, tmp_path, fold
):
    listings_df = listings(
        spark, *(make_salary_listing(str(i % 3 and i), 1, "5") for i in range(90))
    )
    extra_args = [postings(spark).select("id")] if fold is unseen_ids else []
    with plans_written() as plans:
        fold(MicroBatch(listings_df, str(tmp_path), []), *extra_args)
    assert not re.search("Python|Pandas|MapInArrow", "".join(plans))
    assert "Aggregate" in plans[0].rpartition("Exchange")[2]


def test_replay_includes_postings_with_null_or_very_old_dates(spark, tmp_path):
    rows = [posting("a", date_posted=date(25, 4, 1)), posting("b")]
    folder = write_tables(tmp_path, {"stored_postings": rows})
    assert collect_sorted(queries.stream_level_report(spark, folder), "job_count") == [
        (2,)
    ]


def test_fetch_health_counts_late_calls_and_ignores_duplicates(
    spark, new_landing, journal
):
    landing = new_landing(PAYLOAD_SCHEMA)
    stream = select_call_metrics(landing.stream().withColumn("feed", lit("array")))
    landing.land(
        payloads(
            spark, payload(1, "é", on=1), payload(2, None, on=30, http_status=None)
        )
    )
    journal.follow(stream, fetch_health)
    landing.land(
        payloads(spark, payload(1, "é", on=1), payload(3, "x", on=1, http_status=500))
    )
    journal.follow(stream, fetch_health)
    assert collect_sorted(journal.latest(METRICS_TABLE)) == [
        ("array", datetime(2025, 4, 1, 12, tzinfo=UTC), 2, 0, 1, 3),
        ("array", datetime(2025, 4, 30, 12, tzinfo=UTC), 1, 1, 0, 0),
    ]


def test_ingest_recovers_from_crash_between_append_and_commit(
    spark, store, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))
    landings = lake.landings()

    def run_ingest() -> None:
        ingest_landed(landings, store, lake.rejects(), lake.folder("progress"))

    def fail_commit(*_) -> None:
        raise InterruptedError

    run_ingest()
    # The truncated response body is synthetic test data.
    truncated = payload(2, "[")
    first_day_df = payloads(
        spark, payload(1, [0, {"id": "a", "company": "First"}, {}]), truncated
    )
    landings[ARRAY].land(first_day_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "_finish", fail_commit)
        run_ingest()

    records = [
        {"id": "a", "companyName": "Second"},
        {"id": "b", "pubDate": "1999-01-01"},
    ]
    landings[ENVELOPE].land(payloads(spark, payload(1, {"jobs": records}, on=2)))
    landings[ARRAY].land(first_day_df)
    run_ingest()
    assert collect_sorted(store.read(), "id", "company") == [
        ("a", "First"),
        ("b", None),
    ]
    assert collect_sorted(lake.rejects().payloads(), "outcome") == [("not_json",)]
    assert collect_sorted(lake.rejects().listings(), "reason") == [("null_id",)]


def test_running_ingest_processes_new_payloads_until_stopped(spark, store, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    landings = lake.landings()
    progress = lake.folder("progress")
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            ingest_landed, landings, store, lake.rejects(), progress, every_seconds=1
        )
        try:
            for n in (1, 2):
                landings[ARRAY].land(payloads(spark, payload(n, [0, {"id": n}], n)))
                deadline = time.monotonic() + 120
                while (
                    store.read().count() < n
                    and not job.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
    job.result()
    assert collect_sorted(store.ids()) == [("1",), ("2",)]
