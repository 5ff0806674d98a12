"""Tests for the three load modes: row-level quarantine, all-or-nothing and resumable."""

from datetime import date
from itertools import product
from random import Random

import pytest

from hirelake.feeds import ARRAY
from hirelake.plans import queries
from hirelake.plans.ingest import ingest
from hirelake.plans.strict_load import load_all_or_nothing
from tests.support import (
    day,
    sort_rows,
    make_listing,
    listings,
    payload,
    payloads,
    posting,
    postings,
    collect_sorted,
)


def random_listings(seed: int, days: int, per_load: int, ids: int) -> list[dict]:
    rng = Random(seed)
    return [
        make_listing(
            rng.choice([None, *map(str, range(ids))]),
            day_number,
            feed,
            company=rng.choice("AB"),
        )
        for day_number in range(1, days + 1)
        for feed in ("envelope", "array")
        for _ in range(per_load)
    ]


def simulate_strict_loads(rows: list[dict], companies_by_id: dict) -> list[tuple]:
    """Simulate strict loads, updating `companies_by_id` in place, and return their outcomes."""
    outcomes = []
    for run_date, feed in product(
        sorted({row["run_date"] for row in rows}), ("envelope", "array")
    ):
        staged = [
            row for row in rows if (row["feed"], row["run_date"]) == (feed, run_date)
        ]
        new_rows = [row for row in staged if row["id"] not in companies_by_id]
        inserts = {row["id"]: row["company"] for row in new_rows}
        if None in inserts or len(inserts) < len(new_rows):
            outcomes.append((feed, run_date, len(staged), len(new_rows), "refused", 0))
        elif staged:
            outcomes.append(
                (feed, run_date, len(staged), len(new_rows), "loaded", len(new_rows))
            )
            companies_by_id |= inserts
    return outcomes


def test_ingest_loads_record_end_to_end(spark, snapshots, store, rejects):
    record = {
        "id": 7,
        "position": 'Senior "Data", Lead\n',
        "date": "2019-03-31T23:30:00-05:00",
        "company": " Öbrast ",
        "location": "Remote",
        "tags": ["R&D", None],
        "salary_min": 50000,
        "salary_max": "70001",
    }
    landed = {ARRAY: payloads(spark, payload(1, ["notice", record]))}
    assert [ingest(landed, snapshots, store, rejects).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert store.read().first().asDict() == {
        "id": "7",
        "date_posted": date(2019, 4, 1),
        "salary_min": 50000.0,
        "average_salary": 60000.5,
        "salary_max": 70001.0,
        "job_industry": "r&amp;d, none",
        "level": "senior",
        "remote": "yes",
        "job_title": 'senior "data", lead\n',
        "company": " Öbrast ",
        "location": "remote",
    }


def test_ingest_loads_available_days_before_raising_for_missing_day(
    spark, snapshots, store, rejects
):
    landed = {ARRAY: payloads(spark, payload(1, [0, {"id": 7}]))}
    with pytest.raises(FileNotFoundError):
        ingest(landed, snapshots, store, rejects, [day(1), day(2)])
    assert store.read().count() == 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_strict_loads_match_sequential_simulation(spark, store, seed):
    rows = random_listings(seed, days=12, per_load=9, ids=35)
    companies_by_id = {"0": None, "1": None}
    store.append(postings(spark, *map(posting, companies_by_id)))
    outcomes = simulate_strict_loads(rows, companies_by_id)
    assert {outcome[4] for outcome in outcomes} == {"loaded", "refused"}
    assert collect_sorted(
        load_all_or_nothing(listings(spark, *rows), store)
    ) == sort_rows(outcomes)
    assert dict(collect_sorted(store.read(), "id", "company")) == companies_by_id


def test_strict_loads_match_sequential_simulation_on_edge_cases(spark, awkward):
    companies_by_id = dict(collect_sorted(awkward.postings(), "id", "company"))
    outcomes = simulate_strict_loads(
        awkward.listings().toArrow().to_pylist(), companies_by_id
    )
    assert collect_sorted(
        queries.load_days_all_or_nothing(spark, awkward.folder)
    ) == sort_rows(outcomes)


def test_batch_rejections_can_cascade(spark, store):
    batches = [[None, "a"], ["a", "a", "b"], ["b", "b", "c"], ["c"], ["c", "c", "d"]]
    rows = [
        make_listing(posting_id, day_number)
        for day_number, ids in enumerate(batches)
        for posting_id in ids
    ]
    outcomes = collect_sorted(
        load_all_or_nothing(listings(spark, *rows), store), "run_date", "status"
    )
    assert [status for _, status in outcomes] == ["refused"] * 3 + ["loaded"] * 2
    assert collect_sorted(store.ids()) == [("c",), ("d",)]
