"""Tests for posting and company name grouping, checked against brute-force pairwise matching."""

import re
from collections import Counter, defaultdict
from random import Random

from hirelake.matching import queries
from hirelake.matching.company_names import group_company_names
from hirelake.matching.vacancies import group_vacancies
from tests.support import (
    brute_force_components,
    sort_rows,
    make_listing,
    listings,
    posting,
    postings,
    collect_sorted,
)


def one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def same_company(*names: str) -> bool:
    left, right = (re.sub(" +", " ", name.lower()).strip(" ") for name in names)
    return left == right or (
        min(len(left), len(right)) >= 8 and one_edit_apart(left, right)
    )


def expected_companies(names: list[str | None]) -> list[tuple]:
    counts = Counter(name for name in names if name is not None)
    expected = []
    for group in brute_force_components(counts, same_company):
        canonical_name = min(group, key=lambda name: (-counts[name], name))
        total = sum(counts[name] for name in group)
        expected += [(name, counts[name], canonical_name, total) for name in group]
    return sort_rows(expected)


def expected_vacancies(rows: list[dict]) -> list[tuple]:
    signatures = defaultdict(set)
    for row in filter(lambda row: row["id"], rows):
        values = (
            row.get(column) or ""
            for column in ("company", "position_title", "location")
        )
        signature = tuple(value.strip(" ").lower() for value in values)
        signatures[row["feed"], row["id"]] |= {signature} if all(signature) else set()
    groups = brute_force_components(
        signatures, lambda a, b: bool(signatures[a] & signatures[b])
    )
    return sort_rows(
        (*member, min(map(":".join, group)), len(group))
        for group in groups
        for member in group
    )


def test_company_groups_match_brute_force(spark, as_if_large):
    rng = Random(2)
    # The misspelled names are synthetic test data.
    names = [
        *(
            "Tan" + "".join(rng.choices("aB🚀 ", k=rng.randint(4, 7)))
            for _ in range(250)
        ),
        *[
            "Quorvale",
            "Quorval",
            "Quorvael",
            "QUORVALE ",
            "xQuorvale",
            "Quorvales",
            "",
            " ",
            None,
        ],
        *["long" * 200, "long" * 100 + "!" + "long" * 100],
    ]
    postings_df = postings(
        spark, *(posting(str(n), company=name) for n, name in enumerate(names))
    )
    assert collect_sorted(group_company_names(postings_df)) == expected_companies(names)


def test_company_groups_match_brute_force_on_edge_cases(spark, awkward):
    names = [name for (name,) in collect_sorted(awkward.postings(), "company")]
    assert collect_sorted(
        queries.company_name_groups(spark, awkward.folder)
    ) == expected_companies(names)


def test_detects_typo_at_end_of_very_long_name(spark):
    prefix = "".join(Random(1).choices("abcdéf", k=300_000))
    names = [prefix, prefix + "x", prefix + "yz"]
    postings_df = postings(
        spark, *(posting(str(n), company=name) for n, name in enumerate(names))
    )
    assert collect_sorted(group_company_names(postings_df), "group_job_count") == [
        (1,),
        (2,),
        (2,),
    ]


def test_vacancy_groups_match_brute_force_on_edge_cases(spark, as_if_large, awkward):
    rows = awkward.listings().toArrow().to_pylist()
    assert collect_sorted(
        queries.vacancy_groups(spark, awkward.folder)
    ) == expected_vacancies(rows)


def test_edits_link_postings_transitively_but_same_id_across_feeds_does_not(spark):
    common_fields = {"company": "Quorvale", "location": "Remote"}
    linked_rows = [
        make_listing(
            f"{index:03}",
            day_number,
            position_title=f"Title {index + day_number}",
            **common_fields,
        )
        for index in range(150)
        for day_number in (1, 2)
    ]
    unmatched_row = make_listing(
        "000", feed="envelope", position_title="Another", **common_fields
    )
    group_sizes = Counter(
        collect_sorted(
            group_vacancies(listings(spark, *linked_rows, unmatched_row)), "group_key"
        )
    )
    assert group_sizes == {("array:000",): 150, ("envelope:000",): 1}
