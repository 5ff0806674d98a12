"""Small edge-case tables with ties, conflicts, dirty data and a hot key in a third of the rows.

All data is synthetic, and the malformed responses are intentional.
"""

import json
import math
from datetime import UTC, date, datetime, time, timedelta
from random import Random

from hirelake.feeds import FEEDS, Feed
from tests.support import day

IDS = [
    None,
    "",
    " ",
    "7",
    "07",
    "7 ",
    "j-1",
    "J-1",
    "o'k",
    "ｚ",
    "🚀",
    *map(str, range(100, 190)),
]
TITLES = [
    None,
    "",
    "  ",
    "Senior International Counsel",
    " senior international counsel ",
    "Junior to Senior QA",
    'Lead "Data", Ops\\',
    "Chief\nof Staff",
    "Board Member\r\n",
    "Misleading Director",
    "ÜBERSETZER 🚀",
    "Manager " * 700,
]
DATES = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-03-31T23:30:00-05:00",
    "2025-04-01T00:30:00+02:00",
    "2025-03-28T10:00:00Z",
    "2025-03-24T10:00:00Z",
    "2025-04-04T10:00:00Z",
    "2025-04-01T10:00:00.250+00:00",
    " 2025-04-09 10:00:00",
    "2025-04-01\n",
    "2031-01-01",
]
COMPANIES = [
    None,
    "",
    " ",
    "Tandlewick Works",
    "TANDLEWICK  WORKS ",
    "tandlewick works",
    "Tandlewik Works",
    "Tandlewik Work",
    "Öbrast, Söhne & Co",
    "Ｚeta",
    "🚀 Labs",
]
LOCATIONS = [None, "", " ", "Remote", "REMOTE ", "Not remote", "Österreich"]
TAGS = [
    "Data",
    "SQL",
    " sql ",
    "R&D",
    "Sales &amp; Ops",
    "C[++]",
    "Men's Health",
    "a,b",
    "",
    None,
]
SALARIES = [
    None,
    "",
    "0",
    "50000",
    "50000.0",
    " 85e3 ",
    "-5",
    "+.5",
    "72,000",
    "NaN",
    "10d",
    "\t9",
]
AMOUNTS = [
    None,
    0.0,
    -5.0,
    12.5,
    10_000.0,
    50_000.0,
    50_000.0,
    62_500.5,
    250_000.0,
    9e6,
]
MALFORMED_BODIES = [
    None,
    "",
    "<html></html>",
    "null",
    "7",
    '"[]"',
    "[]",
    "[] []",
    '{"jobs":[]}',
    '{"jobs":[]}}',
    '{"jobs":null}',
    '{"Jobs":[{}]}',
    '{"jobs":{"id":1}}',
    '{"jobs":[{},"{}"]}',
    '{"jobs":[{"id":1},null]}',
    '{"jobs":[{"id":1}',
    "{'jobs':[]}",
    '[{"jobs":[{"id":1}]}]',
    '[0,{"id":1},"{\\"id\\":2}"]',
    '[0,{"id":1},[]]',
    '[0,{"id":"line\nbreak"}]',
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        "feed_endpoints": [
            {
                "endpoint_id": n,
                "feed": FEEDS[n % 2].name,
                "url": f"https://board{n}.example/",
            }
            for n in (1, 2, 3, 4, 9)
        ],
        "stored_postings": _random_postings(rng),
    }
    for feed in FEEDS:
        tables[f"{feed.name}_staged"] = _staged(rng, feed)
        tables[f"{feed.name}_payloads"] = _payloads(rng, feed)
    for feed in FEEDS:
        tables[f"{feed.name}_retries"] = _payloads(rng, feed)[:120]
    copied_postings = (
        rng.choices(tables["stored_postings"], k=600) + _random_postings(rng)[:40]
    )
    return tables | {"copied_postings": [*copied_postings, {"id": "07"}]}


def _fields(rng: Random) -> list:
    """Generate listing fields, usually seeded by id, to produce both duplicates and updates."""
    posting_id = "100" if rng.random() < 1 / 3 else rng.choice(IDS)
    field_rng = Random(posting_id) if posting_id and rng.random() < 0.7 else rng
    use_common_values = field_rng.random() < 0.4
    title, company, location = (
        (TITLES[3], COMPANIES[3], field_rng.choice([None, "Remote"]))
        if use_common_values
        else map(field_rng.choice, (TITLES, COMPANIES, LOCATIONS))
    )
    tags = field_rng.choice(
        [None, " Ops & IT ", '["quoted"]', [], field_rng.choices(TAGS, k=3)]
    )
    salaries = field_rng.choices(SALARIES[2:6] if use_common_values else SALARIES, k=2)
    return [
        posting_id,
        title,
        field_rng.choice(DATES),
        company,
        location,
        tags,
        *salaries,
    ]


def _staged(rng: Random, feed: Feed) -> list[dict]:
    days = rng.sample(range(1, 13), 9)
    rows = []
    for _ in range(450):
        values = [
            str(value) if isinstance(value, list) else value for value in _fields(rng)
        ]
        row = dict(zip(feed.snapshot_columns, values, strict=True))
        rows += [{**row, "run_date": day(rng.choice(days))}] * rng.choice([1, 1, 1, 3])
    return [*rows, {"run_date": day(15)}]


def _payloads(rng: Random, feed: Feed) -> list[dict]:
    rows = []
    for payload_id in range(120):
        run_date = day(rng.randrange(20, 26))
        delay = timedelta(hours=rng.choice([0, 1, 1, 23, 23, 24, 60]), minutes=30)
        row = {
            "payload_id": payload_id,
            "endpoint_id": rng.choice([1, 1, 2, 3, 4, 5]),
            "run_date": run_date,
            "fetched_at": datetime.combine(run_date, time(), UTC) + delay,
            "http_status": rng.choice([200, 200, 200, 200, 399, 400, 503, None]),
            "body": _random_body(rng, feed),
        }
        if payload_id < len(MALFORMED_BODIES):
            row |= {"http_status": 200, "body": MALFORMED_BODIES[payload_id]}
        rows += [row] * rng.choice([1, 1, 2])
    failed_day_payload = {**rows[0], "payload_id": 999, "run_date": day(27)}
    return rng.sample([*rows, failed_day_payload], len(rows) + 1)


def _random_body(rng: Random, feed: Feed) -> str:
    records = []
    for _ in range(rng.randrange(6)):
        pairs = zip(feed.json_keys, _fields(rng), strict=True)
        record = {key: value for key, value in pairs if rng.random() < 0.97}
        schema_anomalies = [
            {"id": 7},
            {"ID": True},
            {"x": {"id": 1}},
            {feed.json_keys[6]: 12.5},
        ]
        records.append(record | rng.choice([{}] * 12 + schema_anomalies))
    if feed.records_key:
        document = {"count": len(records), feed.records_key: records}
    else:
        document = [
            rng.choice([{"id": "notice"}, "notice", None, 1, [{"id": 2}]]),
            *records,
        ]
    return json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_postings(rng: Random) -> list[dict]:
    days = [
        None,
        date(1970, 1, 1),
        *(day(-n) for n in (0, 1, 2, 28, 29, 30, 100, 400, 819, 820)),
    ]
    levels = [
        "intern",
        "junior",
        "senior",
        "Senior",
        "lead",
        "director",
        "c-level",
        "unknown",
    ]
    rows = []
    for posting_id in ["7", "J-1", *map(str, range(170, 600))]:
        _, title, _, company, location, *_ = _fields(rng)
        salary_min, salary_max = rng.choices(AMOUNTS, k=2)
        midpoint = (
            None if None in (salary_min, salary_max) else (salary_min + salary_max) / 2
        )
        tags = ",".join(rng.choices(TAGS[:-1], k=rng.randrange(7))).lower()
        rows.append(
            {
                "id": posting_id,
                "date_posted": rng.choice(days),
                "salary_min": salary_min,
                "average_salary": rng.choice([midpoint, midpoint, rng.choice(AMOUNTS)]),
                "salary_max": salary_max,
                "job_industry": rng.choice([None, tags, tags, tags]),
                "level": rng.choice(levels),
                "remote": rng.choice(["yes", "no", "no", "Yes"]),
                "job_title": title,
                "company": company,
                "location": location,
            }
        )
    non_finite_amounts = {"nan": math.nan, "inf": math.inf, "-inf": -math.inf}
    for name, amount in non_finite_amounts.items():
        amounts = dict.fromkeys(("salary_min", "average_salary", "salary_max"), amount)
        rows.append({**rows[0], **amounts, "id": name, "level": name})
        rows.append(
            {**rows[1], **amounts, "id": f"{name} among others", "level": "c-level"}
        )
    return [*rows, {"id": "bare", "level": "without pay", "remote": "no"}]
