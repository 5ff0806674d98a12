"""Tests for the CLI commands, run in the order a scheduler or operator would use them."""

import json
from pathlib import Path

import pytest

from hirelake import cli
from hirelake.catalog import discover_queries
from hirelake.lake import Lake
from hirelake.workspace import unique_name
from tests.support import collect_sorted

# The URLs and responses are synthetic test data.
ENDPOINTS = (
    "endpoint_id,feed,url\n1,envelope,https://a.example/\n2,array,https://b.example/\n"
)
FIRST_DAY = {
    "envelope": {"jobs": [{"id": 1, "jobTitle": "Senior Editor"}]},
    "array": [
        "notice",
        {"id": 1, "position": "Intern"},
        {"id": 2, "position": "Team Lead"},
    ],
}
SECOND_DAY = {
    "envelope": {"jobs": [{"id": 3}, {"id": 3}]},
    "array": ["notice", {"id": 2, "position": "Director"}],
}


class CliRunner:
    """Run CLI commands against a single lake and return their exit codes."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.root = ["--root", str(folder / "lake")]
        self.store = ["--table", f"{unique_name('jobs')}.postings"]
        (folder / "endpoints.csv").write_text(ENDPOINTS)

    def run(self, command: str, *options: str) -> int:
        store_args = [] if command in ("fetch", "retry", "extract") else self.store
        return cli.main([command, *self.root, *store_args, *options])

    def fetch(self, run_date: str, responses: dict) -> int:
        return self.call("fetch", responses, "--date", run_date)

    def call(self, command: str, responses: dict, *options: str) -> int:
        self.monkeypatch.setattr(
            cli,
            "http_get",
            lambda endpoint, *_: (200, json.dumps(responses[endpoint["feed"]])),
        )
        return self.run(
            command, "--endpoints", f"{self.folder}/endpoints.csv", *options
        )

    def levels(self) -> dict[str, str]:
        output_path = str(self.folder / unique_name("answer"))
        assert (
            self.run("sql", "SELECT id, level FROM postings", "--output", output_path)
            == 0
        )
        return dict(collect_sorted(self.spark.read.parquet(output_path)))

    def written(self, name: str) -> list[tuple]:
        return collect_sorted(self.spark.read.parquet(f"{self.folder}/lake/{name}"))


@pytest.fixture
def shell(spark, tmp_path, monkeypatch) -> CliRunner:
    return CliRunner(spark, tmp_path, monkeypatch)


def test_daily_runs_and_maintenance_commands(shell):
    assert shell.run("create-store") == 0
    assert shell.fetch("2025-04-01", FIRST_DAY) == 0
    assert shell.run("ingest", "--date", "2025-04-01") == 0
    assert shell.written("reports/jobs_by_level") == [("lead", 1, 6), ("senior", 1, 3)]

    assert shell.fetch("2025-04-02", SECOND_DAY) == 0
    assert shell.run("extract", "--date", "2025-04-02") == 0
    assert shell.run("backfill") == 0
    assert shell.levels() == {"1": "senior", "2": "lead", "3": "unknown"}

    assert shell.run("upsert", "--all-days") == 0
    for command in ("repair", "compact", "export-months", "publish", "publish-tables"):
        assert shell.run(command) == 0
    assert shell.written("reports/jobs_by_level") == [
        ("director", 1, 4),
        ("senior", 1, 3),
    ]
    assert len(shell.written("by_month")) == len(shell.written("reporting/facts")) == 3
    lake = f"{shell.folder}/lake"
    assert (
        shell.run("reconcile", f"{lake}/by_month", "--output", f"{lake}/disagreements")
        == 0
    )
    assert shell.written("disagreements") == []


def test_stream_to_database_then_sync_to_parquet(shell):
    database_args = [
        "--database",
        f"jdbc:derby:memory:{unique_name('cli')};create=true",
    ]
    assert shell.fetch("2025-04-01", FIRST_DAY) == 0
    assert shell.run("stream", *database_args) == 0
    assert shell.levels() == {}
    assert shell.run("sync", *database_args, "--to", "parquet") == 0
    assert shell.levels() == {"1": "senior", "2": "lead"}


def test_failures_return_nonzero_exit_code(shell, capsys):
    assert shell.fetch("2025-04-01", {}) == 1
    assert "No call succeeded" in capsys.readouterr().err
    assert shell.run("extract", "--date", "2025-04-01") == 1
    assert "came for envelope 2025-04-01, array 2025-04-01" in capsys.readouterr().err
    for command in ("load", "load-strictly"):
        assert shell.run(command, "--date", "2025-04-01") == 1
        assert "No snapshot at" in capsys.readouterr().err

    assert shell.fetch("2025-04-02", SECOND_DAY) == 0
    assert shell.run("extract", "--all-days") == 0
    assert shell.run("load-strictly", "--all-days") == 1
    assert "Refused envelope 2025-04-02" in capsys.readouterr().err


def test_failed_feed_does_not_block_other_feed_or_reports(shell, capsys):
    assert shell.fetch("2025-04-01", {"array": FIRST_DAY["array"]}) == 0
    assert shell.run("ingest", "--date", "2025-04-01") == 1
    assert "feed=envelope/run_date=2025-04-01" in capsys.readouterr().err
    assert shell.written("reports/jobs_by_level") == [("intern", 1, 1), ("lead", 1, 6)]


def test_backfill_loads_previously_failed_or_restaged_day(shell):
    for responses in (
        {},
        {"array": FIRST_DAY["array"]},
        {"array": ["notice", {"id": "late"}]},
    ):
        shell.fetch("2025-04-01", responses)
        assert shell.run("extract", "--all-days") == 0
        assert shell.run("backfill") == 0
    assert list(shell.levels()) == ["1", "2", "late"]


def test_retry_recovers_failed_day_and_catch_up_loads_it(spark, shell, capsys):
    date_range = ["--since", "2025-04-01", "--until", "2025-04-01"]
    assert shell.fetch("2025-04-01", {"array": FIRST_DAY["array"]}) == 0
    assert shell.run("catch-up", *date_range) == 1
    assert "envelope 2025-04-01 (fetch_failed)" in capsys.readouterr().err

    rejects = Lake(spark, f"{shell.folder}/lake").rejects()
    for responses, quarantined_count in [({}, 1), (SECOND_DAY, 0), (FIRST_DAY, 0)]:
        assert shell.call("retry", responses) == 0
        assert rejects.payloads().count() == quarantined_count
    assert (
        shell.run("catch-up", *date_range, "--output", f"{shell.folder}/lake/report")
        == 0
    )
    assert [row[2:] for row in shell.written("report")] == [
        ("loaded", 0, 2, 0, 3),
        ("loaded", 0, 2, 1, 3),
    ]


def test_fetch_rejects_endpoint_with_unknown_feed(shell, capsys):
    (shell.folder / "endpoints.csv").write_text(ENDPOINTS.replace("array", "list"))
    assert shell.fetch("2025-04-01", FIRST_DAY) == 1
    assert "known feed" in capsys.readouterr().err


def test_catalog_query_prints_results(spark, awkward_folder, capsys):
    assert cli.main(["query", "top_companies", "--tables", awkward_folder]) == 0
    assert "Tandlewick Works" in capsys.readouterr().out


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"`{name}`" not in guide] == []
