"""Tests for fetching endpoints. URLs and responses are fake, so no test uses the network."""

import io
import urllib.error
import urllib.request
import uuid
from email.message import Message
from urllib.response import addinfourl

import pytest

from hirelake.feeds import ARRAY, ENVELOPE
from hirelake.lake import Lake
from hirelake.plans.fetch import fetch, land_responses
from hirelake.schema import ENDPOINT_SCHEMA
from hirelake.sources.http import HEADERS, http_get
from tests.support import day, make_df, collect_sorted

ENDPOINT = {"url": "https://board.example/api"}


@pytest.fixture
def call_log(tmp_path):
    log_dir = tmp_path / "call_log"
    log_dir.mkdir()
    return log_dir


@pytest.fixture
def responses(spark, tmp_path, call_log):
    def fake_transport(endpoint, headers, timeout):
        log_entry = f"{endpoint['endpoint_id']} {headers['User-Agent']} {timeout}"
        (call_log / uuid.uuid4().hex).write_text(log_entry)
        if endpoint["endpoint_id"] == 3:
            raise TimeoutError("too slow")
        return {1: (200, "[]"), 2: (500, "sorry")}[endpoint["endpoint_id"]]

    feeds = {1: "array", 2: "array", 3: "envelope"}
    rows = [
        {"endpoint_id": endpoint_id, "feed": feed, **ENDPOINT}
        for endpoint_id, feed in feeds.items()
    ]
    return fetch(
        make_df(spark, rows, ENDPOINT_SCHEMA), fake_transport, str(tmp_path / "calls")
    )


def test_failures_are_isolated_per_endpoint(responses):
    assert collect_sorted(
        responses, "endpoint_id", "http_status", "body", "error", "detail"
    ) == [
        (1, 200, "[]", None, None),
        (2, 500, None, "http_error", None),
        (3, None, None, "no_response", "TimeoutError('too slow')"),
    ]


def test_each_endpoint_is_called_once_across_multiple_actions(responses, call_log):
    assert responses.count() == len(responses.collect()) == 3
    calls = sorted(log_file.read_text() for log_file in call_log.iterdir())
    assert calls == [
        f"{endpoint_id} {HEADERS['User-Agent']} 10" for endpoint_id in (1, 2, 3)
    ]


def test_responses_and_errors_land_under_their_feed(spark, responses, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    land_responses(responses, day(1), lake.landings())
    landed = {
        feed: collect_sorted(df, "endpoint_id", "run_date")
        for feed, df in lake.payloads().items()
    }
    assert landed == {ARRAY: [(1, day(1)), (2, day(1))], ENVELOPE: [(3, day(1))]}


@pytest.mark.parametrize(
    ("declared", "used"), [("latin-1", "latin-1"), ("utf8mb4", "utf-8")]
)
def test_http_get_sends_headers_and_uses_declared_charset_if_known(
    monkeypatch, declared, used
):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.full_url, timeout) == (
            "GET",
            ENDPOINT["url"],
            10,
        )
        assert request.get_header("User-agent") == HEADERS["User-Agent"]
        headers = Message()
        headers["Content-Type"] = f"application/json; charset={declared}"
        return addinfourl(
            io.BytesIO('["é"]'.encode(used)), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(ENDPOINT, HEADERS, 10) == (200, '["é"]')


def test_http_get_returns_error_status_instead_of_raising(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "slow down", Message(), None
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(ENDPOINT, HEADERS, 10) == (429, None)


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError, match="http"):
        http_get({"url": "file:///made/up"}, HEADERS, 10)
