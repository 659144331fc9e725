"""Offline tests for API requests, retries and pagination. The URL, API key and response bodies are fake."""

import io
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from tests.builders import page_body
from videolake.sources import calls
from videolake.sources.calls import Client, HttpFetch


@pytest.fixture
def pauses(monkeypatch) -> list[float]:
    delays = []
    monkeypatch.setattr(calls.time, "sleep", delays.append)
    return delays


def get_attempt_statuses(*responses: tuple) -> list[int | None]:
    remaining = iter(responses)
    return [
        status for _, _, status, _ in Client(lambda *_: next(remaining)).channel("c")
    ]


def test_retries_transient_failures_with_exponential_backoff(pauses):
    assert get_attempt_statuses(
        (None, None), (429, "slow down"), (200, '{"items": ['), (200, "{}")
    ) == [None, 429, 200, 200]
    assert pauses == [1, 2, 4]


def test_403_is_not_retried_and_retries_are_capped(pauses):
    assert get_attempt_statuses((403, "no quota"), (200, "{}")) == [403]
    assert get_attempt_statuses(*[(503, "")] * 9) == [503] * 4


@pytest.mark.parametrize(
    "last_reply", [(200, page_body([])), (200, page_body([], "a")), (404, "")]
)
def test_pagination_continues_past_empty_pages_until_last_page_repeated_token_or_error(
    last_reply,
):
    responses = {
        "": (200, page_body(["v"], "a")),
        "a": (200, page_body([], "b")),
        "b": last_reply,
    }

    def fetch(resource, parameters):
        assert (resource, parameters["playlistId"], parameters["maxResults"]) == (
            calls.PLAYLIST_ITEMS,
            "p",
            "50",
        )
        return responses[parameters["pageToken"]]

    assert [token for _, token, *_ in Client(fetch).pages("p", "")] == ["", "a", "b"]


def test_http_fetch_handles_success_errors_and_timeouts(monkeypatch):
    def fake_urlopen(url, timeout):
        if "slow" in url:
            raise TimeoutError
        if "hidden" in url:
            raise HTTPError(url, 403, "Forbidden", {}, io.BytesIO(b"refused"))
        return addinfourl(io.BytesIO(url.encode()), {}, url, 200)

    monkeypatch.setattr(calls, "urlopen", fake_urlopen)
    fetch = HttpFetch("https://service.example/v1/", api_key="made-up")
    assert fetch("videos", {"id": "a,b"}) == (
        200,
        "https://service.example/v1/videos?id=a%2Cb&key=made-up",
    )
    assert fetch("videos", {"id": "hidden"}) == (403, "refused")
    assert fetch("videos", {"id": "slow"}) == (None, None)
    assert "made-up" not in repr(fetch)


def test_requests_are_rate_limited():
    client = calls.Client(
        lambda resource, parameters: (200, "{}"), min_interval_seconds=0.05
    )
    (_, first_ts, *_), *_, (_, third_ts, *_) = (
        call for channel_id in "abc" for call in client.channel(channel_id)
    )
    assert (third_ts - first_ts).total_seconds() >= 0.09
