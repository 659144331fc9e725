"""HTTP client for the API. It runs inside Spark tasks and returns raw responses for Spark to parse."""

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

# Takes a resource and its parameters, and returns the HTTP status and body; both are None on a timeout.
FetchFn = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]

# API resources and the fixed request parameters for each.
CHANNELS = "channels"
PLAYLIST_ITEMS = "playlistItems"
VIDEOS = "videos"
FIXED_PARAMETERS = {
    CHANNELS: {"part": "snippet,contentDetails,statistics"},
    PLAYLIST_ITEMS: {"part": "contentDetails", "maxResults": "50"},
    VIDEOS: {"part": "snippet,statistics"},
}

# HTTP statuses for forbidden or throttled requests. The body mentions the quota if it is exhausted.
REFUSED_STATUSES = (403, 429)
QUOTA_ERROR_KEYWORD = "quota"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the lake's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


class CallAttempt(NamedTuple):
    """The result of a single request attempt."""

    fetched_at: datetime
    http_status: int | None
    body: str | None

    def document(self) -> dict | None:
        """Return the parsed body, or None if the call failed or the body is not a JSON object."""
        try:
            parsed = (
                json.loads(self.body) if self.http_status == 200 and self.body else None
            )
        except ValueError:
            return None
        return parsed if isinstance(parsed, dict) else None

    def is_over_quota(self) -> bool:
        """Return whether the response reports that the API quota is exhausted."""
        return (
            self.http_status in REFUSED_STATUSES
            and QUOTA_ERROR_KEYWORD in (self.body or "").lower()
        )

    def is_worth_repeating(self) -> bool:
        """Return whether the call hit a retryable failure: a timeout, throttling, server error or malformed body."""
        if self.http_status == 200:
            return self.document() is None
        is_throttled = self.http_status == 429 and not self.is_over_quota()
        return self.http_status is None or is_throttled or self.http_status >= 500


@dataclass
class Client:
    """Client that sends requests through `fetch`, retries with exponential backoff and reports every attempt.

    Each task has its own copy. A copy is rate limited to one call every `min_interval_seconds` and stops
    making calls once the API reports that the quota is exhausted.
    """

    fetch: FetchFn
    attempts: int = 4
    first_pause_seconds: float = 1.0
    min_interval_seconds: float = 0.0
    _next_call: float = field(default=-math.inf, init=False, repr=False)
    _over_quota: bool = field(default=False, init=False, repr=False)

    def channel(self, channel_id: str) -> Iterator[tuple]:
        """Fetch a channel, yielding one row per attempt."""
        return ((channel_id, *call) for call in self._request(CHANNELS, id=channel_id))

    def videos(self, requested_ids: str) -> Iterator[tuple]:
        """Fetch a batch of video documents, yielding one row per attempt."""
        return (
            (requested_ids, *call) for call in self._request(VIDEOS, id=requested_ids)
        )

    def pages(self, playlist_id: str, token: str | None) -> Iterator[tuple]:
        """Paginate from `token`, yielding each attempt until the last page, a persistent failure or a token cycle."""
        seen_tokens = set()
        while (
            isinstance(token, str) and token not in seen_tokens and not self._over_quota
        ):
            seen_tokens.add(token)
            calls = self._request(
                PLAYLIST_ITEMS, playlistId=playlist_id, pageToken=token
            )
            yield from ((playlist_id, token, *call) for call in calls)
            token = (calls[-1].document() or {}).get("nextPageToken")

    def _request(self, resource: str, **parameters: str) -> list[CallAttempt]:
        calls: list[CallAttempt] = []
        while len(calls) < self.attempts and not self._over_quota:
            if calls:
                time.sleep(self.first_pause_seconds * 2 ** (len(calls) - 1))
            if (wait_seconds := self._next_call - time.monotonic()) > 0:
                time.sleep(wait_seconds)
            self._next_call = time.monotonic() + self.min_interval_seconds
            status, body = self.fetch(
                resource, {**FIXED_PARAMETERS[resource], **parameters}
            )
            calls.append(CallAttempt(utc_now(), status, body))
            self._over_quota = calls[-1].is_over_quota()
            if not calls[-1].is_worth_repeating():
                break
        return calls


@dataclass(frozen=True)
class HttpFetch:
    """A `FetchFn` that sends `GET base_url/resource?parameters`, with an API key if one is given."""

    base_url: str
    api_key: str | None = field(default=None, repr=False)
    timeout_seconds: float = 30.0

    def __call__(
        self, resource: str, parameters: Mapping[str, str]
    ) -> tuple[int | None, str | None]:
        query = urlencode(
            {**parameters, "key": self.api_key} if self.api_key else parameters
        )
        try:
            with self._open(
                f"{self.base_url.rstrip('/')}/{resource}?{query}"
            ) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except (OSError, HTTPException):
            return None, None

    def _open(self, url: str):
        try:
            return urlopen(url, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response
