"""A fake video API for tests. All channels and videos are synthetic."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tests.builders import channel_body, document, page_body, videos_body
from videolake.sources import calls


@dataclass
class FakeService:
    """Serves the channels in `videos`, which maps channel ID to video count.

    Requests for IDs or page tokens in `down` return HTTP 403, and those in `flaky` time out once.
    Videos in `private` are omitted from video details responses.
    """

    videos: Mapping[str, int] = field(default_factory=dict)
    down: frozenset[str] = frozenset()
    flaky: frozenset[str] = frozenset()
    private: frozenset[str] = frozenset()

    def __call__(
        self, resource: str, parameters: Mapping[str, str]
    ) -> tuple[int | None, str | None]:
        requested = parameters.get("id", parameters.get("pageToken")).split(",")
        if self.down.intersection(requested):
            return 403, "refused"
        if self.flaky.intersection(requested):
            self.flaky = self.flaky.difference(requested)
            return None, None
        if resource == calls.CHANNELS:
            return 200, (
                channel_body(f"uploads-{requested[0]}")
                if requested[0] in self.videos
                else '{"items": []}'
            )
        if resource == calls.PLAYLIST_ITEMS:
            return 200, self._page(
                parameters["playlistId"].removeprefix("uploads-"),
                int(requested[0] or 0),
            )
        public_ids = [
            video_id for video_id in requested if video_id not in self.private
        ]
        return 200, videos_body(
            document(vid, title=vid, channelId=vid.partition("-")[0])
            for vid in public_ids
        )

    def client(self) -> calls.Client:
        """Return a client for this service with retry backoff disabled."""
        return calls.Client(self, first_pause_seconds=0)

    def _page(self, channel_id: str, start: int) -> str:
        end = min(start + 40, self.videos[channel_id])
        next_token = str(end) if end < self.videos[channel_id] else None
        return page_body((f"{channel_id}-{i}" for i in range(start, end)), next_token)
