"""Test data builders for the data lake tables. All IDs, titles and response bodies are synthetic."""

import csv
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import batched, count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from videolake.operators.sizes import (
    MAX_BROADCAST_BYTES_SETTING,
    MAX_GROUP_ROWS_SETTING,
)
from videolake.schemas import STAGED_COLUMNS, TABLE_SCHEMAS
from videolake.sources.lake import table_path

START = datetime(2024, 1, 1)

# These thresholds make small inputs exercise the code paths for hot keys and for dimensions too large to broadcast.
TINY_LIMITS = {MAX_GROUP_ROWS_SETTING: "6", MAX_BROADCAST_BYTES_SETTING: "0"}

_SNIPPET = {
    "publishedAt": "2023-05-01T13:45:10Z",
    "title": "a title",
    "categoryId": "10",
}
_STATISTICS = {"viewCount": "100", "likeCount": "10", "commentCount": "1"}

# Sentinel: pass as a field's value to omit that field from a document.
MISSING = object()


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 (a Monday)."""
    return START + timedelta(**offset)


def write_rows(path: Path, schema: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Write tuples or dicts to a single Parquet file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_lake(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all data lake tables and return the directory. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(Path(table_path(data_dir, name)), schema, tables.get(name, []))
    return str(data_dir)


def document(video_id: str | None, **fields) -> dict:
    """Build a complete video document, with `fields` overriding the snippet and statistics defaults."""
    values = {
        name: value
        for name, value in (_SNIPPET | _STATISTICS | fields).items()
        if value is not MISSING
    }
    return {
        "id": video_id,
        "snippet": {
            name: value for name, value in values.items() if name not in _STATISTICS
        },
        "statistics": {
            name: value for name, value in values.items() if name in _STATISTICS
        },
    }


def make_snapshot(
    snapshot_id: int,
    video_id: str,
    channel_id: str = "c",
    fetched_at: datetime = START,
    landed_at: datetime | None = None,
    **fields,
) -> dict:
    """Build a video snapshot row; `fields` are passed to `document`."""
    video_doc = document(video_id, **fields)
    return {
        "snapshot_id": snapshot_id,
        "video_id": video_id,
        "channel_id": channel_id,
        "fetched_at": fetched_at,
        "landed_at": landed_at or fetched_at,
        "snippet": video_doc["snippet"],
        "statistics": video_doc["statistics"],
    }


def channel_body(
    playlist_id: str | None, title: str = "a channel", **statistics: str | None
) -> str:
    """Build the JSON response body for a channel lookup."""
    details = {"relatedPlaylists": {"uploads": playlist_id}}
    return json.dumps(
        {
            "items": [
                {
                    "snippet": {"title": title},
                    "contentDetails": details,
                    "statistics": statistics,
                }
            ]
        }
    )


def page_body(video_ids: Iterable[str | None], next_token: str | None = None) -> str:
    """Build the JSON response body for one playlist page."""
    items = [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
    return json.dumps(
        {"items": items} | ({} if next_token is None else {"nextPageToken": next_token})
    )


def videos_body(documents: Iterable) -> str:
    """Build the JSON response body for a video details request."""
    return json.dumps({"items": list(documents)})


def csv_text(
    records: Iterable[Sequence],
    header: Sequence[str] = STAGED_COLUMNS,
    line_end: str = "\n",
) -> str:
    """Serialize a header and records to CSV text using Python's `csv.writer`."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([header, *records])
    return buffer.getvalue()


class LandingBuilder:
    """Builds landing table rows for extract runs and API responses, with increasing response IDs and timestamps."""

    def __init__(self):
        self.tables = {
            name: []
            for name in (
                "extract_runs",
                "channel_responses",
                "playlist_pages",
                "video_responses",
            )
        }
        self._ids = count(1)

    def run(self, run_id: int, channel_id: str) -> None:
        self.tables["extract_runs"].append((run_id, channel_id, at(hours=run_id)))

    def channel(self, run_id: int, channel_id: str, body: str | None, **kwargs) -> None:
        self._land("channel_responses", (run_id, channel_id), body, **kwargs)

    def page(
        self, run_id: int, playlist_id: str, token: str, body: str | None, **kwargs
    ) -> None:
        self._land("playlist_pages", (run_id, playlist_id, token), body, **kwargs)

    def videos(
        self, run_id: int, video_ids: Iterable[str], body: str | None, **kwargs
    ) -> None:
        self._land("video_responses", (run_id, ",".join(video_ids)), body, **kwargs)

    def whole_run(
        self,
        run_id: int,
        channel_id: str,
        documents: Sequence[dict],
        page_size: int = 50,
    ) -> None:
        """Add a complete extract run in which every request succeeds on the first attempt."""
        playlist_id = f"uploads-{channel_id}"
        self.run(run_id, channel_id)
        self.channel(
            run_id,
            channel_id,
            channel_body(playlist_id, videoCount=str(len(documents))),
        )
        pages = list(batched((item["id"] for item in documents), page_size)) or [()]
        tokens = ["", *(f"t{i}" for i in range(1, len(pages))), None]
        for i, video_ids in enumerate(pages):
            self.page(
                run_id, playlist_id, tokens[i], page_body(video_ids, tokens[i + 1])
            )
        for batch in batched(documents, 50):
            self.videos(run_id, (item["id"] for item in batch), videos_body(batch))

    def _land(
        self,
        table: str,
        request: tuple,
        body: str | None,
        status: int | None = 200,
        time: datetime | None = None,
    ) -> None:
        response_id = next(self._ids)
        self.tables[table].append(
            (response_id, *request, time or at(minutes=3 * response_id), status, body)
        )
