"""A small test lake in which nearly every row is an edge case. All data, including the corrupted text, is synthetic."""

import json
from datetime import date, timedelta
from itertools import count
from random import Random

from tests.builders import (
    MISSING,
    LandingBuilder,
    at,
    channel_body,
    csv_text,
    document,
    page_body,
    make_snapshot,
    videos_body,
)

# "～" sorts before "🎻" by code point, but after it in UTF-16.
TITLES = [
    None,
    "",
    " padded ",
    "plain tune",
    "Plain Tune",
    'say "hi", ok',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "音楽 tune",
    "～ tune",
    "🎻 tune",
    "None",
    "null",
    "café tune 2",
    "#1 tune",
]
LANGUAGES = [None, "", "en", "en", "EN", " en", "en-US", "en_GB", "ja"]
CATEGORY_IDS = [None, "", "10", "10", "10", "23", "34", "010", " 10", "99"]
EDGE_CASE_COUNTS = [
    None,
    "",
    "0",
    "007",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775808",
    " 5 ",
    "\t5\n",
    "5\n",
    "-5",
    "+5",
    "1e3",
    "1.9",
    "abc",
    "١٢",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "junk",
    "2022-07-04",
    " 2022-07-04T01:02:03Z ",
    "2021-03-14T02:30:00Z",
    "2022-06-01T08:00:00.250Z",
    "2020-02-29T00:00:00Z",
    "2021-02-29T00:00:00Z",
    "2021-12-31T24:00:00Z",
    "2021-12-31T23:59:59Z",
    "2022-07",
    "2022-07-04T10:00",
    "2022-07-04T10:00:00+07:00",
    "2022-07-04 10:00:00",
    "TZ",
]
TAGS = [
    None,
    "",
    " ",
    "violin",
    " Violin ",
    "piano",
    "live",
    "solo",
    "音楽",
    "～",
    "🎻",
    "duet",
    "bach",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>Bad gateway</html>",
    '{"items": [{"id": "cut',
    "{}",
    "[]",
    "null",
    '{"items": null}',
    '{"items": {}}',
    '{"items": []} junk',
    "{'items': []}",
    '[{"items": []}]',
]
CATEGORIES = [
    ("10", "Music"),
    ("23", "Comedy"),
    ("34", "Comedy"),
    ("23", "Humour"),
    ("44", "Trailers"),
    ("10", "Music"),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for all tables, skewed towards one channel, one video and one duplicated row."""
    rng = Random(seed)
    staged_rows = [_random_staged_row(rng) for _ in range(150)]
    tables = {
        **_random_responses(rng),
        "video_snapshots": _random_snapshots(rng),
        "staged_videos": staged_rows,
        "warehouse_videos": [_random_warehouse_row(rng) for _ in range(200)],
    }
    for name, rows in tables.items():
        if name != "extract_runs":
            rows += rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 4)
            rng.shuffle(rows)
    return tables | {
        "video_categories": CATEGORIES,
        "bucket_files": _random_bucket_files(rng),
    }


def _count(rng: Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_COUNTS)
        if rng.random() < 0.2
        else str(int(10 ** rng.uniform(1, 7)))
    )


def _random_publish_time(rng: Random) -> str | None:
    published_at = at(days=rng.randint(-30, 50), hours=rng.choice([0, 9, 18]))
    return (
        rng.choice(EDGE_CASE_TIMES)
        if rng.random() < 0.25
        else f"{published_at.isoformat()}Z"
    )


def _random_staged_row(rng: Random) -> tuple:
    attributes = (rng.choice(values) for values in (TITLES, LANGUAGES, CATEGORY_IDS))
    return _random_publish_time(rng), *attributes, _count(rng), _count(rng), _count(rng)


def _random_warehouse_row(rng: Random) -> tuple:
    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    views = maybe_edge_case([None, 0, -5, 2**31 - 1], int(10 ** rng.uniform(2, 6)))
    return (
        rng.choice(TITLES),
        rng.choice(["EN", "None"]),
        maybe_edge_case(
            [None, date(2022, 7, 4)],
            date(2021, 11, 1) + timedelta(days=97 * rng.randrange(6)),
        ),
        maybe_edge_case([None], rng.choice([0, 9, 23])),
        maybe_edge_case([None, "Comedy", "comedy"], "Music"),
        views,
        maybe_edge_case(
            [None, 0, -1, 2**31 - 1], abs(views or 0) // rng.randint(20, 40)
        ),
        maybe_edge_case([None, -1], rng.randrange(50)),
    )


def _random_document(rng: Random, video_id: str) -> dict:
    """Generate a document with all required fields present, though their values may be empty or unparseable."""
    published_at, title, language, category, views, likes, comments = (
        _random_staged_row(rng)
    )
    required = {
        "publishedAt": published_at,
        "title": title,
        "categoryId": category,
        "viewCount": views,
        "likeCount": likes,
    }
    fields = {name: value or "" for name, value in required.items()}
    extra_fields = rng.choice(
        [{}, {}, {"kind": None}, {"Status": {"nested": [1, 2.5, None]}}]
    )
    fields |= {
        "channelId": ["big", "c1", MISSING][len(video_id + fields["title"]) % 3],
        "tags": TAGS[: len(video_id)],
    }
    return (
        document(
            video_id,
            **fields,
            defaultLanguage=language,
            commentCount=comments or MISSING,
        )
        | extra_fields
    )


def _random_snapshots(rng: Random) -> list[dict]:
    video_ids = [f"v{i}" for i in range(50)] + ["V1", "v-_"]
    snapshot_ids, rows = count(1), []
    for video_id in video_ids:
        channel_id = rng.choice(["big", "big", "big", "Big", "c1", "c2", "c3"])
        links = rng.choices([*video_ids, "unknown", video_id], k=rng.randrange(4))
        fields = {
            "publishedAt": _random_publish_time(rng),
            "description": ", ".join(
                f"https://video.example/watch/{link}" for link in links
            )
            or None,
            "tags": (
                rng.choices(TAGS, k=rng.randrange(9)) if rng.random() < 0.9 else None
            ),
        }
        for snapshot_no in range(60 if video_id == "v0" else rng.randint(1, 6)):
            if snapshot_no == 0 or rng.random() < 0.2:
                field_choices = {
                    "title": TITLES,
                    "categoryId": CATEGORY_IDS,
                    "defaultLanguage": LANGUAGES,
                }
                fields |= {
                    name: rng.choice(values) for name, values in field_choices.items()
                }
            # Day 69 is the DST transition, when New York skips from 02:00 to 03:00.
            day = rng.choice([0, 1, 6, 7, 8, 14, 30, 45, 69, 80])
            minute = rng.choice([0, 120, 150, 181])
            fetched_at = at(
                days=day, minutes=minute, microseconds=rng.choice([0, 0, 0, 1])
            )
            delay = timedelta(
                seconds=rng.choice([0, 1.5, 60, 86_400, 86_400.5, 2_000_000])
            )
            counts = {
                name: _count(rng) for name in ("viewCount", "likeCount", "commentCount")
            }
            snapshot_channel_id = "moved" if rng.random() < 0.05 else channel_id
            row = make_snapshot(
                next(snapshot_ids),
                video_id,
                snapshot_channel_id,
                fetched_at,
                fetched_at + delay,
                **fields,
                **counts,
            )
            rows.append(
                row
                | rng.choices(
                    [{}, {"snippet": None}, {"statistics": None}], [20, 1, 1]
                )[0]
            )
    return rows


def _random_responses(rng: Random) -> dict[str, list]:
    landing, run_ids = LandingBuilder(), count(1)

    def add_run(
        channel_id: str,
        num_videos: int = 5,
        page_size: int = 2,
        extra_document: dict | None = None,
    ) -> tuple:
        run_id = next(run_ids)
        video_ids = [f"v{rng.randrange(70)}" for _ in range(num_videos)]
        documents = [_random_document(rng, video_id) for video_id in video_ids] + (
            [extra_document] if extra_document else []
        )
        landing.whole_run(run_id, channel_id, documents, page_size)
        return run_id, video_ids

    for num_videos, page_size in (
        (0, 2),
        (1, 2),
        (50, 50),
        (51, 50),
        (120, 7),
        (5, 2),
        (4, 1),
        (9, 3),
    ):
        add_run("big", num_videos, page_size)
    for missing_fields in ({"likeCount": MISSING}, {"title": None}):
        add_run("c1", extra_document=document("v1", **missing_fields))
    add_run("c1", extra_document={"id": "v2", "snippet": "not an object"})

    # A duplicate batch, an empty page mid-chain and an unreachable page.
    landing.whole_run(next(run_ids), "c2", [document("v3")] * 100)
    run_id, video_ids = add_run("c2", num_videos=4)
    landing.page(run_id, "uploads-c2", "", page_body(video_ids[:2], "empty"))
    landing.page(run_id, "uploads-c2", "empty", page_body([], "t1"))
    landing.page(run_id, "uploads-c2", "stray", page_body(["v9"]))

    # Failed calls never supersede a successful response, whether they come before or after it.
    run_id, video_ids = add_run("c3")
    for status in (None, 403, 429, 500):
        landing.channel(run_id, "c3", channel_body("elsewhere"), status=status)
        landing.page(run_id, "uploads-c3", "t1", None, status=status)
        landing.videos(run_id, video_ids, None, status=status, time=at(days=1))
    landing.videos(
        run_id,
        video_ids,
        json.dumps({"items": [document(None)]}, indent=2),
        time=at(days=69, minutes=150),
    )

    for body in (
        page_body(["v1"], "t1"),
        page_body(["v1"], ""),
        page_body(["v1"], "lost"),
        page_body([None], "t2"),
    ):
        landing.page(add_run("big")[0], "uploads-big", "t1", body)
    for body in MALFORMED_BODIES:
        landing.channel(add_run("c1", 1)[0], "c1", body)
        landing.page(add_run("c2", 3)[0], "uploads-c2", rng.choice(["", "t1"]), body)
        landing.videos(*add_run("c3", 1), body)
    landing.videos(*add_run("c3"), videos_body([None, 7, "text", [], document("v4")]))
    landing.channel(add_run("Big")[0], "Big", channel_body(None))
    landing.run(next(run_ids), "never-called")
    landing.channel(999, "unusable", '{"items": []}')
    landing.page(999, "uploads-big", "", page_body(["v1"]))

    for _ in range(25):
        channel_id = rng.choice(["big", "big", "c1", "c2"])
        body = channel_body(
            f"uploads-{channel_id}", rng.choice(TITLES), subscriberCount=_count(rng)
        )
        landing.channel(
            1000,
            channel_id,
            body,
            time=at(days=rng.choice([1, 7, 30, 69]), minutes=120),
        )
    return landing.tables


def _random_bucket_files(rng: Random) -> list[tuple]:
    uploads = []
    for folder in ["a"] * 4 + list("bcdefgh"):
        rows = [_random_staged_row(rng) for _ in range(rng.randrange(12))]
        field_names = (
            "publishedAt",
            "title",
            "defaultLanguage",
            "categoryId",
            "viewCount",
            "likeCount",
            "commentCount",
        )
        documents = [
            document("v1", **dict(zip(field_names, row))) for row in rows + rows[:2]
        ]
        records = [
            rng.choice(
                [row, row, row[:2], (*row, "extra"), (*row[:4], "1", "1", "1"), ()]
            )
            for row in rows
        ]
        uploads.append(
            (folder, "videos.json", json.dumps(documents, ensure_ascii=False))
        )
        uploads.append(
            (
                folder,
                "videos.csv",
                csv_text(records, line_end=rng.choice(["\n", "\r\n"])),
            )
        )
    category_updates = [
        ("10", "Songs"),
        ("010", 'Say "when", now'),
        ("", "No id"),
        ("50",),
        ("44", "Trailers", "x"),
        ("10", " Pop"),
    ]
    uploads += [
        ("b", "videos.json", '[{"id": "cut'),
        ("c", "videos.json", '{"id": "v1"}'),
        ("d", "videos.json", "[]"),
        ("e", "videos.json", '[null, 7, {"id": "v1"}]'),
        ("f", "videos.csv", "\n"),
        ("g", "videos.csv", csv_text([("x", "y")], header=("title", "publish"))),
        ("only-csv", "videos.csv", ""),
        ("only-json", "videos.json", "[]"),
        (
            "lists",
            "categories.csv",
            "﻿" + csv_text(category_updates, ("id", "title"), "\r\n"),
        ),
        (
            "lists",
            "categories.csv",
            csv_text([("60", "Two\nlines"), ("10", "Late")], ("id", "title")),
        ),
        ("lists", "categories.csv", csv_text([("10", "Ignored")], ("ID", "title"))),
        ("lists", "notes.txt", "id,title\n10,Ignored\n"),
    ]
    return [
        (file_id, folder, name, at(days=file_id // 4 - rng.randrange(2)), content)
        for file_id, (folder, name, content) in enumerate(uploads, 1)
    ]
