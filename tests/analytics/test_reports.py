"""Tests for report results, using hand-computed expected values, and for their physical plans."""

import re

import pytest

from tests.builders import at, make_snapshot
from tests.comparison import assert_same_rows, get_physical_plan
from videolake.analytics import channels, growth, queries


@pytest.fixture
def polls(frame):
    """Factory that builds snapshots of one video, published on 2024-01-01, from (day, views, title) tuples."""

    def make_snapshots(*specs: tuple):
        overrides = [
            {"fetched_at": at(days=day), "viewCount": str(views), "title": title}
            for day, views, title in specs
        ]
        rows = [
            make_snapshot(i, "v", publishedAt="2024-01-01T00:00:00.5Z", **fields)
            for i, fields in enumerate(overrides)
        ]
        return frame("video_snapshots", rows)

    return make_snapshots


@pytest.fixture
def uploads(frame):
    """Factory that builds one channel's videos from (publish day, views) tuples."""

    def make_uploads(*videos: tuple):
        rows = [
            make_snapshot(
                i,
                f"v{i}",
                publishedAt=f"{at(days=day).isoformat()}Z",
                viewCount=str(views),
            )
            for i, (day, views) in enumerate(videos)
        ]
        return frame("video_snapshots", rows)

    return make_uploads


def test_views_at_age_are_interpolated_but_never_extrapolated(polls):
    estimates = growth.views_at_age(
        polls((0.5, 100, ""), (2.5, 500, ""), (7, 600, ""), (7, 700, ""), (27, 900, ""))
    )
    assert_same_rows(estimates, [("v", 1, "c", 200.0), ("v", 7, "c", 700.0)])


def test_view_rates_do_not_span_title_changes(polls):
    changes = growth.title_change_effect(
        polls((0, 0, "a"), (2, 20, "a"), (3, 500, "b"), (3.5, 550, "b"), (4, 0, "a"))
    )
    assert_same_rows(
        changes,
        [
            ("v", at(days=3), "a", "b", 10.0, 100.0),
            ("v", at(days=4), "b", "a", 100.0, None),
        ],
    )


def test_previous_rank_only_uses_preceding_week(polls):
    trending = growth.weekly_trending(
        polls((0, 10, ""), (6, 15, ""), (7, 35, ""), (21, 36, ""))
    )
    assert_same_rows(
        trending.select("view_gain", "previous_place"), [(5, None), (20, 1), (1, None)]
    )


def test_weekly_streak_spans_year_boundary(uploads):
    cadence = channels.upload_cadence(
        uploads((-8, 0), (-1, 0), (0, 0), (0, 0), (14, 0))
    )
    assert_same_rows(cadence, [("c", 5, 4 * 86_400.0, 14 * 86_400, 4, 3)])


def test_breakout_requires_five_prior_uploads(uploads):
    breakouts = channels.breakout_videos(
        uploads(*enumerate([10, 30, 20, 40, 9_000, 150, 174]))
    )
    assert_same_rows(breakouts, [("v5", "c", 150, 30.0, 5.0)])


def test_view_concentration_handles_totals_that_overflow_int64(uploads):
    concentration = channels.view_concentration(
        uploads(*enumerate([8 * 10**18, 2 * 10**18, 0, 0]))
    )
    assert_same_rows(concentration, [("c", 4, 0.8, 1, 0.65)])


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (queries.views_at_age, 1),
        (queries.title_change_effect, 1),
        (queries.channel_scorecard, 2),
        (queries.upload_cadence, 2),
        (queries.breakout_videos, 2),
        (queries.view_concentration, 2),
        (queries.views_per_subscriber, 2),
    ],
)
def test_reports_prune_description_and_have_expected_shuffle_count(
    spark, odd_lake, report, shuffles
):
    plan = get_physical_plan(report(spark, odd_lake))
    assert not any(
        "description" in read_schema
        for read_schema in re.findall("ReadSchema: .*", plan)
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
