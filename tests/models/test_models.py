"""Tests that models outperform simple baselines on held-out videos and have no target leakage."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, split, when

from tests.builders import make_snapshot
from tests.comparison import assert_same_rows, run_reference_sql
from videolake.functions.times import service_time
from videolake.models import categories, clusters, counts, queries
from videolake.models.categories import predict_category
from videolake.sources.lake import read_table

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)


@pytest.fixture(scope="module")
def videos(medium_lake) -> list[dict]:
    return run_reference_sql("latest_videos", medium_lake)


@pytest.fixture(scope="module")
def snapshots(spark, medium_lake) -> DataFrame:
    return read_table(spark, medium_lake, "video_snapshots")


@pytest.fixture(params=["odd", "one new video", "empty"])
def awkward_lake(request, odd_lake, make_lake) -> str:
    if request.param == "odd":
        return odd_lake
    single_video_rows = [
        make_snapshot(
            1, "v", publishedAt="2024-02-01T00:00:00Z", fetched_at=FEBRUARY, title=None
        )
    ]
    return make_lake(
        video_snapshots=[] if request.param == "empty" else single_video_rows
    )


def is_published_before(video: dict, cutoff: datetime) -> bool:
    return video["published_at"] is not None and video["published_at"] < cutoff


def log_errors(predicted, actual) -> np.ndarray:
    return np.abs(
        np.log1p(np.array(predicted, float)) - np.log1p(np.array(actual, float))
    )


def overwrite_fields(
    snapshots: DataFrame, condition: Column, struct_name: str, *fields: str
) -> DataFrame:
    updated_struct = col(struct_name)
    for field in fields:
        updated_struct = updated_struct.withField(
            field, when(col(struct_name)[field].rlike("^[0-9]+$"), "7")
        )
    return snapshots.withColumn(
        struct_name, when(condition, updated_struct).otherwise(col(struct_name))
    )


def video_id_in(rows: list) -> Column:
    return array_contains(
        split(lit(",".join(row.video_id for row in rows)), ","), col("video_id")
    )


def assert_same_predictions(result_df: DataFrame, expected_rows: list) -> None:
    assert_same_rows(
        [(row[0], row[-1]) for row in result_df.collect()],
        [(row[0], row[-1]) for row in expected_rows],
    )


def test_four_week_forecast_beats_baseline_without_target_leakage(snapshots):
    rows = counts.forecast_four_week_views(snapshots).collect()
    _, early_views, later_views, forecasts = zip(
        *(row for row in rows if row.later_views is not None)
    )
    assert (
        log_errors(forecasts, later_views).mean()
        <= 0.5 * log_errors(early_views, later_views).mean()
    )
    is_after_cutoff = col("fetched_at") > service_time(
        col("snippet.publishedAt")
    ) + timedelta(hours=72)
    masked_df = overwrite_fields(
        snapshots, video_id_in(rows) & is_after_cutoff, "statistics", "viewCount"
    )
    assert_same_predictions(counts.forecast_four_week_views(masked_df), rows)


def test_channel_segments_are_compact_and_converged(snapshots):
    channels = clusters.channel_segments(snapshots).drop("channel_id").collect()
    video_counts, views, likes, segments = np.array(channels).T
    features = np.stack(
        [
            np.log(video_counts),
            np.log1p(views / video_counts),
            np.log((likes + 1) / (views + 1)),
        ],
        axis=1,
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.stack(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    assert (
        np.square(features - centroids[segments]).sum()
        <= 0.55 * np.square(features).sum()
    )


def test_topics_recover_synthetic_themes(frame):
    rng = Random(0)
    views = {"bake": 9, "hike": 99, "sing": 999}
    titles = [
        (theme, rng.sample([theme + suffix for suffix in "abcdef"], 4))
        for theme in views
        for _ in range(30)
    ]
    snapshot_rows = [
        make_snapshot(
            i,
            f"v{i}",
            title=" ".join(["the", *words]),
            categoryId=theme,
            viewCount=str(views[theme]),
        )
        for i, (theme, words) in enumerate([*titles, ("hike", ["unheard"])])
    ]
    topics = clusters.title_topics(
        frame("video_snapshots", snapshot_rows), topics=3
    ).collect()
    expected = [
        (30, "bake", 9.0, 0.1),
        (30, "hike", 99.0, 1.0),
        (30, "sing", 999.0, 10.0),
        (1, "hike", 99.0, 1.0),
    ]
    assert_same_rows([topic[2:] for topic in topics], expected)
    assert all(
        term.startswith(topic.main_category)
        for topic in topics
        for term in (topic.terms or "").split()
    )


def test_topic_vocabulary_includes_rare_recurring_words(frame):
    snapshot_rows = [
        make_snapshot(i, f"v{i}", title=f"w{i // 3}") for i in range(150_000)
    ]
    topics = clusters.title_topics(
        frame("video_snapshots", snapshot_rows), topics=2
    ).collect()
    assert sum(
        topic.videos
        for topic in topics
        if topic.topic != clusters.NO_TOPIC and topic.terms
    ) == len(snapshot_rows)


def test_predicts_best_overall_category_despite_low_rank_per_word(frame):
    examples = [
        (f"{word}{i}", word) for word in "abcdef" for i in range(8) for _ in range(2)
    ]
    examples += [("broad", "a b c d e f")] * 2
    snapshot_rows = [
        make_snapshot(i, f"v{i}", title=title, categoryId=category)
        for i, (category, title) in enumerate(examples)
    ]
    snapshot_rows.append(
        make_snapshot(
            -1, "new", title="a b c d e f", publishedAt="2024-02-01T00:00:00Z"
        )
    )
    assert (
        predict_category(frame("video_snapshots", snapshot_rows))
        .first()
        .predicted_category
        == "broad"
    )
