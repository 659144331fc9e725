"""Spark DDL schemas for API responses, staged files and lake tables."""

# Item schemas for the three response types. The API returns every value as a string, including counts.
CHANNEL_ITEM_SCHEMA = """struct<
    snippet: struct<title: string, country: string>,
    contentDetails: struct<relatedPlaylists: struct<uploads: string>>,
    statistics: struct<viewCount: string, subscriberCount: string, videoCount: string>>"""
PLAYLIST_ITEM_SCHEMA = "struct<contentDetails: struct<videoId: string>>"
STATISTICS_SCHEMA = "struct<viewCount: string, likeCount: string, commentCount: string>"
VIDEO_ITEM_SCHEMA = f"""struct<
    id: string,
    snippet: struct<publishedAt: string, channelId: string, title: string,
                    categoryId: string, defaultLanguage: string>,
    statistics: {STATISTICS_SCHEMA}>"""
VIDEO_ID_ITEM_SCHEMA = "struct<id: string>"

# Snapshots retain more snippet fields than the extract and store the channel id in a separate column.
_SNAPSHOT_SNIPPET_FIELDS = """
    publishedAt: string, title: string, description: string, tags: array<string>,
    categoryId: string, defaultLanguage: string"""
SNAPSHOT_SNIPPET_SCHEMA = f"struct<{_SNAPSHOT_SNIPPET_FIELDS}>"
SNAPSHOT_DOCUMENT_SCHEMA = f"""struct<
    id: string,
    snippet: struct<channelId: string, {_SNAPSHOT_SNIPPET_FIELDS}>,
    statistics: {STATISTICS_SCHEMA}>"""

# Staged CSV columns, in file order, mapped to their source document fields.
STAGED_FIELDS = {
    "publish": "snippet.publishedAt",
    "title": "snippet.title",
    "language": "snippet.defaultLanguage",
    "category": "snippet.categoryId",
    "view": "statistics.viewCount",
    "like": "statistics.likeCount",
    "comments": "statistics.commentCount",
}
STAGED_COLUMNS = tuple(STAGED_FIELDS)
OPTIONAL_STAGED_COLUMNS = ("language", "comments")
STAGED_SCHEMA = ", ".join(f"`{name}` string" for name in STAGED_COLUMNS)

CATEGORY_COLUMNS = ("id", "title")
CATEGORY_SCHEMA = "id string, title string"

WAREHOUSE_TYPES = {
    "title": "string",
    "language": "string",
    "publish_date": "date",
    "publish_hour": "int",
    "yt_category": "string",
    "view_count": "int",
    "like_count": "int",
    "comment_count": "int",
}
WAREHOUSE_COLUMNS = tuple(WAREHOUSE_TYPES)
WAREHOUSE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in WAREHOUSE_TYPES.items()
)

# Key columns that identify a request to each API resource.
CHANNEL_REQUEST_KEY = ("run_id", "channel_id")
PAGE_REQUEST_KEY = ("run_id", "playlist_id", "page_token")
VIDEO_REQUEST_KEY = ("run_id", "requested_ids")
CALL_RESULT_SCHEMA = "fetched_at timestamp_ntz, http_status int, body string"

TABLE_SCHEMAS = {
    "extract_runs": "run_id bigint, channel_id string, triggered_at timestamp_ntz",
    "channel_responses": f"response_id bigint, run_id bigint, channel_id string, {CALL_RESULT_SCHEMA}",
    "playlist_pages": f"response_id bigint, run_id bigint, playlist_id string, page_token string, {CALL_RESULT_SCHEMA}",
    "video_responses": f"response_id bigint, run_id bigint, requested_ids string, {CALL_RESULT_SCHEMA}",
    "video_snapshots": f"""
        snapshot_id bigint, video_id string, channel_id string, fetched_at timestamp_ntz,
        landed_at timestamp_ntz, snippet {SNAPSHOT_SNIPPET_SCHEMA}, statistics {STATISTICS_SCHEMA}""",
    "staged_videos": STAGED_SCHEMA,
    "video_categories": CATEGORY_SCHEMA,
    "warehouse_videos": WAREHOUSE_SCHEMA,
    "bucket_files": "file_id bigint, folder string, file_name string, uploaded_at timestamp_ntz, content string",
}
