"""Resolve pagination cursors across landed playlist pages.

A scan is one run's read of one playlist. It starts at the empty token and follows each page's
`next_token`. Traversal uses pointer doubling, so n pages take log2(n) iterations instead of n.
Normal-sized scans are traversed as arrays within a single row. Longer scans use iterative joins,
so they are never collected into a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    element_at,
    first,
    get,
    length,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

SCAN_KEYS = ("run_id", "playlist_id")
FIRST_TOKEN = ""

# Scan stop reasons: no next token, an already visited token, or an unreadable page.
COMPLETE = "complete"
LOOP = "loop"
BROKEN = "broken"

# At 50 IDs per page, a scan of this length produces a row of about 12 MB.
MAX_PAGES_IN_ROW = 10_000

_PAGE_KEYS = [*SCAN_KEYS, "page_token"]
_WALKED_COLUMNS = [
    *_PAGE_KEYS,
    "next_token",
    "video_ids",
    "page_no",
    "first_pos",
    "ending",
]


def walk_pages(pages: DataFrame) -> DataFrame:
    """Return the pages reachable from the first page of each scan.

    `pages` has one row per scan and `page_token`, with `next_token` and `video_ids` (null if unreadable).
    The result adds `page_no`, `first_pos` (the item count of preceding pages) and the scan's `ending`.
    A scan whose first page is missing or unreadable produces no rows.
    """
    skew = estimate_group_skew(pages, *SCAN_KEYS, max_rows=MAX_PAGES_IN_ROW)
    readable_pages = pages.filter(col("video_ids").isNotNull()).select(
        *_PAGE_KEYS, "next_token", "video_ids"
    )
    if skew.hot is None:
        return _walk_in_array(readable_pages)
    normal_pages, hot_pages = skew.separate(readable_pages)
    return _walk_in_array(normal_pages).unionByName(_walk_by_joins(hot_pages))


def explode_listed_ids(visited_pages: DataFrame) -> DataFrame:
    """Explode visited pages into one row per item, with its `pos` in the scan. Duplicate IDs are preserved."""
    items = visited_pages.select(
        "*", posexplode("video_ids").alias("item_no", "video_id")
    )
    return items.select(
        *SCAN_KEYS,
        (col("first_pos") + col("item_no")).alias("pos"),
        "page_no",
        "video_id",
        "ending",
    )


def summarize_scans(visited_pages: DataFrame) -> DataFrame:
    """Return one row per scan with its `ending`, page count (`pages`) and final next token (`stop_token`)."""
    return visited_pages.groupBy(*SCAN_KEYS).agg(
        first("ending").alias("ending"),
        count("*").alias("pages"),
        max_by("next_token", "page_no").alias("stop_token"),
    )


def _stop_reason(last_token: Column, is_readable: Column) -> Column:
    """Classify why a scan stopped. A final token that points to a readable page implies a cycle."""
    return when(last_token.isNull(), COMPLETE).when(is_readable, LOOP).otherwise(BROKEN)


def _walk_in_array(pages: DataFrame) -> DataFrame:
    """Traverse each scan as an array of pages sorted by token, which puts the first page at index 0."""
    sorted_pages = sort_array(
        collect_list(struct("page_token", "next_token", "video_ids"))
    )
    last_slot = element_at("path", -1)
    visited_pages = (
        pages.groupBy(*SCAN_KEYS)
        .agg(sorted_pages.alias("pages"))
        .filter(get("pages", 0)["page_token"] == FIRST_TOKEN)
        .withColumn("strides", _descending_powers_of_two(F.size("pages")))
        .withColumn("next_slots", transform("pages.next_token", _find_page_index))
        .withColumn("path", _path_from_start())
        .withColumn(
            "ending",
            _stop_reason(
                get("pages", last_slot)["next_token"], get("next_slots", last_slot) >= 0
            ),
        )
        .select(
            *SCAN_KEYS,
            "ending",
            posexplode(transform("path", _page_at)).alias("page_no", "page"),
        )
        .select("*", "page.*")
    )
    preceding_window = (
        Window.partitionBy(*SCAN_KEYS)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return visited_pages.withColumn(
        "first_pos", zeroifnull(F.sum(F.size("video_ids")).over(preceding_window))
    ).select(_WALKED_COLUMNS)


def _descending_powers_of_two(size: Column) -> Column:
    exponents = sequence(length(F.bin(size)) - 1, lit(0))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def _page_at(slot: Column) -> Column:
    return get("pages", slot)


def _find_page_index(token: Column) -> Column:
    """Return the array index of the page with `token` using binary search, or null if not found."""

    def advance(slot: Column, stride: Column) -> Column:
        return when(
            _page_at(slot + stride)["page_token"] <= token, slot + stride
        ).otherwise(slot)

    return aggregate(
        "strides",
        lit(0),
        advance,
        lambda slot: when(_page_at(slot)["page_token"] == token, slot),
    )


def _path_from_start() -> Column:
    """Return the visited page indices in order. In each iteration, `jumps` points `size(path)` pages ahead."""

    def make_state(path: Column, jumps: Column) -> Column:
        return struct(path, jumps).cast("struct<path: array<int>, jumps: array<int>>")

    def double_path(state: Column, _: Column) -> Column:
        def follow_jumps(slots: Column) -> Column:
            return transform(slots, lambda slot: get(state["jumps"], slot))

        return make_state(
            concat(state["path"], follow_jumps(state["path"])),
            follow_jumps(state["jumps"]),
        )

    final_state = aggregate(
        "strides", make_state(array(lit(0)), col("next_slots")), double_path
    )
    # Drop the nulls after the end of the path and the duplicate indices produced by a cycle.
    return array_distinct(array_compact(final_state["path"]))


def _walk_by_joins(pages: DataFrame) -> DataFrame:
    """Traverse materialized pages by iteratively self-joining a table of routes.

    A route links the page `origin` to `page_token`, spanning `page_no` pages and `first_pos` items.
    Routes from the start of the scan have a null origin. On completion, there is one per reachable token.
    """
    start_routes = pages.filter(col("page_token") == FIRST_TOKEN).select(
        *_PAGE_KEYS, lit(None), lit(0), lit(0)
    )
    edges = pages.select(
        *SCAN_KEYS,
        "next_token",
        "page_token",
        lit(1),
        F.size("video_ids").cast("bigint"),
    )
    routes = materialize(
        edges.union(start_routes).toDF(*_PAGE_KEYS, "origin", "page_no", "first_pos")
    )
    max_pages = pages.groupBy(*SCAN_KEYS).count().agg(F.max("count")).first()[0] or 1
    for _ in range((max_pages - 1).bit_length()):
        routes = materialize(_extend_routes(routes))

    visited_pages = pages.join(routes.filter(col("origin").isNull()), _PAGE_KEYS)
    stop_tokens = visited_pages.groupBy(*SCAN_KEYS).agg(
        max_by("next_token", "page_no").alias("page_token")
    )
    stop_tokens = stop_tokens.join(
        pages.select(*_PAGE_KEYS, lit(True).alias("readable")), _PAGE_KEYS, "left"
    )
    stop_reasons = stop_tokens.select(
        *SCAN_KEYS, _stop_reason(col("page_token"), col("readable")).alias("ending")
    )
    return lookup_join(visited_pages, materialize(stop_reasons), SCAN_KEYS).select(
        _WALKED_COLUMNS
    )


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Extend each route with the one starting at its endpoint, also retaining existing routes from the scan start."""
    is_from_start = col("origin").isNull()
    next_routes = routes.filter(~is_from_start).toDF(
        *SCAN_KEYS, "target", "page_token", "pages", "items"
    )
    # Both sides are plain table scans, so AQE can handle the skew when many pages point to the same token.
    extended_routes = routes.join(next_routes, _PAGE_KEYS).select(
        *SCAN_KEYS,
        "target",
        "origin",
        col("page_no") + col("pages"),
        col("first_pos") + col("items"),
    )
    first_visit_aggs = (F.min(name).alias(name) for name in ("page_no", "first_pos"))
    return (
        routes.filter(is_from_start)
        .union(extended_routes)
        .groupBy(*_PAGE_KEYS, "origin")
        .agg(*first_visit_aggs)
    )
