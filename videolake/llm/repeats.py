"""Exact substring deduplication of a corpus using sharded run-length indexes.

A corpus is too large to index in one task, so its sliding windows are sharded to co-locate identical ones. Every
window has an anchor, and windows with the same anchor go to the same group. At first only anchors are shuffled:
text around a unique anchor cannot be a duplicate and is never shuffled. A rare anchor is assigned to the group of
the lowest-hashing text block that contains it, which co-locates near duplicates as long segments. A frequent anchor
gets its own group, where identical segments are combined before the shuffle. Oversized groups are recursively
repartitioned by longer anchors, and ultimately by whole windows. Each shard is therefore small and highly
repetitive, and is searched for matches with its own index.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from videolake.functions.binding import bind
from videolake.llm.anchors import find_anchor_runs
from videolake.llm.rows import join_results, content_hash
from videolake.llm.run_index import long_matches
from videolake.llm.tasks import batched_by_size, map_rows
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

MIN_BYTES = 400
SHARD_BYTES = 1 << 20

# Rare anchors are grouped by text block. Together, these two limits keep a block's group to about one shard.
_BLOCK_BYTES = 8192
_MAX_RARE_OCCURRENCES = 64

_NARROWING = 8
_SPANS = "array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each `text` all substrings of at least `min_bytes` bytes that occur more than once in the corpus.

    Every occurrence is removed, including overlapping ones and repeats within one text; matches never cross document
    boundaries. Adds or overwrites `spans` (the maximal removed byte ranges, [`start`, `end`)) and `kept` (the
    remaining UTF-8 bytes; binary, since a span may split a character). Each row is a separate document regardless of
    its id, so duplicate rows match each other. Null text is treated as empty, and long texts are scanned in full.
    `shard_bytes` limits the amount of text per index and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    data = col("text").cast("binary")
    texts = (
        docs.filter(length(data) >= min_bytes)
        .select(content_hash(), data, lit(1))
        .toDF("key", "data", "copies")
    )
    spans = _repeated_spans(texts, min_bytes, max(1, 2 * min_bytes // 3), shard_bytes)

    removed_spans = coalesce("spans", array().cast(_SPANS))
    remaining_bytes = bind(
        coalesce("row.text", lit("")).cast("binary"),
        lambda text: _remove_spans(text, removed_spans),
    )
    return join_results(
        docs,
        {"key": content_hash()},
        materialize(spans),
        {"spans": removed_spans, "kept": remaining_bytes},
    )


def _repeated_spans(
    texts: DataFrame, window_size: int, choices: int, shard_bytes: int
) -> DataFrame:
    """Find the maximal repeated `spans` per `key` in `texts` (`key`, `data`, `copies`), omitting keys with none."""
    segments = materialize(
        _extract_segments(
            texts, _route_windows(texts, window_size, choices), window_size
        )
    )
    group_sizes = (
        segments.select("group", "piece", "size")
        .distinct()
        .groupBy("group")
        .agg(F.sum("size").alias("size"))
    )
    oversized_groups = materialize(
        group_sizes.filter((col("size") > shard_bytes) & lit(choices > 1)).select(
            "group"
        )
    )

    def deduplicate_segments(join_type: str) -> DataFrame:
        filtered = lookup_join(segments, oversized_groups, ["group"], join_type)
        return filtered.groupBy("group", "piece", "data").agg(
            F.sum("copies").alias("copies")
        )

    matches = _match_in_shards(
        deduplicate_segments("left_anti"), window_size, shard_bytes
    )
    if not oversized_groups.isEmpty():
        remaining = materialize(
            deduplicate_segments("left_semi").select(
                col("piece").alias("key"), "data", "copies"
            )
        )
        matches = matches.union(
            _repeated_spans(
                remaining, window_size, max(1, choices // _NARROWING), shard_bytes
            )
        )
    matched_segments = lookup_join(
        segments.select("key", "offset", "piece"),
        materialize(matches),
        ["piece"],
        "inner",
    )
    absolute_spans = _zip_spans(
        *(
            transform(f"spans.{field}", lambda pos: pos + col("offset"))
            for field in ("start", "end")
        )
    )
    return matched_segments.groupBy("key").agg(
        bind(flatten(collect_set(absolute_spans)), _merge_ranges).alias("spans")
    )


def _route_windows(texts: DataFrame, window_size: int, choices: int) -> DataFrame:
    """Find each text's ranges of consecutive candidate duplicate windows (`stretches`) and assign each to a group."""

    def find_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, data, copies in rows:
            for anchor, start, end, recurs in find_anchor_runs(
                data, window_size, choices
            ):
                yield key, anchor, start, end, copies + recurs

    runs = materialize(
        map_rows(
            texts,
            find_anchors,
            "key binary, anchor bigint, start int, end int, uses bigint",
        )
    )
    block_hash = xxhash64("key", floor(col("start") / _BLOCK_BYTES))
    anchors = runs.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), F.min(block_hash).alias("place")
    )
    is_rare = col("uses") <= _MAX_RARE_OCCURRENCES
    group_key = when(is_rare, col("place")).otherwise(col("anchor"))
    repeated_anchors = materialize(
        anchors.filter(col("uses") > 1).select(
            "anchor", group_key.alias("group"), is_rare.alias("rare")
        )
    )
    runs_by_key = lookup_join(
        runs.drop("uses"), repeated_anchors, ["anchor"], "inner"
    ).groupBy("key")
    sorted_runs = sort_array(collect_set(struct("start", "end", "group", "rare")))
    return materialize(
        runs_by_key.agg(bind(sorted_runs, _merge_adjacent_runs).alias("stretches"))
    )


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge adjacent rare-anchor runs within a block and group. Frequent-anchor runs stay short to deduplicate well."""

    def is_boundary(run: Column, next_run: Column) -> Column:
        same_block = floor(run["start"] / _BLOCK_BYTES) == floor(
            next_run["start"] / _BLOCK_BYTES
        )
        same_rare_group = run["rare"] & (run["group"] == next_run["group"])
        return ~(
            (run["end"] == next_run["start"]) & same_rare_group & same_block
        ).eqNullSafe(True)

    first_runs = F.filter(runs, lambda run, i: is_boundary(get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: is_boundary(run, get(runs, i + 1)))
    return zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _extract_segments(
    texts: DataFrame, routes: DataFrame, window_size: int
) -> DataFrame:
    """Extract the bytes of each range. Segments overlap by less than a window, so no window belongs to two of them."""
    ranges = lookup_join(texts, routes, ["key"], "inner").select(
        "key", "data", "copies", inline("stretches")
    )
    size = col("end") - col("start") + window_size - 1
    segments = ranges.withColumns(
        {"size": size, "data": substring("data", col("start") + 1, size)}
    )
    hashed_segments = segments.withColumns(
        {"piece": content_hash("data"), "offset": col("start")}
    )
    return hashed_segments.select(
        "key", "offset", "group", "piece", "size", "data", "copies"
    )


def _match_in_shards(
    segments: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    def index_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        groups = (list(group) for _, group in groupby(rows, itemgetter(0)))
        for shard in batched_by_size(
            groups, lambda group: sum(len(row[2]) for row in group), shard_bytes
        ):
            _, segment_hashes, texts, copies = zip(*chain.from_iterable(shard))
            for index, matches in groupby(
                long_matches(texts, copies, window_size), itemgetter(0)
            ):
                yield segment_hashes[index], [match[1:] for match in matches]

    # Indexing is expensive relative to its input size, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = segments.repartition(num_partitions, "group").sortWithinPartitions(
        "group"
    )
    return map_rows(partitioned, index_shards, f"piece binary, spans {_SPANS}")


def _merge_ranges(ranges: Column) -> Column:
    """Merge ranges by sorting starts and ends independently and splitting where a start exceeds the previous end."""

    def merge_sorted(spans: Column) -> Column:
        first_spans = F.filter(
            spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
        )
        last_spans = F.filter(
            spans,
            lambda span, i: ~(get(spans, i + 1)["start"] <= span["end"]).eqNullSafe(
                True
            ),
        )
        return _zip_spans(first_spans["start"], last_spans["end"])

    return bind(
        _zip_spans(sort_array(ranges["start"]), sort_array(ranges["end"])), merge_sorted
    )


def _zip_spans(starts: Column, ends: Column) -> Column:
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    # `concat_ws` only accepts strings, but neither it nor the casts validate UTF-8, so the bytes are preserved.
    return concat_ws("", parts).cast("binary")
