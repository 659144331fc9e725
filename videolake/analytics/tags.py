"""Tag frequency and co-occurrence reports, using the latest snapshot of each video."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from videolake.operators.lookup import lookup_join
from videolake.operators.sizes import max_group_rows
from videolake.session import session_settings
from videolake.sources.snapshots import get_latest_tags
from videolake.storage.scratch import materialize

# A frequent-items sketch with m slots has a maximum error of 3.5 / m of all items: here, 0.035% of tag occurrences.
SKETCH_SLOTS = 10_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256

# At about 100 bytes per pair, each task's aggregation hash table takes about 25 MB.
_PAIRS_PER_TASK = 250_000


def tag_pairs(snapshots: DataFrame, min_videos: int = 5) -> DataFrame:
    """Return tag pairs that co-occur in at least `min_videos` videos, with their `lift` (observed / expected count).

    Pairs are generated only within each video's tag list, after pruning tags that are too infrequent to appear
    in the result. Videos are never joined to each other. A list with too many pairs for one task is split across
    several tasks, each of which generates one `part` of the pairs.

    Lists and pairs are shuffled as numeric tag ids. Tag names and counts are joined back only after filtering.
    """
    spark = snapshots.sparkSession
    pairs_per_video = F.pow(size("tags"), 2) / 2
    videos = materialize(get_latest_tags(snapshots).filter(size("tags") > 0))
    num_tagged_videos, max_pairs = videos.agg(
        count("*"), zeroifnull(F.sum(pairs_per_video))
    ).first()
    num_parts = ceil(pairs_per_video / max_group_rows(spark)).cast("int")
    video_tags = videos.select(
        "video_id", "channel_id", num_parts.alias("parts"), explode("tags").alias("tag")
    )
    frequent = (
        video_tags.groupBy("tag")
        .agg(count("*").alias("uses"))
        .filter(col("uses") >= min_videos)
    )
    tag_lookup = materialize(
        frequent.withColumn("tag_no", monotonically_increasing_id())
    )

    pair_counts = _count_pairs(
        lookup_join(video_tags, tag_lookup.drop("uses"), ["tag"], "inner")
    )
    with session_settings(spark, _pair_shuffle_settings(spark, max_pairs)):
        pairs = materialize(pair_counts.filter(col("videos") >= min_videos))

    for side in ("a", "b"):
        side_lookup = tag_lookup.withColumnsRenamed(
            {"tag_no": side, "tag": f"name_{side}", "uses": f"uses_{side}"}
        )
        pairs = lookup_join(pairs, side_lookup, [side], "inner")
    frequency_product = col("uses_a").cast("double") * col("uses_b")
    return pairs.select(
        least("name_a", "name_b").alias("tag_a"),
        greatest("name_a", "name_b").alias("tag_b"),
        "videos",
        "channels",
        (col("videos") / frequency_product * num_tagged_videos).alias("lift"),
    )


def frequent_tags(snapshots: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return tags with an estimated share of at least `min_share` of all tag occurrences, and estimated video counts.

    Each task keeps one fixed-size sketch, so the long tail of tags is neither counted nor shuffled.
    """
    video_tags = get_latest_tags(snapshots).select(explode("tags").alias("tag"))
    sketch = call_function("approx_top_k_accumulate", col("tag"), lit(SKETCH_SLOTS))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(SKETCH_SLOTS)
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(1 / min_share))
    )
    return (
        video_tags.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("uses"))
        # Group by a constant: a global aggregate would also run the merge on empty partitions, which fails in Spark.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("uses").alias("uses"))
        .select("uses", inline(top_k))
        .filter(col("count") >= min_share * col("uses"))
        .select(col("item").alias("tag"), col("count").alias("videos"))
    )


def _count_pairs(uses: DataFrame) -> DataFrame:
    """Count the `videos` and distinct `channels` for each pair of co-occurring tag ids, where `a` < `b`."""
    tag_lists = (
        uses.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .groupBy("video_id", "channel_id", "parts", "part")
        .agg(sort_array(collect_list("tag_no")).alias("tags"))
    )
    return (
        tag_lists.filter(col("part") < size("tags"))
        .withColumn("at", explode(sequence("part", size("tags") - 1, "parts")))
        .withColumn("a", get("tags", "at"))
        .withColumn("b", explode(F.slice("tags", col("at") + 2, size("tags"))))
        .groupBy("a", "b")
        .agg(count("*").alias("videos"), count_distinct("channel_id").alias("channels"))
    )


def _pair_shuffle_settings(spark: SparkSession, pairs: float) -> dict[str, str]:
    """Return settings that scale the shuffle partition count to the number of pairs, capped at the session's value.

    AQE coalescing is disabled because it merges partitions by byte size, which would put too many of these narrow
    rows into one task's memory.
    """
    required_partitions = max(
        math.ceil(pairs / _PAIRS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(
        required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
