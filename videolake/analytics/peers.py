"""Approximate nearest-neighbour search for channels, based on the Jaccard similarity of their tag sets.

Comparing all channels that share a tag would be quadratic in the number of channels using a popular tag. Instead,
each tag's channels are sorted by a slice of their MinHash signatures, which places similar sets close together,
and each is compared with a few neighbours in that order (based on Bawa, Condie and Ganesan, "LSH Forest", 2005).
The cost is linear in the number of (channel, tag) rows. Candidate selection is approximate, but similarities are
computed exactly over all tags.

Candidate pairs far outnumber channels, so pairs use numeric surrogate keys, and a tag set is shuffled once per
block of peers rather than once per pair.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from videolake.operators.groups import estimate_group_skew
from videolake.operators.lookup import lookup_join
from videolake.operators.ordered import with_bounded_window_columns
from videolake.operators.selection import top_per_group
from videolake.sources.snapshots import get_latest_tags
from videolake.storage.scratch import materialize

NUM_NEIGHBOURS = 4
# A channel appears in one sort order per tag, or in several per tag if it has fewer tags than this.
MIN_SORT_ORDERS = 24

_SIGNATURE_HASHES = 32
_SORT_HASHES = 4

# Tag sets up to this size are intersected as arrays, and larger ones with a join. Both give the same counts.
MAX_ARRAY_TAGS = 1024

# Approximate maximum number of tags (8 bytes each) per block of peers. One task holds a block in memory.
BLOCK_TAGS = 4_000_000

_PAIR_KEYS = ["channel", "peer"]


def similar_channels(
    snapshots: DataFrame, top_n: int = 5, min_tags: int = 5
) -> DataFrame:
    """Return up to `top_n` peers, ranked by similarity, for each channel with at least `min_tags` distinct tags."""
    exploded_tags = get_latest_tags(snapshots).select(
        "channel_id", explode("tags").alias("tag")
    )
    channel_tags = materialize(
        exploded_tags.withColumn("tag", xxhash64("tag")).distinct()
    )
    minhashes = (F.min(xxhash64(lit(seed), "tag")) for seed in range(_SIGNATURE_HASHES))
    signatures = channel_tags.groupBy("channel_id").agg(
        count("*").alias("tags"), array(*minhashes).alias("signature")
    )
    # Sort so that the surrogate keys increase with channel_id and break ties the same way.
    eligible = signatures.filter(col("tags") >= min_tags).orderBy("channel_id")
    channels = materialize(
        eligible.withColumn("channel", monotonically_increasing_id())
    )
    eligible_tags = lookup_join(channel_tags, channels, ["channel_id"], "inner").drop(
        "channel_id"
    )

    pairs = materialize(_generate_candidate_pairs(eligible_tags))
    keyed_tags = materialize(eligible_tags.drop("signature"))
    is_small = col("peer_tags") <= MAX_ARRAY_TAGS
    small = pairs.filter(is_small)
    large = pairs.filter(~is_small)
    overlaps = _shared_tags_by_arrays(small, keyed_tags).union(
        _shared_tags_by_join(large, keyed_tags.select("channel", "tag"))
    )
    similarity = col("shared") / (col("tags") + col("peer_tags") - col("shared"))
    reversed_pair = struct(col("peer").alias("channel"), col("channel").alias("peer"))
    directed = overlaps.select(
        inline(array(struct(*_PAIR_KEYS), reversed_pair)),
        similarity.alias("similarity"),
    )
    top_peers = materialize(
        top_per_group(directed, ["channel"], [desc("similarity"), "peer"], top_n)
    )
    for key in _PAIR_KEYS:
        top_peers = lookup_join(
            top_peers,
            channels.select("channel", "channel_id").toDF(key, f"{key}_id"),
            [key],
            "inner",
        )
    return top_peers.select("channel_id", "peer_id", "place", "similarity")


def _generate_candidate_pairs(channel_tags: DataFrame) -> DataFrame:
    """Return the distinct channel pairs that are neighbours in any sort order. `peer` is the one with more tags."""
    slice_start = pmod(F.hash("tag", "turn"), lit(_SIGNATURE_HASHES)) + 1
    replicated = channel_tags.withColumn(
        "turn", explode(sequence(lit(1), F.ceil(MIN_SORT_ORDERS / col("tags"))))
    )
    replicated = replicated.withColumn(
        "signature",
        F.slice(concat("signature", "signature"), slice_start, _SORT_HASHES),
    )
    current = struct("tags", "channel")
    lag_offsets = range(1, NUM_NEIGHBOURS + 1)
    neighbours = with_bounded_window_columns(
        replicated,
        estimate_group_skew(replicated, "tag", "turn"),
        ["signature", "channel"],
        lambda window: {
            "others": array(
                *(lag(current, offset).over(window) for offset in lag_offsets)
            )
        },
        reach=NUM_NEIGHBOURS,
    )
    pairs = neighbours.withColumn("other", explode(array_compact("others")))
    canonical_pairs = pairs.select(
        least(current, "other").alias("smaller"),
        greatest(current, "other").alias("larger"),
    )
    return (
        canonical_pairs.select("smaller.*", "larger.*")
        .toDF("tags", "channel", "peer_tags", "peer")
        .distinct()
    )


def _shared_tags_by_arrays(pairs: DataFrame, channel_tags: DataFrame) -> DataFrame:
    """Count each pair's shared tags by array intersection.

    The smaller tag set is shuffled once to each block that contains its peers, then paired with them locally.
    """
    small_set_tags = channel_tags.filter(col("tags") <= MAX_ARRAY_TAGS)
    tag_sets = materialize(
        small_set_tags.groupBy("channel").agg(collect_list("tag").alias("set"))
    )
    num_blocks = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        ceil(small_set_tags.count() / BLOCK_TAGS),
    )
    block = pmod(F.hash("peer"), lit(num_blocks)).alias("block")

    peers_by_block = (
        pairs.repartition("channel")
        .groupBy("channel", block)
        .agg(collect_list("peer").alias("peers"))
    )
    probe_side = peers_by_block.join(
        tag_sets.hint("shuffle_hash"), "channel"
    ).repartitionById(num_blocks, "block")
    build_side = (
        tag_sets.toDF("peer", "peer_set")
        .select("*", block)
        .repartitionById(num_blocks, "block")
    )
    # Both sides are co-partitioned by block, so this join neither shuffles nor sorts the sets duplicated by explode.
    joined = probe_side.withColumn("peer", explode("peers")).join(
        build_side.hint("shuffle_hash"), ["block", "peer"]
    )
    with_sizes = joined.withColumns(
        {"tags": size("set"), "peer_tags": size("peer_set")}
    )
    return with_sizes.select(
        *pairs.columns, size(array_intersect("set", "peer_set")).alias("shared")
    )


def _shared_tags_by_join(pairs: DataFrame, uses: DataFrame) -> DataFrame:
    """Count each pair's shared tags by semi-joining the smaller tag set against the larger one."""
    probe_side = lookup_join(uses, pairs, ["channel"], "inner")
    shared_tags = probe_side.join(
        uses.toDF("peer", "tag"), ["peer", "tag"], "left_semi"
    )
    return shared_tags.groupBy(pairs.columns).agg(count("*").alias("shared"))
