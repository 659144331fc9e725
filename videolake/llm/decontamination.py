"""Detect benchmark contamination in training text using spaced seeds, which tolerate some word substitutions.

When a document and a benchmark item share a seed, the surrounding words are compared. A boilerplate phrase would
cause a join explosion between all documents and items that contain it, so seeds that are frequent in the benchmark
are instead expanded into seeds that only overlapping texts share. Everything runs as native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    length,
    lit,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from videolake.functions.binding import bind
from videolake.llm.rows import join_results, content_hash, pack_row_struct
from videolake.llm.spaced_seeds import (
    OverlapRule,
    expand_seeds,
    filter_candidate_seeds,
    generate_seeds,
    seed_context,
)
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

_DOCUMENT_KEYS = ("doc_id", "content")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlapping passages between `docs` (`doc_id`, `text`) and `benchmark` (`item_id`, `text`).

    Returns one row per document-item alignment: `doc_id`, `content` (the text's `content_hash`), `item_id`,
    `start` and `end` (zero-based word offsets of the matching span, end exclusive), and `item_start`.
    Words are case-insensitive runs of letters and digits, and texts can be any length. Null and empty texts never
    match. Duplicate rows count once, null is treated as a regular id, and other columns are ignored.
    """
    alignments = _merge_aligned_windows(
        _find_matches(docs, benchmark, rule, every_item=True), "item_id"
    )
    return alignments.withColumn("item_start", col("start") + col("shift")).drop(
        "shift"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Annotate every row with a summary of its `find_overlaps` results, replacing any columns of the same names.

    Adds `contaminated`, `item_ids` (sorted ascending) and `overlap_words` (the length of the longest overlap).
    """
    overlaps = find_overlaps(docs, benchmark, rule).groupBy("content")
    summary = overlaps.agg(
        collect_set("item_id").alias("items"),
        F.max(col("end") - col("start")).alias("words"),
    )
    columns = {
        "contaminated": col("words").isNotNull(),
        "item_ids": coalesce(sort_array("items"), array()),
        "overlap_words": zeroifnull("words"),
    }
    return join_results(
        docs, {"content": content_hash()}, materialize(summary), columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` that `find_overlaps` would match and return the rest unchanged.

    The cost per document does not grow with the number of items that share a passage.
    """
    contaminated = materialize(
        _find_matches(docs, benchmark, rule, every_item=False)
        .select("content")
        .distinct()
    )
    return lookup_join(
        pack_row_struct(docs, {"content": content_hash()}),
        contaminated,
        ["content"],
        "left_anti",
    ).select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, every_item: bool
) -> DataFrame:
    """Return each document's matching windows: `start`, `end`, `item_id` and `shift` (document-to-item word offset).

    If `every_item` is false, a passage shared by several items may be reported for only one of them.
    """
    item_seeds = generate_seeds(
        benchmark.select("item_id", "text").distinct(), ["item_id"], rule
    )
    item_position = col("at").alias("item_at")
    context = seed_context(rule)
    index = materialize(
        item_seeds.select(
            "seed", "mask", "item_id", item_position, context.alias("wanted")
        )
    )

    # Document text is not shuffled up to this point. Only the context of candidate hits is passed downstream.
    texts = docs.select("doc_id", content_hash().alias("content"), "text")
    candidates = filter_candidate_seeds(
        generate_seeds(texts, _DOCUMENT_KEYS, rule), index
    )
    hits = materialize(
        candidates.select(*_DOCUMENT_KEYS, "seed", "mask", "at", context.alias("found"))
    )

    frequent_seeds = (
        index.groupBy("seed")
        .count()
        .filter(col("count") > rule.max_comparisons)
        .select("seed")
    )
    if frequent_seeds.isEmpty():
        return _match_by_comparison(hits, index, rule)
    frequent_seeds = materialize(frequent_seeds)
    rare_inputs = (
        lookup_join(df, frequent_seeds, ["seed"], "left_anti") for df in (hits, index)
    )
    frequent_inputs = (
        lookup_join(df, frequent_seeds, ["seed"], "left_semi") for df in (hits, index)
    )
    return _match_by_comparison(*rare_inputs, rule).unionByName(
        _match_by_seed_completion(*frequent_inputs, rule, every_item)
    )


def _match_by_comparison(
    hits: DataFrame, index: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Find matches by comparing the windows around each hit, word by word, with every item that shares its seed."""
    match_bits = sum(
        when(col("found.words")[i] == col("wanted.words")[i], 1 << i)
        .otherwise(0)
        .cast("bigint")
        for i in range(rule.margin + rule.window)
    )
    window_masks = array(
        *(
            lit(((1 << rule.window) - 1) << offset).cast("bigint")
            for offset in range(rule.margin + 1)
        )
    )
    windows = bind(
        match_bits,
        lambda bits: transform(window_masks, lambda mask: bits.bitwiseAND(mask)),
    )
    matching_windows = explode(
        F.filter(windows, lambda bits: _meets_match_threshold(bits, rule))
    )
    verified = lookup_join(hits, index, ["seed"], "inner").withColumn(
        "bits", matching_windows
    )
    return verified.select(*_DOCUMENT_KEYS, "item_id", *_alignment_columns(rule))


def _match_by_seed_completion(
    hits: DataFrame, index: DataFrame, rule: OverlapRule, every_item: bool
) -> DataFrame:
    """Find matches by joining on expanded seeds, which need no further verification.

    Seeds that occur in the same items at the same relative offsets share a group id, `crowd`. A document's windows
    are merged per group before joining to the items, so a long passage yields one row per item instead of per seed.
    """
    item_seeds = expand_seeds(index, col("wanted"), rule).filter(
        _meets_match_threshold(col("bits"), rule)
    )
    item_seeds = item_seeds.select("seed", "item_id", "item_at")
    item_seeds = materialize(
        item_seeds.distinct() if every_item else item_seeds.dropDuplicates(["seed"])
    )
    doc_seeds = filter_candidate_seeds(
        expand_seeds(hits, col("found"), rule), item_seeds
    )
    doc_seeds = materialize(doc_seeds.select(*_DOCUMENT_KEYS, "seed", "at", "bits"))
    item_seeds = materialize(
        lookup_join(
            item_seeds,
            materialize(doc_seeds.select("seed").distinct()),
            ["seed"],
            "left_semi",
        )
    )

    min_positions = materialize(
        item_seeds.groupBy("seed").agg(F.min("item_at").alias("first"))
    )
    seed_offsets = lookup_join(item_seeds, min_positions, ["seed"]).withColumn(
        "lag", col("item_at") - col("first")
    )
    group_id = bit_xor(xxhash64("item_id", "lag")).alias("crowd")
    seed_groups = materialize(
        seed_offsets.groupBy("seed", col("first").alias("item_at")).agg(group_id)
    )
    group_items = materialize(
        lookup_join(seed_offsets, seed_groups, ["seed"])
        .select("crowd", "item_id", "lag")
        .distinct()
    )

    group_matches = lookup_join(doc_seeds, seed_groups, ["seed"], "inner").select(
        *_DOCUMENT_KEYS, "crowd", *_alignment_columns(rule)
    )
    item_matches = lookup_join(
        materialize(_merge_aligned_windows(group_matches, "crowd")),
        group_items,
        ["crowd"],
        "inner",
    )
    return item_matches.withColumn("shift", col("shift") + col("lag")).drop(
        "crowd", "lag"
    )


def _meets_match_threshold(bits: Column, rule: OverlapRule) -> Column:
    return bit_count(bits) >= least(lit(rule.min_agreeing), col("wanted.size"))


def _alignment_columns(rule: OverlapRule) -> list[Column]:
    """Derive `shift`, `start` and `end` for `bits`, the bitmask of matching words around a seed."""
    bits = col("bits")
    context_start = col("at") - rule.margin
    return [
        (col("item_at") - col("at")).alias("shift"),
        (context_start + bit_count(bitwise_not(bits).bitwiseAND(bits - 1))).alias(
            "start"
        ),
        (context_start + length(F.bin(bits))).alias("end"),
    ]


def _merge_aligned_windows(windows: DataFrame, group_col: str) -> DataFrame:
    alignments = windows.groupBy(*_DOCUMENT_KEYS, group_col, "shift")
    return alignments.agg(F.min("start").alias("start"), F.max("end").alias("end"))
