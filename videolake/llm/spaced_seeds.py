"""Word-level spaced seeds, implemented as Spark expressions.

A seed hashes the words at a mask's 1 positions, so substitutions at its 0 positions do not change it (Ma,
Tromp and Li, "PatternHunter", 2002). Sets of word positions around a seed are encoded as bitmasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    explode_outer,
    get,
    getbit,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Seeds are broadcast as a Bloom filter of at most this many 64-bit cells (16 MB including the cell indices).
_FILTER_CELLS = 1 << 20
_FILTER_BITS_PER_SEED = 4


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if `window` aligned words differ in at most `max_substitutions` positions.

    Positions past the end of either text count as mismatches, but an item too short to reach the threshold still
    overlaps if it occurs in full. An item with fewer words than the shortest mask is inconclusive and never matches.
    The `masks` must detect every such window. A seed that occurs more than `max_comparisons` times in the
    benchmark is matched through `expand_seeds` instead, which does not affect the results.
    """

    window: int = 13
    max_substitutions: int = 3
    masks: tuple[str, ...] = ("101111", "111011", "1100001011")
    max_comparisons: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.max_substitutions < self.window <= 32:
            raise ValueError(
                "A window has at most 32 words, and more words than substitutions."
            )
        for positions in combinations(range(self.window), self.min_agreeing):
            self._first_seed(positions)

    @property
    def min_agreeing(self) -> int:
        """The minimum number of matching words in a window."""
        return self.window - self.max_substitutions

    @property
    def margin(self) -> int:
        """The maximum offset of a seed from the start of its window, in words."""
        return self.window - min(map(len, self.masks))

    def completions(self) -> list[list[int]]:
        """Return a bitmask for each minimal set of matches that forms an overlap, grouped by first matching mask."""
        windows = [
            (0, *rest)
            for rest in combinations(range(1, self.window), self.min_agreeing - 1)
        ]
        short_items = [
            range(size) for size in range(self.window - self.margin, self.min_agreeing)
        ]
        by_mask = [[] for _ in self.masks]
        for positions in windows + short_items:
            mask_index, offset = self._first_seed(positions)
            by_mask[mask_index].append(
                sum(1 << (self.margin - offset + pos) for pos in positions)
            )
        return by_mask

    def _first_seed(self, match_positions: Sequence[int]) -> tuple[int, int]:
        """Return the index and window offset of the first mask whose set bits all fall on `match_positions`."""
        for mask_index, mask in enumerate(self.masks):
            for offset in range(self.window - len(mask) + 1):
                if all(
                    offset + pos in match_positions for pos in _set_bit_positions(mask)
                ):
                    return mask_index, offset
        raise ValueError(
            f"No mask survives if only the words {match_positions} of a window agree."
        )


def generate_seeds(
    texts: DataFrame, id_cols: Sequence[str], rule: OverlapRule
) -> DataFrame:
    """Return one row per word position `at` and `mask` index that fits there, with its `seed` and hashed `words`."""
    words, start = col("words"), col("at")
    hashes = transform(
        regexp_extract_all(lower("text"), lit(_WORD), 0), lambda word: xxhash64(word)
    )
    positions = texts.select(*id_cols, hashes.alias("words")).select(
        "*", posexplode_outer(words).alias("at", "word")
    )

    def compute_seed(mask_index: int, mask: str) -> Column:
        selected_words = (words[start + pos] for pos in _set_bit_positions(mask))
        return when(
            start + len(mask) <= F.size(words),
            xxhash64(lit(mask_index), *selected_words),
        )

    seeds = posexplode(
        array(
            *(
                compute_seed(mask_index, mask)
                for mask_index, mask in enumerate(rule.masks)
            )
        )
    )
    return positions.select(*id_cols, words, start, seeds.alias("mask", "seed")).filter(
        "seed is not null"
    )


def seed_context(rule: OverlapRule) -> Column:
    """Build the context struct for a row from `generate_seeds`.

    Contains the `words` of all windows that include the seed (null when out of bounds) and the text's `size`.
    """
    words = (
        get("words", col("at") + offset) for offset in range(-rule.margin, rule.window)
    )
    return struct(array(*words).alias("words"), F.size("words").alias("size"))


def expand_seeds(seeds: DataFrame, context: Column, rule: OverlapRule) -> DataFrame:
    """Expand each `seed` into one per completion of its `mask`, with `bits` marking the `seed_context` words used.

    Expanded seeds skip only as many words as may differ, so a shared seed proves an overlap without verification.
    """
    positions = range(rule.margin + rule.window)
    words = context["words"]
    position_hashes = array(
        *(
            when(words[pos].isNotNull(), xxhash64(lit(pos), words[pos]))
            for pos in positions
        )
    )
    completions = array(
        *(lit(bitmasks).cast("array<bigint>") for bitmasks in rule.completions())
    )[col("mask")]
    selected_hashes = (
        when(getbit("bits", lit(pos)) == 1, col("placed")[pos]).otherwise(0)
        for pos in positions
    )
    expanded = seeds.withColumn("placed", position_hashes).withColumn(
        "bits", explode(completions)
    )
    # Wrap the seed in a generator so Spark evaluates it once, not for every use in a downstream filter or join.
    seed = explode_outer(array(reduce(Column.bitwiseXOR, selected_hashes, col("seed"))))
    return expanded.withColumn("seed", seed).filter("seed is not null")


def filter_candidate_seeds(seeds: DataFrame, reference_seeds: DataFrame) -> DataFrame:
    """Filter `seeds` through a Bloom filter of `reference_seeds`. May keep false positives; `seeds` is not shuffled."""
    cell_index = col("seed").bitwiseAND(_FILTER_CELLS - 1)
    one = lit(1).cast("bigint")
    positions = (
        shiftrightunsigned("seed", 58 - 6 * bit).bitwiseAND(63)
        for bit in range(_FILTER_BITS_PER_SEED)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos.cast("int")) for pos in positions),
    )
    bloom_filter = reference_seeds.groupBy(cell_index.alias("cell")).agg(
        bit_or(bitmask).alias("marks")
    )
    in_filter = (cell_index == col("cell")) & (
        col("marks").bitwiseAND(bitmask) == bitmask
    )
    return seeds.join(broadcast(bloom_filter), in_filter, "left_semi")


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]
