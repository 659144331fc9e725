"""Exact distinct counts of numeric IDs using bitmap aggregation.

IDs that differ only in their low six bits share a `word` index and are stored in one 64-bit bitmap. Grouping by
word deduplicates rows before the shuffle, and sequential IDs need just over one bit of state each. Streaming
`dropDuplicates` would shuffle every duplicate and keep a state row per ID.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
    when,
)

_WORD_BITS = 6


def bitmap_word_index(id_col: str) -> Column:
    """Return the ID's bitmap word index as the grouping key `word`."""
    return shiftright(id_col, _WORD_BITS).alias("word")


def id_bitmap_agg(id_col: str, where: Column | None = None) -> Column:
    """Aggregate the IDs of one word into a bitmap, optionally including only rows that match `where`."""
    bit_position = pmod(id_col, lit(2**_WORD_BITS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    return bit_or(bit_mask if where is None else when(where, bit_mask).otherwise(0))


def id_count(bitmap_col: str) -> Column:
    """Count distinct IDs by summing the set bits of each bitmap. Expects one bitmap per word."""
    return F.sum(bit_count(bitmap_col))
