"""Detect data skew by finding hot groups: keys with more rows than a single task should process.

Operators take a `GroupSkew` estimate and use standard Spark windows, aggregations and joins when no group
is hot. The estimate only affects how work is distributed; it never changes results.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count

from videolake.operators.sizes import fits_broadcast, fits_one_task, max_group_rows
from videolake.storage.scratch import materialize

# In a very large table every task has many rows, so a hot group must also exceed this fraction of the
# total row count. This keeps the number of hot groups below 50,000 and of blocks below 100,000.
MIN_HOT_SHARE = 1 / 50_000

# Expected sample size of a group at the skew threshold. A group twice as large is almost never missed.
_SAMPLED_ROWS_PER_GROUP = 64

BLOCKS = "_blocks"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GroupSkew:
    """Grouping columns and their hot keys, with the number of blocks to split each hot key into."""

    keys: tuple[str, ...]
    hot: DataFrame | None = None

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys unless they are skewed, so finer downstream groupings share one shuffle."""
        return df.repartition(*self.keys) if self.hot is None else df

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add the block count of each row's group, or null if the group is not hot."""
        hot_keys = broadcast(self.hot) if fits_broadcast(self.hot) else self.hot
        return join_null_safe(df, hot_keys, self.keys, "left")

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into normal and hot-key rows. Both are materialized, so pass only the required columns."""
        tagged_df = materialize(self.with_blocks(df))
        is_hot = col(BLOCKS).isNotNull()
        return tagged_df.filter(~is_hot).drop(BLOCKS), tagged_df.filter(is_hot).drop(
            BLOCKS
        )

    def total_blocks(self) -> int:
        """Return the total block count across all hot groups."""
        return self.hot.agg(F.sum(BLOCKS)).first()[0] or 1


def estimate_group_skew(
    df: DataFrame, *keys: str, max_rows: int | None = None
) -> GroupSkew:
    """Detect hot keys by estimating group sizes from a sample of the key columns.

    The estimate also applies to any DataFrame with no more rows per key, so prefer a raw table, where only
    the key columns are scanned, to a derived one. `max_rows` is a hard limit that does not scale with
    table size.
    """
    if fits_one_task(df):
        return GroupSkew(keys)
    threshold = max_group_rows(df.sparkSession)
    threshold = min(threshold, max_rows or threshold)
    fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / threshold)
    sample = df.select(*keys).sample(fraction=fraction, seed=1)
    group_sizes = sample.groupBy(*keys).agg((count("*") / fraction).alias("_rows"))
    largest_size, total_rows = group_sizes.agg(F.max("_rows"), F.sum("_rows")).first()
    if max_rows is None:
        threshold = max(threshold, (total_rows or 0) * MIN_HOT_SHARE)
    if (largest_size or 0) <= threshold:
        return GroupSkew(keys)
    _log.info(
        "Splitting the hot groups of %s; the largest has about %.0f of %.0f rows.",
        keys,
        largest_size,
        total_rows,
    )
    hot_keys = group_sizes.filter(col("_rows") > threshold).select(
        *keys, ceil(col("_rows") / threshold).alias(BLOCKS)
    )
    return GroupSkew(keys, materialize(hot_keys))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
