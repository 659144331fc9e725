"""Skew-aware joins between a fact table and a dimension table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from videolake.operators.groups import (
    BLOCKS,
    GroupSkew,
    join_null_safe,
    estimate_group_skew,
)
from videolake.operators.sizes import fits_broadcast


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality; `how` is `inner`, `left`, `left_semi` or `left_anti`.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled and hot fact keys are
    salted. Choosing a strategy reads the dimension and the fact keys, so materialize expensive inputs first.
    """
    if fits_broadcast(dimension):
        return join_null_safe(facts, broadcast(dimension), keys, how)
    skew = estimate_group_skew(facts, *keys)
    if skew.hot is None:
        return _shuffled_join(facts, dimension, keys, how)
    return _salted_join(facts, dimension, skew, how)


def _shuffled_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Force a sort-merge join: the planner underestimates compressed and exploded rows and might broadcast either side.
    return join_null_safe(facts, dimension.hint("merge"), keys, how)


def _salted_join(
    facts: DataFrame, dimension: DataFrame, skew: GroupSkew, how: str
) -> DataFrame:
    num_salts = coalesce(col(BLOCKS), lit(1))
    # Unlike a random salt, a hash is stable across task retries. The partition ID spreads out duplicate rows.
    atomic_columns = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *atomic_columns), num_salts)
    salted_facts = skew.with_blocks(facts).withColumn("_salt", salt).drop(BLOCKS)
    replicated_dim = skew.with_blocks(dimension).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _shuffled_join(
        salted_facts, replicated_dim.drop(BLOCKS), [*skew.keys, "_salt"], how
    ).drop("_salt")
