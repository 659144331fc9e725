"""Tests for DataFrame size checks, which measure the data because a small file can hold very many rows."""

from pyspark.sql.functions import lit, spark_partition_id

from tests.comparison import get_physical_plan
from videolake.operators.groups import estimate_group_skew
from videolake.operators.sizes import fits_broadcast, repartition_if_small
from videolake.storage.scratch import materialize


def test_highly_compressed_duplicate_rows_are_skewed_and_not_broadcast(spark):
    df = materialize(spark.range(20_000_000).select(lit("one key").alias("key")))
    assert estimate_group_skew(df, "key").hot.count() == 1
    assert not fits_broadcast(df) and fits_broadcast(df.limit(10))


def test_only_small_input_is_repartitioned_to_default_parallelism(spark, frame):
    repartitioned_df = repartition_if_small(
        frame("id bigint", [(i,) for i in range(100)])
    )
    partition_ids = [
        partition_id
        for _, partition_id in repartitioned_df.select(
            "id", spark_partition_id()
        ).collect()
    ]
    assert (
        len(partition_ids) == 100
        and len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(100_000_000))
    )
