"""Batch ordered video ids into detail requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

# Maximum number of ids the API accepts in one detail request.
BATCH_SIZE = 50


def batch_ids(
    pages: DataFrame, keys: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the ids in each `keys` group into batches of `batch_size`. Only the last batch can be smaller.

    Each row of `pages` holds any number of consecutive `video_ids`, starting at the zero-based offset `first_pos`.
    The result has `batch_no`, `id_count` and the comma-separated `requested_ids`. Pages are sliced at batch
    boundaries, so the shuffle moves slices rather than individual ids or entire lists.
    """
    page_offset = col("first_pos")
    page_size = size("video_ids")
    batch_numbers = sequence(
        floor(page_offset / batch_size),
        floor((page_offset + page_size - 1) / batch_size),
    )
    batch_start = col("batch_no") * batch_size - page_offset
    slice_start = greatest(batch_start, lit(0))
    id_slice = F.slice(
        "video_ids", slice_start + 1, batch_start + batch_size - slice_start
    )
    ordered_ids = flatten(
        sort_array(collect_list(struct(page_offset, id_slice.alias("ids"))))["ids"]
    )
    return (
        pages.filter(page_size > 0)
        .withColumn("batch_no", explode(batch_numbers))
        .groupBy(*keys, "batch_no")
        .agg(
            size(ordered_ids).alias("id_count"),
            array_join(ordered_ids, ",").alias("requested_ids"),
        )
        .withColumn("batch_no", col("batch_no").cast("int"))
    )
