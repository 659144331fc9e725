"""Map-side deduplication to reduce hot-key skew in stateful streams."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def keep_latest_per_batch(
    df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Within each Arrow batch, keep the row with the highest `order_by` values for each non-null `key`.

    Unlike aggregations, streaming `dropDuplicates` and custom stateful operators have no map-side combine, so this adds one.
    """
    sort_keys = [(name, "descending") for name in (key, *order_by)]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_indices = pc.sort_indices(batch.select([key, *order_by]), sort_keys)
            keys = batch[key].take(sorted_indices)
            yield batch.take(
                sorted_indices.filter(
                    pa.concat_arrays(
                        [pa.array([True]), pc.not_equal(keys[1:], keys[:-1])]
                    )
                )
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on `id_col`, however late duplicates arrive. Most are dropped before the shuffle."""
    return keep_latest_per_batch(df, id_col).dropDuplicates([id_col])
