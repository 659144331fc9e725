"""Running Python inside Spark's tasks, over Arrow batches and with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_BATCH_ROWS = 1024


def apply_text_udf(function: Callable[[bytes], object], result_type: str) -> Column:
    """`function` of the UTF-8 bytes of each `text`. A null text is passed as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def of_text(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py() or b"") for value in texts], arrow_type)

    return of_text(col("text").cast("binary"))


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `function` as tuples. It may yield any number of rows of `schema`."""
    columns = to_arrow_schema(DataType.fromDDL(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for first in range(0, len(batch), _BATCH_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(first, _BATCH_ROWS).columns
                    )
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(function(read(batches)), _BATCH_ROWS):
            yield pa.record_batch(list(zip(*results)), schema=columns)

    # Plans show a Python step under its function's name.
    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def batched_by_size[T](
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Consecutive items in lists whose sizes add up to at most `limit`. A larger item is a list by itself."""
    batch, total = [], 0
    for item in items:
        item_size = size(item)
        if batch and total + item_size > limit:
            yield batch
            batch, total = [], 0
        batch.append(item)
        total += item_size
    if batch:
        yield batch
