"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the top `count` rows per group, with a one-based row number in the column named by `place`.

    This is safe for hot keys: for a count up to 1,000, Spark limits each group to that many rows per
    map task before the shuffle (a partial `WindowGroupLimit` in the plan).
    """
    ranked_df = rows.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(place) <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key. Nulls rank lowest; null keys are grouped together."""
    return top_per_group(
        rows, keys, [desc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on `id_column`, assuming that rows with the same ID are identical."""
    return latest_per_key(rows, [id_column], [id_column])
