"""As-of join: match each row to the latest record at or before its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from videolake.operators.groups import GroupSkew
from videolake.operators.ordered import with_previous_non_null


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    skew: GroupSkew,
    time_column: str,
    id_column: str,
    output_column: str,
) -> DataFrame:
    """Join each `left` row to the latest `right` row in its group at or before its `time_column`.

    The match is added as the struct `output_column`, which is null if there is none. Both sides are unioned
    into one timeline to avoid a many-to-many join within each group.
    `skew` must cover both sides, and `right` timestamps must be unique within a group. `left` rows with the
    same `id_column` value must be exact duplicates, and are deduplicated.
    """
    right_structs = right.select(
        *skew.keys,
        time_column,
        struct(*right.drop(*skew.keys).columns).alias("_reading")
    )
    # Right rows have a null `id_column`, so they sort before left rows with the same timestamp.
    timeline = skew.cluster(
        left.unionByName(right_structs, allowMissingColumns=True)
    ).distinct()
    matched = with_previous_non_null(
        timeline, skew, [time_column, id_column], {output_column: col("_reading")}
    )
    return matched.filter(col("_reading").isNull()).drop("_reading")
