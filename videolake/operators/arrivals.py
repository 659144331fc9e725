"""Split a table into batches by arrival time to backfill an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from videolake.functions.times import timestamp_ntz_literal


def split_by_time(df: DataFrame, time_column: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into equal intervals of the non-null `time_column`, oldest first. Each row is in exactly one batch."""
    min_time, max_time = df.agg(F.min(time_column), F.max(time_column)).first()
    if min_time is None:
        return [df] * num_batches
    cutoffs = (
        min_time + (max_time - min_time) * i / num_batches
        for i in range(1, num_batches)
    )
    predicates = [
        lit(True),
        *(
            col(time_column) >= timestamp_ntz_literal(cutoff.isoformat())
            for cutoff in cutoffs
        ),
        lit(False),
    ]
    return [
        df.filter(at_or_after_start & ~at_or_after_end)
        for at_or_after_start, at_or_after_end in pairwise(predicates)
    ]
