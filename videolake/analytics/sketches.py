"""Approximate polling coverage and benchmark quantiles, computed from fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    to_date,
    trunc,
    xxhash64,
)

from videolake.functions.counts import METRICS
from videolake.sources.snapshots import latest_videos
from videolake.storage.tables import KeyedTable

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error of about 0.07%.
KLL_SIZE = 4_096

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_DISTINCT_ID_COLUMNS = {"videos": "video_id", "channels": "channel_id"}


class PollingCoverage(KeyedTable):
    """Table of daily HyperLogLog sketches, one for polled videos and one for polled channels."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "day date, videos binary, channels binary", ["day"]
        )

    def load(self, snapshots: DataFrame) -> None:
        """Merge snapshots into the daily sketches. Loading is idempotent."""
        sketch_aggs = [
            hll_sketch_agg(xxhash64(id_col), HLL_LOG_REGISTERS).alias(name)
            for name, id_col in _DISTINCT_ID_COLUMNS.items()
        ]
        union_aggs = [hll_union_agg(name).alias(name) for name in _DISTINCT_ID_COLUMNS]
        daily_sketches = snapshots.groupBy(to_date("fetched_at").alias("day")).agg(
            *sketch_aggs
        )
        self.merge(
            daily_sketches, lambda combined: combined.groupBy("day").agg(*union_aggs)
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct video and channel counts per day, week and month, using only the stored sketches."""
        period_starts = {
            "day": col("day"),
            "week": trunc("day", "week"),
            "month": trunc("day", "month"),
        }
        period_cols = [start.alias(grain) for grain, start in period_starts.items()]
        return (
            self.read()
            .select(*_DISTINCT_ID_COLUMNS, *period_cols)
            .unpivot(
                list(_DISTINCT_ID_COLUMNS), list(period_starts), "grain", "period_start"
            )
            .groupBy("grain", "period_start")
            .agg(
                *(
                    hll_sketch_estimate(hll_union_agg(name)).alias(name)
                    for name in _DISTINCT_ID_COLUMNS
                )
            )
        )


def count_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate quantiles of the latest views, likes and comments per category. Each is an observed value."""
    counts = (
        latest_videos(snapshots)
        .unpivot("category_id", list(METRICS), "metric", "count")
        .dropna(subset="count")
    )
    sketches = counts.groupBy("category_id", "metric").agg(
        count("*").alias("videos"),
        kll_sketch_agg_bigint("count", KLL_SIZE).alias("sketch"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")
