"""Linear regression on log-transformed counts.

Training rows hold their log count in the `label` column. It is null for all other rows, which prevents
target leakage into the features or the fitted model.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

# Minimal ridge penalty that keeps the fit solvable with constant or collinear features.
_RIDGE = 1e-4
# Log of the maximum signed 64-bit integer.
_MAX_LOG1P_COUNT = 43.7


def with_group_effect(
    df: DataFrame, key: str, target: Column, output_column: str, prior_rows: float
) -> DataFrame:
    """Add a leave-one-out target encoding of `key`, centred on the global training mean of `target`.

    Excluding the current row keeps its label from leaking into the feature. The effect shrinks towards 0 as if the
    group had `prior_rows` extra rows at the global mean. `df` is read several times, so materialize it first.
    """
    group_stats = materialize(
        df.groupBy(key).agg(F.sum(target).alias("_sum"), count(target).alias("_count"))
    )
    global_mean = (
        group_stats.agg(try_divide(F.sum("_sum"), F.sum("_count"))).first()[0] or 0.0
    )
    loo_count = col("_count") - target.isNotNull().cast("int")
    residual_sum = zeroifnull("_sum") - zeroifnull(target) - loo_count * global_mean
    return (
        lookup_join(df, group_stats, [key])
        .withColumn(output_column, residual_sum / (loo_count + prior_rows))
        .drop("_sum", "_count")
    )


def fit_linear(df: DataFrame, features: Sequence[Column]) -> Column:
    """Fit `label` by least squares in one pass and return the prediction expression, or 0 with no training rows."""
    feature_names = [f"feature_{i}" for i in range(len(features))]
    train_df = (
        df.dropna(subset="label")
        .select("label", *features)
        .toDF("label", *feature_names)
    )
    if train_df.isEmpty():
        return lit(0.0)
    features_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(train_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(features_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def log1p_to_count(log_count: Column) -> Column:
    """Invert `log1p`, clamping to a finite, non-negative count."""
    return expm1(least(greatest(log_count, lit(0.0)), lit(_MAX_LOG1P_COUNT)))
