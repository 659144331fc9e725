"""Data quality checks for staged rows before type conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    greatest,
    length,
    lit,
    min_by,
    struct,
    when,
)

from videolake.functions.counts import staged_count, total
from videolake.functions.text import OTHER_LANGUAGE, base_language, recode_language
from videolake.functions.times import staged_time
from videolake.operators.lookup import lookup_join
from videolake.plans.transform import category_names
from videolake.storage.scratch import materialize_parquet
from videolake.storage.versions import DATA, VersionedFolder

QUARANTINE = "quarantine"


def with_failure_reasons(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the columns that would convert to null. It is empty for valid rows."""
    known_categories = (
        category_names(categories)
        .select("category", lit(True).alias("listed"))
        .distinct()
    )
    failure_conditions = {
        "publish": staged_time(col("publish")).isNull(),
        "category": col("listed").isNull(),
        "view": staged_count(col("view")).isNull(),
        "like": staged_count(col("like")).isNull(),
        "comments": staged_count(col("comments")).isNull() & (col("comments") != ""),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return lookup_join(staged, known_categories, ["category"]).select(
        *staged.columns, reasons.alias("reasons")
    )


def quarantine(
    staged: DataFrame, categories: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and invalid rows to two folders that are committed together, and return both as written."""
    validated = with_failure_reasons(staged, categories)
    is_valid = col("reasons") == ""
    with VersionedFolder(staged.sparkSession, output_path).new_version() as path:
        valid_df = materialize_parquet(
            validated.filter(is_valid).drop("reasons"), f"{path}/{DATA}"
        )
        return valid_df, materialize_parquet(
            validated.filter(~is_valid), f"{path}/{QUARANTINE}"
        )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each string column's exact null count, distinct count, length range and mode in a single scan."""
    counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add zero counts so that every column appears in the profile even when the table is empty.
    zero_counts = df.sparkSession.tvf.explode(lit(df.columns)).select(
        "*", lit(None), lit(0)
    )
    value, count = col("value"), col("count")
    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            total(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
                "top_value"
            ),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def category_coverage(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Report each category id's lookup status (ok, unknown, repeated or unused) and its row count after the join."""
    staged_ids = staged.select(
        col("category").alias("category_id"), lit(True).alias("is_staged")
    )
    counts = (
        staged_ids.union(categories.select("id", lit(False)))
        .groupBy("category_id")
        .agg(
            count_if("is_staged").alias("staged_rows"),
            count_if(~col("is_staged")).alias("listed_rows"),
        )
    )
    usage = col("staged_rows")
    matches = col("listed_rows")
    status = (
        when(matches == 0, "unknown")
        .when(usage == 0, "unused")
        .when(matches > 1, "repeated")
        .otherwise("ok")
    )
    return counts.withColumns(
        {"status": status, "result_rows": usage * greatest(matches, lit(1))}
    )


def language_recode_loss(staged: DataFrame) -> DataFrame:
    """Return each staged language with its warehouse code and row share, flagging unrecognised English variants."""
    counts = staged.groupBy("language").agg(F.count("*").alias("row_count"))
    recoded = recode_language(col("language"))
    base = base_language(col("language"))
    return counts.select(
        "language",
        recoded.alias("recoded"),
        base.alias("base_language"),
        (base.eqNullSafe("en") & (recoded == OTHER_LANGUAGE)).alias("lost_english"),
        "row_count",
        (col("row_count") / staged.agg(F.count("*")).scalar()).alias("row_share"),
    )
