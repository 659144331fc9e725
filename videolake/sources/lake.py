"""Access the data lake, a directory with one Parquet file or folder per table, named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from videolake.schemas import TABLE_SCHEMAS
from videolake.sources.files import write_staged_csv
from videolake.storage import paths
from videolake.storage.scratch import new_scratch_path
from videolake.storage.versions import read_parquet


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a lake table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lake table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that jobs append to, returning an empty DataFrame if it does not exist yet."""
    path = table_path(data_dir, name)
    return read_parquet(
        spark, TABLE_SCHEMAS[name], [path] if paths.exists(spark, path) else []
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple lake tables."""
    return [read_table(spark, data_dir, name) for name in names]


def export_table_csv(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export a table of string columns to scratch space as staged CSV for file-based jobs, and return the path."""
    path = new_scratch_path(spark, name)
    write_staged_csv(read_table(spark, data_dir, name), path)
    return path
