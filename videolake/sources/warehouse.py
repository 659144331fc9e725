"""The warehouse catalog table of typed videos. Loads append to it; merges and compactions rewrite it."""

import json
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from videolake.operators.selection import latest_per_key
from videolake.sources.files import read_result_parquet
from videolake.storage import paths
from videolake.storage.appends import isolated_commit
from videolake.storage.scratch import new_scratch_path, materialize_parquet
from videolake.storage.versions import DATA, VersionedFolder

# The table has no primary key. Rows that match on these columns are treated as the same video.
VIDEO_KEY = ("title", "publish_date", "publish_hour")
# Counts usually increase, so the row that sorts highest on these columns is treated as the latest.
DEDUP_ORDER = ("view_count", "like_count", "comment_count", "yt_category", "language")

# Optional struct column recording how a rewrite changed each row. Stored in the files, but not in the table schema.
METADATA_DIR = "_notes"

# Readers ignore directory entries that start with an underscore.
_REWRITES_SUFFIX = "/_rewrites"


class WarehouseTable:
    """A Parquet table in the session catalog, stored at `location` or the catalog's default location.

    Each rewrite goes to a new subdirectory, which becomes the table location once complete. Later appends go there too,
    so all jobs see the same rows, even if the catalog entry is lost between jobs.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self.location = location or None

    @classmethod
    def temporary(cls, spark: SparkSession) -> "WarehouseTable":
        """Return a new table backed by scratch storage."""
        return cls(spark, f"videos_{uuid4().hex}", new_scratch_path(spark, "warehouse"))

    def create_if_absent(self, schema: StructType) -> None:
        """Register the table in the catalog if needed. Any existing files at its location supply its rows and schema."""
        if not self.spark.catalog.tableExists(self.name):
            table_path = self.location and resolve_table_path(self.spark, self.location)
            if table_path and any(
                name.endswith(".parquet")
                for name in paths.list_names(self.spark, table_path)
            ):
                schema = self.spark.read.parquet(table_path).drop(METADATA_DIR).schema
            self.spark.catalog.createTable(self.name, table_path, "parquet", schema)
        self._follow_rewrites()

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows added by other applications."""
        self._follow_rewrites()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows without merging or deduplicating, creating the table if it does not exist."""
        # If `saveAsTable` created the table, it would clear the location, even in append mode.
        self.create_if_absent(df.schema)
        with isolated_commit(self.spark):
            df.write.saveAsTable(self.name, "parquet", mode="append")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows. `df` may derive from this table and include `METADATA_DIR`.

        Rows are cast to the table schema. A cast error or any other failure leaves the table unchanged.
        """
        self.create_if_absent(df.drop(METADATA_DIR).schema)
        fields = [
            *self.read().schema,
            *(field for field in df.schema if field.name == METADATA_DIR),
        ]
        with get_rewrite_versions(self.spark, self._root()).new_version() as path:
            stored_df = materialize_parquet(df.to(StructType(fields)), f"{path}/{DATA}")
        self._follow_rewrites()
        return stored_df

    def load(self, result_path: str) -> None:
        """Append the Parquet files of a typed result. Not idempotent: reloading duplicates the rows."""
        self.append(read_result_parquet(self.spark, result_path))

    def _root(self) -> str:
        if not self.location:
            details_df = self.spark.sql(
                "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": self.name}
            )
            self.location = unquote(
                json.loads(details_df.first()[0])["location"]
            ).partition(f"{_REWRITES_SUFFIX}/")[0]
        return self.location

    def _follow_rewrites(self) -> None:
        versions = get_rewrite_versions(self.spark, self._root())
        if versions.live():
            sql_args = {
                "name": self.name,
                "folder": paths.qualify_path(self.spark, versions.latest()),
            }
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_args
            )


def get_rewrite_versions(spark: SparkSession, location: str) -> VersionedFolder:
    """Return the versioned directory that holds rewrites of the table at `location`."""
    return VersionedFolder(spark, location.rstrip("/") + _REWRITES_SUFFIX)


def resolve_table_path(spark: SparkSession, location: str) -> str:
    """Return the current data path of the table at `location`."""
    versions = get_rewrite_versions(spark, location)
    return versions.latest() if versions.live() else location


def deduplicate_videos(df: DataFrame) -> DataFrame:
    """Remove duplicates from repeated loads, keeping one whole row per video."""
    # Titles often share a prefix, so sorting on a hash first is faster.
    hashed_df = df.withColumn("_hash", xxhash64(*VIDEO_KEY))
    return latest_per_key(hashed_df, ["_hash", *VIDEO_KEY], DEDUP_ORDER).drop("_hash")
