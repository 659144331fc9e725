"""Versioned Parquet tables, with one class per write mode: full overwrite, upsert and partition overwrite."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from videolake.operators.selection import latest_per_key
from videolake.storage import paths
from videolake.storage.appends import append_parquet
from videolake.storage.scratch import materialize_parquet
from videolake.storage.versions import DATA, Version, VersionedFolder, read_parquet


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names


class Table(_StoredTable):
    """A table that is overwritten in full. A failed write leaves it unchanged."""

    def read(self) -> DataFrame:
        """Read a snapshot of the current rows that is unaffected by later writes."""
        return self.folder.read(self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows. `df` may derive from this table.

        Rows are cast to the table schema. A cast error fails the write before it is committed.
        """
        with self.folder.new_version() as path:
            return materialize_parquet(
                df.to(StructType.fromDDL(self.schema)), f"{path}/{DATA}"
            )


class KeyedTable(_StoredTable):
    """A table with one row per non-null key, where each load writes only the keys it upserts."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `matching`."""
        live_versions = self.folder.live()
        if not live_versions:
            return read_parquet(self.spark, self.schema, [])
        version_dfs = (
            self._rows_of(version).withColumn("_layer", lit(index))
            for index, version in enumerate(live_versions)
        )
        df = reduce(DataFrame.union, version_dfs)
        if matching is not None:
            df = df.join(
                matching.select(self.keys).distinct(), self.keys, "left_semi"
            ).select(df.columns)
        if len(live_versions) > 1:
            df = latest_per_key(df, self.keys, ["_layer"])
        return df.drop("_layer")

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Upsert `df`, which must have one row per key, and return the stored rows.

        If a write with this label was already committed, nothing changes and that write's rows are returned.
        """
        if committed_version := self.folder.find(label):
            return self._rows_of(committed_version)
        if self.folder.needs_compaction():
            self.compact()
        with self.folder.new_version(full=False, label=label) as path:
            return materialize_parquet(df, f"{path}/{DATA}")

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Union `df` with the matching stored rows, reduce to one row per key with `combine`, and upsert the result."""
        self.upsert(combine(self.read(matching=df).unionByName(df)))

    def compact(self) -> None:
        """Rewrite the current rows as a single version, which can be read without a shuffle."""
        df = self.read()
        with self.folder.new_version() as path:
            df.write.parquet(f"{path}/{DATA}")

    def _rows_of(self, version: Version) -> DataFrame:
        return read_parquet(self.spark, self.schema, [f"{version.path}/{DATA}"])


class DailyTable(_StoredTable):
    """A date-partitioned table where each load overwrites only the partitions it has rows for.

    Files are stored under `DAY=2024-01-31/load=ID`. Each partition is read from its latest committed load.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day_column: str):
        super().__init__(spark, path, schema)
        self.day_column = day_column

    def partitions(self) -> dict[date, str]:
        """Map each partition date to its current data directory."""
        return {day: folder for _, day, folder in sorted(self._committed_folders())}

    def superseded(self) -> list[str]:
        """List the partition directories superseded by a later load."""
        return sorted(
            {folder for _, _, folder in self._committed_folders()}.difference(
                self.partitions().values()
            )
        )

    def read(self, days: set[date] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given days."""
        folders = [
            folder
            for day, folder in self.partitions().items()
            if days is None or day in days
        ]
        if not folders:
            return read_parquet(self.spark, self.schema, [])
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self._root)
            .parquet(*folders)
            .select(self.columns)
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`."""
        load_id = str(uuid4())
        with self.folder.new_version(full=False, label=load_id):
            # Rebalance so that small partitions get one file and skewed ones are split across tasks.
            rebalanced_df = df.hint("rebalance", self.day_column).withColumn(
                "load", lit(load_id)
            )
            append_parquet(rebalanced_df, self._root, self.day_column, "load")

    @property
    def _root(self) -> str:
        return f"{self.folder.path}/{DATA}"

    def _committed_folders(self) -> Iterator[tuple[int, date, str]]:
        """Yield (commit index, day, path) for each directory written by a committed load."""
        commit_order = {
            version.label: index for index, version in enumerate(self.folder.versions())
        }
        for folder in paths.matching(
            self.spark, f"{self._root}/{self.day_column}=*/load=*"
        ):
            day, load_id = (name.partition("=")[2] for name in folder.split("/")[-2:])
            if load_id in commit_order:
                yield commit_order[load_id], date.fromisoformat(day), folder
