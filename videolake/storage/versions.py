"""Versioned directories with atomic commits that never overwrite or delete files.

Spark writes each version to a new numbered subdirectory, which is then committed with an empty marker file:

    archive/00000001/data/part-...      superseded
    archive/00000002/data/part-...      current
    archive/00000003/data/_temporary    failed write; it has no marker and is never read
    archive/_committed/00000001.full.
    archive/_committed/00000002.full.

From version 1000 on, markers are sharded into one subdirectory per thousand versions, so resolving the current
state lists a bounded number of markers regardless of history length.

Each directory supports one writer at a time, with concurrent readers.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from videolake.storage import paths

DATA = "data"

# Tables are compacted once they have this many live versions, which bounds the read cost.
MAX_LIVE_VERSIONS = 16

_VERSIONS_PER_SHELF = 1000

_log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A committed write. A full version replaces all earlier ones; a delta version adds to them."""

    path: str
    full: bool
    label: str


class VersionedFolder:
    """A directory of versions. Each stores its rows in `data`, with optional reports alongside."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._markers = f"{self.path}/_committed"

    @contextmanager
    def new_version(self, full: bool = True, label: str = "") -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an error."""
        latest_version = next(self._newest_first(), None)
        candidate_numbers = count(
            int(latest_version.path.rpartition("/")[2]) + 1 if latest_version else 1
        )
        number = next(
            number
            for number in candidate_numbers
            if not paths.exists(self.spark, f"{self.path}/{number:08d}")
        )
        yield f"{self.path}/{number:08d}"
        shard = (
            f"/{number - number % _VERSIONS_PER_SHELF:08d}"
            if number >= _VERSIONS_PER_SHELF
            else ""
        )
        paths.create_marker(
            self.spark,
            f"{self._markers}{shard}/{number:08d}.{'full' if full else 'delta'}.{label}",
        )
        _log.info("Committed %s/%08d.", self.path, number)

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def live(self) -> list[Version]:
        """Return the versions that make up the current state: the latest full version and any later deltas."""
        versions = []
        for version in self._newest_first():
            versions.append(version)
            if version.full:
                break
        return versions[::-1]

    def superseded(self) -> list[str]:
        """List superseded and abandoned version paths. New readers do not need them, so a retention policy may expire them."""
        live_paths = [version.path for version in self.live()]
        all_paths = (f"{self.path}/{name}" for name in self._started())
        return sorted(
            {
                path for path in all_paths if live_paths and path < live_paths[-1]
            }.difference(live_paths)
        )

    def find(self, label: str) -> Version | None:
        """Return the version with this label among the last thousand, if any. Used to make writes idempotent."""
        recent_versions = islice(self._newest_first(), _VERSIONS_PER_SHELF)
        return (
            next(
                (version for version in recent_versions if version.label == label), None
            )
            if label
            else None
        )

    def needs_compaction(self) -> bool:
        """Check whether the number of live versions has reached `MAX_LIVE_VERSIONS`."""
        return len(self.live()) >= MAX_LIVE_VERSIONS

    def latest(self, part: str = DATA) -> str:
        """Return the path of `part` in the latest version."""
        versions = self.live()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return f"{versions[-1].path}/{part}"

    def read(self, schema: str, part: str = DATA) -> DataFrame:
        """Read the Parquet files under `part` across all live versions; empty before the first write."""
        return read_parquet(
            self.spark, schema, [f"{version.path}/{part}" for version in self.live()]
        )

    def _newest_first(self, shard: str = "") -> Iterator[Version]:
        for entry in reversed(paths.list_names(self.spark, self._markers + shard)):
            if entry.isdigit():
                yield from self._newest_first(f"/{entry}")
            else:
                name, kind, label = entry.split(".", 2)
                yield Version(f"{self.path}/{name}", kind == "full", label)

    def _started(self) -> list[str]:
        return [
            name for name in paths.list_names(self.spark, self.path) if name.isdigit()
        ]


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the data path of the latest version, or `path` itself if it has no versions."""
    folder = VersionedFolder(spark, path)
    return folder.latest() if folder.live() else path


def read_parquet(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    """Read the given Parquet directories, returning an empty DataFrame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)
