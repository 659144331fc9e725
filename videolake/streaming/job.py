"""Shared source, sink and checkpoint handling for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from videolake.schemas import TABLE_SCHEMAS
from videolake.session import is_local, session_settings, get_unset_defaults
from videolake.sources.lake import table_path
from videolake.storage.tables import KeyedTable

# Limits the micro-batch size, and thus the rows per key that a task receives. Remaining files go to later batches.
DEFAULT_FILES_PER_BATCH = 1_000

# The jobs never drop late data, so keep their state on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files modified more than a week before the latest file.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Base class for jobs that stream files from `inbox` and write tables and checkpoints under `output`.

    The inbox is a data lake directory unless a subclass documents otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ):
        self.spark = spark
        self.inbox = inbox
        self.output = output
        self.files_per_batch = files_per_batch

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by output name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, triggering every `interval`, or with `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        defaults = dict(STATE_DEFAULTS)
        if is_local(self.spark):
            # Each shuffle partition has its own state store, and Spark's default of 200 is too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with session_settings(self.spark, get_unset_defaults(self.spark, defaults)):
            return [
                writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers().items()
            ]

    def run(self, interval: str | None = None) -> None:
        """Start the queries and block until they terminate. If one fails, stop the others."""
        active_queries = self.start(interval)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def reader(self, schema: str) -> DataStreamReader:
        """Return a file stream reader with an explicit schema."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return self.spark.readStream.schema(schema).options(**options)

    def stream(self, table: str) -> DataFrame:
        """Read a lake table as a streaming DataFrame."""
        # A glob pattern allows the path to be a directory, a single file, or not exist yet.
        return self.reader(TABLE_SCHEMAS[table]).parquet(
            table_path(self.inbox, f"{{{table}}}")
        )


def build_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The file sink's metadata log ensures exactly-once output."""
    return df.writeStream.format("parquet").option("path", path)


def build_upsert_writer(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into `table`. Replaying a micro-batch is idempotent."""
    writer = aggregates.select(table.columns).writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
