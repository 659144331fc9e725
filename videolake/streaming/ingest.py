"""Streaming versions of the batch workflow steps: flattening responses and casting staged rows."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode
from pyspark.sql.streaming import DataStreamWriter

from videolake import schemas
from videolake.functions.documents import staged_columns
from videolake.functions.json_text import parse_response_items
from videolake.plans.transform import type_videos
from videolake.sources.files import read_staged_files
from videolake.sources.responses import parse_returned_video_ids, is_successful
from videolake.storage import paths
from videolake.storage.versions import read_parquet
from videolake.streaming.copies import deduplicate_stream
from videolake.streaming.job import (
    DEFAULT_FILES_PER_BATCH,
    StreamJob,
    build_append_writer,
)

FLAT_DOCUMENT_SCHEMA = f"response_id bigint, item_no int, run_id bigint, video_id string, {schemas.STAGED_SCHEMA}"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class TypedAppend(StreamJob):
    """Casts staged CSV files in the inbox root to the warehouse schema and appends them to a Parquet table."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        categories: DataFrame,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ):
        super().__init__(spark, inbox, output, files_per_batch)
        self.categories = categories

    def writers(self) -> dict[str, DataStreamWriter]:
        # Each file is parsed with its own line separator, so stream file paths rather than rows.
        files_df = (
            self.reader(_FILE_SCHEMA)
            .format("binaryFile")
            .load(self.inbox)
            .select("path")
        )
        return {"videos": files_df.writeStream.foreachBatch(self._append)}

    def read(self) -> DataFrame:
        table_dir = f"{self.output}/videos"
        existing_dirs = [table_dir] if paths.exists(self.spark, table_dir) else []
        return read_parquet(self.spark, schemas.WAREHOUSE_SCHEMA, existing_dirs).drop(
            "batch"
        )

    def _append(self, files_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: publish its directory only when complete, and skip it on replay."""
        batch_dir = f"{self.output}/videos/batch={batch_id}"
        file_paths = [row.path for row in files_df.collect()]
        if file_paths and not paths.exists(self.spark, batch_dir):
            temp_dir = f"{self.output}/_incoming/{uuid4().hex}"
            type_videos(
                read_staged_files(self.spark, file_paths), self.categories
            ).write.parquet(temp_dir)
            paths.publish(self.spark, temp_dir, batch_dir)


class ResponseFlatten(StreamJob):
    """Flattens valid detail responses to one row per document and routes the rest to a dead-letter table.

    Duplicates can arrive at any time, so the deduplication state retains every response ID indefinitely.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        responses = self.stream("video_responses")
        items = parse_response_items(col("body"), schemas.VIDEO_ITEM_SCHEMA)
        documents = (
            deduplicate_stream(
                responses.filter(is_successful()).select(
                    "response_id", "run_id", "body"
                ),
                "response_id",
            )
            .select(
                "response_id", "run_id", posexplode(items).alias("item_no", "document")
            )
            .select("*", "document.*")
            .select(
                "response_id",
                "item_no",
                "run_id",
                col("id").alias("video_id"),
                *staged_columns(),
            )
        )
        bad_responses = deduplicate_stream(
            responses.filter(~is_successful() | parse_returned_video_ids().isNull()),
            "response_id",
        )
        outputs = {"documents": documents, "bad_responses": bad_responses}
        return {
            name: build_append_writer(df, f"{self.output}/{name}")
            for name, df in outputs.items()
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(FLAT_DOCUMENT_SCHEMA).parquet(
            f"{self.output}/documents"
        )

    def bad_responses(self) -> DataFrame:
        """Return the failed and malformed responses with all their original columns."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS["video_responses"]).parquet(
            f"{self.output}/bad_responses"
        )
