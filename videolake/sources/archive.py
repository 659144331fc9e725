"""Read and write archives of complete video documents as UTF-8 JSON Lines.

Each line holds lineage fields followed by the document: `{"response_id":...,"item_no":...,"run_id":...,"document":...}`.
Unlike one large JSON array, this format can be written and read in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    floor,
    from_json,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    rtrim,
    struct,
    substring,
    to_json,
)

from videolake import schemas
from videolake.functions.json_text import parse_json_array
from videolake.storage.versions import resolve_data_path

# Lineage fields for documents from API responses and from snapshots.
RESPONSE_LINEAGE_SCHEMA = "response_id bigint, item_no int, run_id bigint"
SNAPSHOT_LINEAGE_SCHEMA = "snapshot_id bigint"

DOCUMENTS_PER_ARRAY = 5_000

_DOCUMENT_KEY = ',"document":'


def write_archive(documents: DataFrame, path: str) -> None:
    """Write each document's raw JSON `payload` to a new folder, with all other columns as lineage fields."""
    prefix = rtrim(to_json(struct(*documents.drop("payload").columns)), lit("}"))
    lines = documents.select(concat(prefix, lit(_DOCUMENT_KEY), "payload", lit("}")))
    lines.write.mode("errorifexists").text(path)


def read_archive(
    spark: SparkSession, path: str, lineage: str = RESPONSE_LINEAGE_SCHEMA
) -> DataFrame:
    """Read archived documents into their lineage columns, `id`, `snippet` and `statistics`."""
    lines = spark.read.schema(f"{lineage}, document {schemas.VIDEO_ITEM_SCHEMA}").json(
        resolve_data_path(spark, path)
    )
    return lines.select("*", "document.*").drop("document")


def read_archive_payloads(
    spark: SparkSession, path: str, lineage: str, document_schema: str
) -> DataFrame:
    """Read archived documents into their lineage columns, raw JSON `payload` and parsed `document`."""
    line = col("value")
    start = instr(line, _DOCUMENT_KEY) + len(_DOCUMENT_KEY)
    lines = spark.read.text(resolve_data_path(spark, path)).select(
        from_json(line, f"{lineage}, document {document_schema}").alias("line"),
        substring(line, start, length(line) - start).alias("payload"),
    )
    return lines.select("line.*", "payload")


def export_arrays(
    spark: SparkSession,
    archive_path: str,
    path: str,
    per_file: int = DOCUMENTS_PER_ARRAY,
) -> None:
    """Export an archive to a new folder of `.json` files, each holding one array of at most `per_file` documents.

    This is for consumers that load a whole file at once and do not support JSON Lines.
    """
    documents = read_archive_payloads(
        spark, archive_path, RESPONSE_LINEAGE_SCHEMA, schemas.VIDEO_ID_ITEM_SCHEMA
    )
    # A recomputed scan generates the same row ids, so a task retry cannot move a document to another file.
    numbered = documents.withColumn(
        "file_no", floor(monotonically_increasing_id() / per_file)
    )
    arrays = numbered.groupBy("file_no").agg(
        array_join(collect_list("payload"), ",").alias("elements")
    )
    contents = arrays.select(concat(lit("["), "elements", lit("]")))
    # Only Spark's CSV writer supports a custom file extension. Nothing needs quoting, so it writes the text verbatim.
    raw_text_options = {
        "sep": "\x01",
        "quote": "\x02",
        "escape": "\x02",
        "extension": "json",
    }
    contents.write.mode("errorifexists").options(
        **raw_text_options, maxRecordsPerFile=1
    ).csv(path)


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `id`, `snippet` and `statistics` from files that each hold one JSON array."""
    documents = explode(
        parse_json_array(col("value"), schemas.VIDEO_ITEM_SCHEMA)
    ).alias("document")
    return spark.read.text(path, wholetext=True).select(documents).select("document.*")
