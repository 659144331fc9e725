"""Read and write the CSV and Parquet files passed between pipeline stages."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from videolake import schemas
from videolake.storage import paths
from videolake.storage.versions import resolve_data_path

# Staged CSV dialect: a header row, quotes escaped by doubling, whitespace preserved, and nulls as empty fields.
_STAGED_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
STAGED_WRITE_OPTIONS = {**_STAGED_DIALECT, "lineSep": "\n", "emptyValue": ""}
# Without `charToEscapeQuoteEscaping`, the parser treats a NUL character next to a quote as an escape and drops it.
_READ_OPTIONS = {
    **_STAGED_DIALECT,
    "enforceSchema": False,
    "charToEscapeQuoteEscaping": '"',
}

_HEADER_BYTES = 1024
_HEADER_READ_THREADS = 16

# Titles can contain line breaks, so staged files are not splittable. This limit keeps each file to about 10 MB.
ROWS_PER_STAGED_FILE = 100_000


def write_staged_csv(
    rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_STAGED_FILE
) -> None:
    """Write part files in the staged CSV dialect to a new folder."""
    rows.write.options(**STAGED_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).mode(
        "errorifexists"
    ).csv(path)


def read_staged_csv(
    spark: SparkSession,
    path: str,
    schema: str = schemas.STAGED_SCHEMA,
    splittable: bool = False,
) -> DataFrame:
    """Read a staged file, folder or staging area. Empty fields become null, and a header mismatch is an error.

    Lines may end in LF or CRLF. Set `splittable` only if no field contains a line break; it lets multiple tasks
    read one large file in parallel.
    """
    path = resolve_data_path(spark, path)
    single_line_df = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    files = (
        [] if splittable else [unquote(file) for file in single_line_df.inputFiles()]
    )
    if not files:
        return single_line_df
    if paths.exists(spark, f"{path}/_SUCCESS"):
        # All files from a single write use the same line separator.
        return _read_csv(spark, [path], schema, _detect_line_separator(spark, files[0]))
    return read_staged_files(spark, files, schema)


def read_staged_files(
    spark: SparkSession, files: list[str], schema: str = schemas.STAGED_SCHEMA
) -> DataFrame:
    """Read one or more staged files, using the line separator found in each file's header.

    The parser's own auto-detection would normalize line breaks inside titles.
    """
    with ThreadPoolExecutor(_HEADER_READ_THREADS) as pool:
        seps = dict(
            zip(
                map(paths.without_wildcards, files),
                pool.map(partial(_detect_line_separator, spark), files),
            )
        )
    files_by_sep = {
        sep: [file for file in seps if seps[file] == sep]
        for sep in sorted(set(seps.values()))
    }
    return reduce(
        DataFrame.union,
        (_read_csv(spark, group, schema, sep) for sep, group in files_by_sep.items()),
    )


def read_category_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained category CSV as strings, allowing a byte-order mark and CRLF line endings."""
    return (
        spark.read.schema(schemas.CATEGORY_SCHEMA)
        .options(**_READ_OPTIONS, multiLine=True)
        .csv(path)
    )


def write_result_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a result as CSV with a header, in Spark's default dialect. Fail if the path already exists."""
    _result_writer(rows, single_file).csv(path, header=True)


def write_result_parquet(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a result as Parquet. Fail if the path already exists."""
    _result_writer(rows, single_file).parquet(path)


def read_result_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read only the `*.parquet` files in a result folder, ignoring any marker files."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(
        resolve_data_path(spark, path)
    )


def _detect_line_separator(spark: SparkSession, file: str) -> str:
    header, _, _ = paths.read_first_bytes(spark, file, _HEADER_BYTES).partition(b"\n")
    return "\r\n" if header.endswith(b"\r") else "\n"


def _read_csv(
    spark: SparkSession, patterns: list[str], schema: str, line_sep: str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, multiLine=True, lineSep=line_sep)
        .csv(patterns)
    )


def _result_writer(rows: DataFrame, single_file: bool) -> DataFrameWriter:
    # A single file requires a single partition. Unlike `coalesce`, `repartition` keeps upstream stages parallel.
    writer = (
        rows.repartition(1).write.option("maxRecordsPerFile", 0)
        if single_file
        else rows.write
    )
    return writer.mode("errorifexists")
