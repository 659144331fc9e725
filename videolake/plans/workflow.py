"""Run the end-to-end workflow as one application: archive, stage, transform and load, in sequence."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull

from videolake import schemas
from videolake.operators.lookup import lookup_join
from videolake.plans.extract import (
    archive_runs,
    failed_runs,
    run_extract,
    stage_archive,
)
from videolake.plans.runs import trigger_runs
from videolake.plans.transform import type_videos
from videolake.sources.archive import read_archive
from videolake.sources.files import (
    read_result_parquet,
    read_staged_csv,
    write_result_parquet,
)
from videolake.sources.lake import read_table_or_empty
from videolake.sources.responses import RESPONSE_TABLES, Responses, make_run_filter
from videolake.sources.warehouse import WarehouseTable
from videolake.storage import paths
from videolake.storage.versions import DATA, VersionedFolder

ARCHIVE, STAGING, TYPED, LOAD = STAGES = ("archive", "staging", "typed", "load")
LOADED, EMPTY = "loaded", "empty"

# Writes the responses for the given runs to a landing directory, from the live API or from recorded responses.
ResponseSource = Callable[[DataFrame, str], Responses]

_STAGED_WITH_RUN = f"run_id bigint, {schemas.STAGED_SCHEMA}"

_log = logging.getLogger(__name__)


def run_workflow(
    runs: DataFrame,
    responses: Responses,
    categories: DataFrame,
    archive_path: str,
    staging_path: str,
    result_path: str,
    table: WarehouseTable,
) -> None:
    """Extract the runs and append their typed videos to `table` without deduplication.

    Fails before writing anything if `result_path` exists, since these runs may already have been
    loaded. Use `ResumableWorkflow` for a workflow that can be restarted.
    """
    spark = runs.sparkSession
    if paths.exists(spark, result_path):
        raise FileExistsError(f"The typed result {result_path} already exists.")
    run_extract(runs, responses, archive_path, staging_path)
    write_result_parquet(
        type_videos(read_staged_csv(spark, staging_path), categories), result_path
    )
    table.load(result_path)


class ResumableWorkflow:
    """A workflow for one set of runs that can be safely interrupted and resumed at any point.

    Each stage writes a version of its own directory under `work_dir`. The version's commit marker durably
    records that the stage completed; uncommitted output is never read. Rows are loaded into the table with
    their `run_id`, and with their `channel_id` unless the table already exists without that column.
    """

    def __init__(
        self,
        runs: DataFrame,
        responses: Responses,
        categories: DataFrame,
        work_dir: str,
        table: WarehouseTable,
    ):
        self.spark = runs.sparkSession
        self.runs = runs
        self.responses = responses
        self.categories = categories
        self.table = table
        self.folders = {
            stage: VersionedFolder(self.spark, f"{work_dir}/{stage}")
            for stage in STAGES
        }

    def run(self, stop_after: str = LOAD) -> list[str]:
        """Run the pending stages up to and including `stop_after`, and return their names."""
        handlers = {
            ARCHIVE: self._archive,
            STAGING: self._stage,
            TYPED: self._type,
            LOAD: self._load,
        }
        pending = [
            stage
            for stage in STAGES[: STAGES.index(stop_after) + 1]
            if not self.folders[stage].versions()
        ]
        for stage in pending:
            _log.info("Starting the %s stage.", stage)
            handlers[stage]()
        return pending

    def report(self) -> DataFrame:
        """Return each run's `status` and its `archived`, `staged` and `loaded` row counts. Call after completion."""
        outputs = {
            "archived": read_archive(self.spark, self.folders[ARCHIVE].path),
            "staged": self._staged_rows(),
            "loaded": self.table.read(),
        }
        labelled = (
            df.select("run_id", lit(name).alias("output"))
            for name, df in outputs.items()
        )
        count_exprs = (count_if(col("output") == name).alias(name) for name in outputs)
        counts = reduce(DataFrame.union, labelled).groupBy("run_id").agg(*count_exprs)
        failed = failed_runs(
            self.spark, self.folders[ARCHIVE].path, self.folders[STAGING].path
        )
        report = self.runs.join(failed, "run_id", "left").join(counts, "run_id", "left")
        status = coalesce("status", lit(LOADED)).alias("status")
        return report.select(
            "run_id", status, *(zeroifnull(name).alias(name) for name in outputs)
        )

    def channel_outcomes(self) -> DataFrame:
        """Return each run's `channel_id` and `status` (`empty` if it had nothing to load). Call after completion."""
        failed = failed_runs(
            self.spark, self.folders[ARCHIVE].path, self.folders[STAGING].path
        )
        loaded_counts = (
            self.table.read()
            .transform(make_run_filter(self.runs))
            .groupBy("run_id")
            .count()
        )
        status = coalesce("status", when(col("count") > 0, LOADED), lit(EMPTY)).alias(
            "status"
        )
        outcomes = self.runs.join(failed, "run_id", "left").join(
            loaded_counts, "run_id", "left"
        )
        return outcomes.select("run_id", "channel_id", status)

    def _archive(self) -> None:
        archive_runs(self.runs, self.responses, self.folders[ARCHIVE].path)

    def _stage(self) -> None:
        stage_archive(
            self.spark,
            self.folders[ARCHIVE].path,
            self.folders[STAGING].path,
            keep_run_id=True,
        )

    def _type(self) -> None:
        typed = type_videos(self._staged_rows(), self.categories, keep=["run_id"])
        with self.folders[TYPED].new_version() as path:
            write_result_parquet(
                lookup_join(
                    typed, self.runs.select("run_id", "channel_id"), ["run_id"]
                ),
                f"{path}/{DATA}",
            )

    def _load(self) -> None:
        """Append only rows not yet loaded, since a catalog table cannot commit atomically with the marker."""
        rows_to_load = read_result_parquet(self.spark, self.folders[TYPED].path)
        self.table.create_if_absent(rows_to_load.schema)
        existing_rows = self.table.read().transform(make_run_filter(self.runs))
        rows_to_load = rows_to_load.select(existing_rows.columns)
        if not existing_rows.isEmpty():
            rows_to_load = rows_to_load.exceptAll(existing_rows)
        with self.folders[LOAD].new_version():
            self.table.append(rows_to_load)

    def _staged_rows(self) -> DataFrame:
        return read_staged_csv(self.spark, self.folders[STAGING].path, _STAGED_WITH_RUN)


def load_channels(
    channels: DataFrame,
    source: ResponseSource,
    categories: DataFrame,
    data_dir: str,
    work_dir: str,
    table: WarehouseTable,
    now: datetime,
) -> DataFrame:
    """Load the given channels into the warehouse: trigger, fetch, archive, stage, transform and load.

    Runs and responses are written to the lake at `data_dir`. Restarting with the same `work_dir` resumes the
    same runs without loading any rows twice. Returns the `channel_outcomes`.
    """
    spark = channels.sparkSession
    runs_folder, fetch_folder = (
        VersionedFolder(spark, f"{work_dir}/{step}") for step in ("runs", "fetch")
    )
    if not runs_folder.live():
        with runs_folder.new_version() as path:
            trigger_runs(channels, data_dir, f"{path}/{DATA}", now)
    runs = runs_folder.read(schemas.TABLE_SCHEMAS["extract_runs"])
    if not fetch_folder.live():
        with fetch_folder.new_version():
            source(runs, data_dir)
    run_filter = make_run_filter(runs)
    responses = Responses(
        *(
            run_filter(read_table_or_empty(spark, data_dir, name))
            for name in RESPONSE_TABLES
        )
    )
    workflow = ResumableWorkflow(runs, responses, categories, work_dir, table)
    workflow.run()
    return workflow.channel_outcomes()
