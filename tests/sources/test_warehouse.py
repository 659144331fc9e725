"""Tests for appending to the warehouse catalog table."""

from uuid import uuid4

from videolake.sources.files import write_result_parquet
from videolake.sources.warehouse import WarehouseTable


def unique_table_name() -> str:
    return f"videos_{uuid4().hex}"


def test_repeated_load_appends_duplicate_rows(spark, tmp_path):
    write_result_parquet(spark.range(5), str(tmp_path / "result"))
    table = WarehouseTable(spark, unique_table_name())
    table.load(str(tmp_path / "result"))
    table.load(str(tmp_path / "result"))
    assert spark.table(table.name).count() == 10


def test_append_preserves_existing_files_when_table_is_not_in_catalog(spark, tmp_path):
    WarehouseTable(spark, unique_table_name(), str(tmp_path / "table")).append(
        spark.range(5)
    )
    recreated_table = WarehouseTable(
        spark, unique_table_name(), str(tmp_path / "table")
    )
    recreated_table.append(spark.range(2))
    assert recreated_table.read().count() == 7


def test_append_does_not_commit_orphaned_files_from_failed_job(spark, tmp_path):
    table = WarehouseTable(spark, unique_table_name(), str(tmp_path / "table"))
    table.append(spark.range(5))
    # Simulate the output of a task that committed before its job crashed.
    spark.range(100).write.parquet(
        str(tmp_path / "table" / "_temporary" / "0" / "task_0_0000_m_000000")
    )
    table.append(spark.range(2))
    assert table.read().count() == 7
