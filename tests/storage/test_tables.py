"""Tests for versioned folders and the tables stored in them."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from tests.comparison import assert_same_rows
from videolake.storage import paths, versions
from videolake.storage.tables import DailyTable, KeyedTable, Table
from videolake.storage.versions import VersionedFolder

KEY_VALUE_SCHEMA = "key string, value int"
DAILY_SCHEMA = "value int, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def stop(*_):
    raise InterruptedError


def test_table_is_empty_before_first_write(spark, tmp_path):
    assert Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, str(tmp_path)).latest()


def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    first_version = table.replace(frame(KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("value", raise_error("lost").cast("int")))
    assert_same_rows(table.read(), [("a", 1)])

    table.replace(table.read().withColumn("value", col("value") + 1))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(first_version, [("a", 1)])
    assert [Path(folder).name for folder in table.folder.superseded()] == [
        "00000001",
        "00000002",
    ]


def test_upserts_update_only_matching_keys_across_compactions(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 3)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for value, keys in enumerate(["abc", "a", "", "db", "a", "e"]):
        table.upsert(frame(KEY_VALUE_SCHEMA, [(key, -value) for key in keys]))
        expected |= dict.fromkeys(keys, -value)
        assert len(table.folder.live()) <= 3
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(matching=frame("key string", zip("ccx"))), [("c", 0)])


def test_upsert_with_same_label_is_idempotent(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(frame(KEY_VALUE_SCHEMA, [("a", 1)]), "batch-0")
    table.compact()
    assert_same_rows(
        table.upsert(frame(KEY_VALUE_SCHEMA, [("a", 2)]), "batch-0"), [("a", 1)]
    )
    assert_same_rows(table.read(), [("a", 1)])


def test_daily_partitions_are_overwritten_atomically(
    spark, frame, tmp_path, monkeypatch
):
    table = DailyTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    table.replace_days(frame(DAILY_SCHEMA, [(1, MONDAY), (1, TUESDAY)]))
    original_partitions = table.partitions()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(paths, "create_marker", stop)
        table.replace_days(frame(DAILY_SCHEMA, [(2, MONDAY), (2, TUESDAY)]))
    assert table.partitions() == original_partitions

    table.replace_days(frame(DAILY_SCHEMA, [(3, TUESDAY)]))
    assert_same_rows(table.read(), [(1, MONDAY), (3, TUESDAY)])
    assert_same_rows(table.read({TUESDAY}), [(3, TUESDAY)])
    assert table.superseded() == [original_partitions[TUESDAY]]
