"""Tests for materializing intermediate results in a directory shared by all executors."""

from types import SimpleNamespace

import pytest

from videolake.storage.scratch import materialize, get_shared_dir


def session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a SparkSession stub with the given master and config, independent of the test session."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_materialized_dataframe_reads_from_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session(master, {}))


def test_local_session_creates_and_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = session("local[2]", {})
    assert (
        get_shared_dir(local_session)
        == get_shared_dir(local_session)
        == str(*tmp_path.iterdir())
    )
