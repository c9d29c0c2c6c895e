"""Tests for materializing intermediate results in the cluster's shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from matchlake.sources import workspace


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize("store", [workspace.materialize_with, workspace.store_step])
def test_results_are_stored_in_configured_checkpoint_dir(spark, store):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    df, metrics = store(spark.range(5), total=F.sum("id"))

    assert (df.count(), metrics) == (5, {"total": 10})
    assert set(checkpoint_dir.glob("*/*")) - existing_paths


@pytest.mark.parametrize("store", [workspace.materialize, workspace.store])
def test_new_session_can_override_checkpoint_dir(spark, tmp_path, store):
    store(spark.range(1))
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", str(tmp_path))

    assert store(new_session.range(5)).count() == 5
    assert list(tmp_path.rglob("part-*"))


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_cleanup_removes_only_intermediate_results(spark):
    input_df = workspace.store(spark.range(5))
    intermediate_dirs = []

    def double_ids(df):
        intermediate_dirs.append(get_input_dir(df))
        return df.selectExpr("2 * id AS id")

    def build():
        inner_df = workspace.materialize_with_cleanup(
            spark, lambda: double_ids(workspace.store(input_df))
        )
        assert not intermediate_dirs[0].exists()
        return double_ids(inner_df)

    result_df = workspace.materialize_with_cleanup(spark, build)
    assert sorted(row.id for row in result_df.collect()) == [0, 4, 8, 12, 16]
    assert input_df.count() == 5 and not any(
        path.exists() for path in intermediate_dirs
    )


def test_cleanup_removes_intermediate_results_when_build_fails(spark):
    intermediate_dirs = []

    def build():
        intermediate_dirs.append(get_input_dir(workspace.store(spark.range(1))))
        raise KeyError

    with pytest.raises(KeyError):
        workspace.materialize_with_cleanup(spark, build)
    next_df = workspace.store(spark.range(1))
    assert next_df.count() == 1 and not intermediate_dirs[0].parent.exists()


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        workspace.get_checkpoint_dir(make_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
