from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from matinee import execution


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def session_without_scratch(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = execution.materialize(spark.range(3))
    assert get_input_dir(materialized_df).parent == Path(
        spark.conf.get(execution.CHECKPOINT_SETTING)
    )


def test_temporary_steps_removes_only_its_own_checkpoints(spark):
    outer_df = execution.materialize(spark.range(3))
    with execution.temporary_steps():
        scoped_dfs = execution.run_concurrently(
            spark, execution.materialize, [outer_df, outer_df]
        )
        assert [df.count() for df in scoped_dfs] == [3, 3]
    assert [get_input_dir(df).exists() for df in (outer_df, *scoped_dfs)] == [
        True,
        False,
        False,
    ]


def test_staged_data_is_partitioned_and_cleanup_keeps_derived_checkpoints(spark):
    with execution.staged(
        spark.range(6).selectExpr("id % 2 AS part", "id"), "part"
    ) as staged_df:
        odd_ids_df = execution.materialize(staged_df.filter("part = 1"))
        staging_dir = get_input_dir(staged_df).parent
        assert sorted(path.name for path in staging_dir.glob("part=*")) == [
            "part=0",
            "part=1",
        ]
    assert (
        sorted(odd_ids_df.collect()) == [(1, 1), (1, 3), (1, 5)]
        and not staging_dir.exists()
    )


def test_unscoped_checkpoints_are_removed_at_process_exit(spark, monkeypatch):
    monkeypatch.setattr(execution, "_lasting_folders", [])
    checkpoint_dir = get_input_dir(execution.materialize(spark.range(3)))
    execution._cleanup_process_dirs()
    assert checkpoint_dir.parent.exists() and not checkpoint_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=execution.CHECKPOINT_SETTING):
        execution.create_scratch_dir(session_without_scratch(master), "step")


@pytest.mark.parametrize("master", ["local[2]", "local-cluster[2,1,1024]"])
def test_local_mode_falls_back_to_temp_dir(master):
    assert execution.create_scratch_dir(
        session_without_scratch(master), "step"
    ).startswith("file:")
