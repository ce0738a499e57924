from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
    materialize_iteration,
)


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///checkpoints")
    assert get_checkpoint_dir(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session("yarn"))


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_dir = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        assert inner_dir.is_dir()
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_materialize_iteration_deletes_previous_iteration_files(spark):
    previous_df = materialize(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in previous_df.inputFiles()]
    assert all(file.exists() for file in files)
    current_df = materialize_iteration(previous_df, previous_df.filter("id > 0"))
    assert not any(file.exists() for file in files)
    assert current_df.count() == 2
