from types import SimpleNamespace

import pytest

from procure_spark.session import CHECKPOINT_SETTING, shared_folder


def make_fake_cluster_session(conf, checkpoint_dirs):
    """Return a minimal stub of a SparkSession running on YARN."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///shared"}, checkpoint_dirs
    )
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_fake_cluster_session({}, []))
