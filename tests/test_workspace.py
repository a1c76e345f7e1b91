"""Tests that scratch directories use shared storage and cleanup deletes nothing else."""

from pathlib import Path
from unittest import mock

import pytest

from ledgerflow.session import get_shared_dir
from ledgerflow.workspace import materialize, scratch_folder


def mock_session_without_shared_dir(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_data_is_written_to_shared_dir_and_deleted_on_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    persistent_df = materialize(spark.range(3))
    with scratch_folder(spark) as scratch_dir:
        assert Path(scratch_dir).parent == shared_dir
        assert all(
            scratch_dir in path
            for path in materialize(spark.range(3), scratch_dir).inputFiles()
        )
    assert not Path(scratch_dir).exists()
    assert persistent_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "k8s://https://cluster.invalid"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_shared_dir(master))


@pytest.mark.parametrize("master", ["local[4]", "local-cluster[2,1,1024]"])
def test_local_master_falls_back_to_temp_dir(master):
    session = mock_session_without_shared_dir(master)
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
