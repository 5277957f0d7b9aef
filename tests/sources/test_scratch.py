from unittest.mock import Mock

import pytest

from tests.comparing import assert_rows_equal
from varve.sources.folders import Folder
from varve.sources.scratch import materialize, materialized, get_shared_root


def session(master, checkpoint_dir=None):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = checkpoint_dir
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    return mock_spark


def test_shared_root_uses_configured_checkpoint_dir():
    assert get_shared_root(session("yarn", "hdfs:///shared")) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session(master))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    local_spark = session("local[2]")
    get_shared_root(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_called_once()


def test_materialized_dataframe_is_read_from_shared_root(spark):
    materialized_df = materialize(spark.range(3))
    root = Folder.at(spark, get_shared_root(spark)).path.removeprefix("file:")
    assert materialized_df.inputFiles() and all(
        root in path for path in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, spark.range(3))


def test_materialized_context_manager_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        files = [Folder.at(spark, path) for path in materialized_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
