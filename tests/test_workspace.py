from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from callboard.workspace import materialize, run_concurrently, save, get_shared_folder


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_save_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        save(spark.range(3), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc = spark.sparkContext

    def get_and_set_property() -> str | None:
        previous_value = sc.getLocalProperty("claimed")
        sc.setLocalProperty("claimed", "yes")
        return previous_value

    assert (
        run_concurrently(
            spark, get_and_set_property, get_and_set_property, get_and_set_property
        )
        == [None] * 3
    )
