"""Test that intermediate results use the shared checkpoint directory, never node-local disk on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from helpside.workspace import (
    run_concurrently,
    pin,
    get_shared_dir,
    materialize_as_parquet,
)


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = pin(spark.range(3))
    staged_df = materialize_as_parquet(spark.range(3))
    assert any(Path(checkpoint_dir).glob("*/rdd-*")) and checkpointed_df.count() == 3
    assert all(checkpoint_dir in file for file in staged_df.inputFiles())


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("/shared/checkpoints")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
