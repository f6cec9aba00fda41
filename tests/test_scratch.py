"""Tests for the storage location and cleanup of materialized intermediate results."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from starload.scratch import (
    frees_its_steps,
    materialize,
    get_checkpoint_dir,
    short_lived,
)
from starload.session import run_in_parallel


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = get_input_files(materialize(spark.range(3)))
    assert paths and all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_scoped_cleanup_removes_only_files_created_in_scope(spark):
    paths_before = get_input_files(materialize(spark.range(3)))
    with short_lived():
        (scoped_paths,) = run_in_parallel(
            spark, lambda: get_input_files(materialize(spark.range(3)))
        )
    paths_after = get_input_files(materialize(spark.range(3)))
    assert scoped_paths and not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in paths_before + paths_after)


def test_iterative_operator_cleans_up_intermediate_results(spark):
    intermediate_dfs = []

    @frees_its_steps
    def double_ids(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert sorted(row.id for row in double_ids(spark.range(3)).collect()) == [0, 2, 4]
    assert not any(path.exists() for path in get_input_files(intermediate_dfs[0]))
