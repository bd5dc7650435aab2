from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from swipehouse import scratch
from swipehouse.warehouse.table import create_scratch_table


def get_storage_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scope_cleans_up_only_resources_created_inside_it(spark):
    outer_dir = get_storage_dir(scratch.materialize(spark.range(3)))
    with scratch.scope():
        materialized_df, row_count = scratch.materialize_with_count(spark.range(5))
        inner_dir = get_storage_dir(materialized_df)
        table = create_scratch_table(spark)
        table.ensure()
        assert row_count == materialized_df.count() == 5
    assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not inner_dir.exists() and not table.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    cluster_session = Mock()
    cluster_session.sparkContext.master = master
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(cluster_session)


def test_local_session_without_checkpoint_dir_keeps_its_config():
    local_session = Mock()
    local_session.sparkContext.master = "local[2]"
    local_session.conf.get.return_value = (
        local_session.sparkContext.getCheckpointDir.return_value
    ) = None
    assert Path(urlparse(scratch.get_shared_root(local_session)).path).is_dir()
    local_session.sparkContext.setCheckpointDir.assert_not_called()
