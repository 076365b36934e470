"""Test shared scratch storage and Spark session configuration."""

from __future__ import annotations

from unittest import mock

import pytest

from carelake import session
from tests.support import rows, spark_settings


def test_materialize_uses_shared_folder_and_scratch_space_deletes_only_own_files(
    spark, tmp_path
):
    with mock.patch.object(session, "shared_folder") as shared_folder:
        shared_folder.return_value = str(tmp_path)
        retained_df = session.materialize(spark.range(2))
        with session.scratch_space(spark):
            scratch_dfs = session.materialize_all(spark.range(1), spark.range(3))
            assert [df.count() for df in scratch_dfs] == [1, 3]
            assert len(list(tmp_path.glob("scratch-*/step-*"))) == 2

    assert len(list(tmp_path.iterdir())) == 1 and rows(retained_df) == [(0,), (1,)]


def mock_cluster_session(checkpoint_dir: str | None) -> mock.Mock:
    spark = mock.Mock()
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        session.shared_folder(mock_cluster_session("hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(mock_cluster_session(None))


def test_configure_preserves_session_overrides_but_forces_utc(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "America/Lima",
    }
    with spark_settings(spark, overrides):
        session.configure(spark)
        assert [spark.conf.get(key) for key in overrides] == ["5", "UTC"]
