"""Tests that intermediate results use the cluster's checkpoint directory, never a local one."""

from __future__ import annotations

import pytest

from rowrelay.sources.scratch import get_checkpoint_dir, create_scratch_dir


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "job")
    second_dir = create_scratch_dir(spark, "job")
    assert first_dir != second_dir
    assert get_checkpoint_dir(spark).removeprefix("file:") in first_dir


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
