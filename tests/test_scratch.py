"""Test scratch folder location and cleanup."""

import os
from types import SimpleNamespace

import pytest

from tocsin import scratch


def test_materialize_writes_to_shared_folder(spark):
    [file] = scratch.materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_short_lived_scratch_removes_only_folders_created_in_scope(spark):
    outer_folder = scratch.create_scratch_folder(spark, "test").removeprefix("file:")
    with scratch.short_lived_scratch():
        scoped_folder = scratch.create_scratch_folder(spark, "test").removeprefix(
            "file:"
        )
        assert os.path.isdir(scoped_folder)
    assert os.path.isdir(outer_folder) and not os.path.exists(scoped_folder)
