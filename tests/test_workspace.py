"""Tests for materialized intermediate tables and concurrent job execution."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hirelake.concurrency import run_concurrently
from hirelake.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    materialize,
    get_shared_folder,
    tidied_up,
)


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY) in file for file in files
    )


def test_cleanup_removes_only_tables_created_inside_context(spark):
    def create_table_file() -> Path:
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    existing_file = create_table_file()
    with tidied_up(spark):
        scoped_files = [
            create_table_file(),
            *run_concurrently(spark, create_table_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(
        file.parent.exists() for file in scoped_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_steps_run_concurrently(spark):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]


def test_step_exception_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
