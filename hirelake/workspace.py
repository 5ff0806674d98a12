"""Intermediate tables in the cluster's shared storage.

Reused results are materialized here rather than cached. A materialized table survives executor
loss, truncates the lineage of iterative jobs, and has a size that can be checked before it is
broadcast. Each application writes under its own application id, so anything that `tidied_up` does
not delete can be expired by a retention policy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources import files

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_created_tables: ContextVar[list[str]] = ContextVar("tables_made")
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-"))
    return context.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a folder or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder without creating it."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/hirelake/{app_id}/{unique_name(prefix)}"


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `rows` as the Parquet table `name` in `folder`, overwriting any existing version."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a new intermediate table and return a DataFrame that reads from it."""
    path = new_folder_path(rows.sparkSession, prefix)
    rows.write.parquet(path, compression=compression)
    _created_tables.get([]).append(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the given intermediate tables, ignoring DataFrames not returned by `materialize`."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            files.remove_folder(table.sparkSession, path)


@contextmanager
def tidied_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created inside the block.

    DataFrames built inside the block must not be used after it exits.
    """
    created_paths: list[str] = []
    token = _created_tables.set(created_paths)
    try:
        yield
    finally:
        _created_tables.reset(token)
        for path in created_paths:
            files.remove_folder(spark, path)
