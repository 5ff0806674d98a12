from pathlib import Path

import pytest

from hirelake.session import build_session
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.snapshots import SnapshotFolder
from hirelake.sources.table_store import TableStore
from hirelake.sources.tables import FeedTables
from hirelake.workspace import unique_name
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    sample_root,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    # Test data is so small that JIT-optimizing the generated code costs more than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "hirelake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={folder}",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return sample_root()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture
def awkward(spark, awkward_folder) -> FeedTables:
    return FeedTables(spark, awkward_folder)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def new_store(spark, tmp_path):
    def create_store() -> TableStore:
        name = unique_name("postings")
        table_store = TableStore(spark, str(tmp_path / name), name, buckets=4)
        table_store.create()
        return table_store

    return create_store


@pytest.fixture
def store(new_store) -> TableStore:
    return new_store()


@pytest.fixture
def snapshots(spark, tmp_path) -> SnapshotFolder:
    return SnapshotFolder(spark, str(tmp_path / "snapshots"))


@pytest.fixture
def rejects(spark, tmp_path) -> RejectsFolder:
    return RejectsFolder(spark, str(tmp_path / "rejects"))
