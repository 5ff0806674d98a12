import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.llm.corpus import CORPUS_TABLES
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table([], StructType.fromDDL(schema)), folder / f"{name}.parquet"
        )
    return str(folder)
