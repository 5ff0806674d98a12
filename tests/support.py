"""Helpers for building test data and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, time, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.feeds import ARRAY, ENVELOPE
from hirelake.schema import (
    ENDPOINT_SCHEMA,
    LISTING_SCHEMA,
    PAYLOAD_SCHEMA,
    POSTING_SCHEMA,
)

TABLE_SCHEMAS = {
    "feed_endpoints": ENDPOINT_SCHEMA,
    "envelope_payloads": PAYLOAD_SCHEMA,
    "array_payloads": PAYLOAD_SCHEMA,
    "envelope_staged": ENVELOPE.staged_schema,
    "array_staged": ARRAY.staged_schema,
    "stored_postings": POSTING_SCHEMA,
    "copied_postings": POSTING_SCHEMA,
    "envelope_retries": PAYLOAD_SCHEMA,
    "array_retries": PAYLOAD_SCHEMA,
}

# Spark settings that make small inputs use the same execution paths as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def sample_root() -> Path:
    """Return the root directory of the sample datasets, or skip the test if it is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 April 2025."""
    return date(2025, 3, 31) + timedelta(days=day_number)


def make_listing(
    posting_id: str | None, on: int = 1, feed: str = "array", **content
) -> dict:
    return {"feed": feed, "run_date": day(on), "id": posting_id, **content}


def posting(posting_id: str | None, **columns) -> dict:
    return {"id": posting_id, "level": "unknown", "remote": "no", **columns}


def payload(payload_id: int, body, on: int = 1, **columns) -> dict:
    """Build an HTTP 200 payload row, serializing the body to JSON unless it is a string or None."""
    return {
        "payload_id": payload_id,
        "endpoint_id": 1,
        "run_date": day(on),
        "fetched_at": datetime.combine(day(on), time(12), UTC),
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema))


def listings(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, LISTING_SCHEMA)


def postings(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, POSTING_SCHEMA)


def payloads(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, PAYLOAD_SCHEMA)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows(to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> list:
        return [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to Parquet within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        collect_sorted(df.select("*", spark_partition_id().alias("task")), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def brute_force_components[Node](
    nodes: Iterable[Node], has_edge: Callable[[Node, Node], bool]
) -> list[set[Node]]:
    """Find connected components by comparing every pair of nodes."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
