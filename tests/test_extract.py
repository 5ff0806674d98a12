"""Tests for snapshots and the extract job that writes them. Malformed bodies are synthetic."""

import gzip
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    input_file_name,
    lit,
    regexp_extract,
    spark_partition_id,
    when,
)

from hirelake.feeds import ARRAY, ENVELOPE
from hirelake.plans.extract import extract, restage_late_days
from tests.support import day, make_df, sort_rows, payload, payloads, collect_sorted

EDGE_CASE_TEXTS = [
    " outer spaces ",
    'a "quote", and a comma',
    '"',
    '""',
    "ends in \\",
    '\\"',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "\n",
    "\t",
    "#not a comment",
    "\ufeffmarked",
    "\x00nul\x00",
    "null",
    "id",
    "日本語 🚀",
    "long " * 20_000,
    None,
]


def staged(spark, *rows: tuple):
    records = [
        {"id": posting_id, "run_date": day(day_number)}
        for posting_id, day_number in rows
    ]
    return make_df(spark, records, ARRAY.staged_schema)


def csv_files(snapshots, day_number: int) -> set[Path]:
    return set(Path(snapshots.root).glob(f"*/run_date={day(day_number)}/*.csv"))


def make_staged_rows(spark, count: int, tasks: int):
    """Build numbered rows across `tasks` partitions, each containing rows for days 1 and 2."""
    columns = (
        concat(lit(f"{name} "), "id").alias(name) for name in ARRAY.snapshot_columns
    )
    run_date = when(col("id") % 2 == 0, day(1)).otherwise(day(2))
    return spark.range(count, numPartitions=tasks).select(
        *columns, run_date.alias("run_date")
    )


def part_files(snapshots, day_number: int) -> list[Path]:
    return list(Path(snapshots.root).glob(f"*/run_date={day(day_number)}/part-*"))


def test_snapshot_round_trips_edge_case_text(spark, snapshots):
    rows = [
        {**dict.fromkeys(ARRAY.snapshot_columns, text), "run_date": day(1)}
        for text in EDGE_CASE_TEXTS
    ]
    snapshots.write(ARRAY, make_df(spark, rows, ARRAY.staged_schema))
    assert collect_sorted(snapshots.read(ARRAY)) == sort_rows(
        tuple(row.values()) for row in rows
    )


def test_rewriting_day_overwrites_only_its_partition(spark, snapshots):
    snapshots.write(ARRAY, staged(spark, ("a", 1), ("b", 2)))
    snapshots.write(ARRAY, staged(spark, ("c", 2)))
    assert collect_sorted(snapshots.read(ARRAY), "id", "run_date") == [
        ("a", day(1)),
        ("c", day(2)),
    ]
    assert collect_sorted(snapshots.read(ARRAY, [day(2)]), "id") == [("c",)]


def test_large_write_is_compressed_and_round_trips_edge_case_text(spark, snapshots):
    edge_cases = [
        {**dict.fromkeys(ARRAY.snapshot_columns, text), "run_date": day(1)}
        for text in EDGE_CASE_TEXTS
    ]
    df = make_staged_rows(spark, 100_000, tasks=2).union(
        make_df(spark, edge_cases, ARRAY.staged_schema)
    )
    snapshots.write(ARRAY, df)
    assert collect_sorted(snapshots.read(ARRAY)) == collect_sorted(df)
    compressed = [file.read_bytes() for file in part_files(snapshots, 1)]
    decompressed = [gzip.decompress(content).decode() for content in compressed]
    assert {text.partition("\n")[0] for text in decompressed} == {
        ",".join(ARRAY.snapshot_columns)
    }
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 3


def test_large_partitions_are_written_without_shuffle(spark, snapshots):
    snapshots.write(ARRAY, staged(spark, ("stale", 1), ("kept", 3)))
    df = make_staged_rows(spark, 120_000, tasks=3)
    snapshots.write(ARRAY, df)
    partition_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1).cast("int")
    written_df = snapshots.read(ARRAY, [day(1), day(2)]).select(
        "id", "run_date", partition_id
    )
    assert collect_sorted(written_df) == collect_sorted(
        df.select("id", "run_date", spark_partition_id())
    )
    assert collect_sorted(snapshots.read(ARRAY).groupBy("run_date").count()) == [
        (day(1), 60_000),
        (day(2), 60_000),
        (day(3), 1),
    ]


def test_small_partitions_are_merged_into_one_file_per_day(spark, snapshots):
    snapshots.write(ARRAY, make_staged_rows(spark, 2_000, tasks=20))
    assert [len(csv_files(snapshots, day_number)) for day_number in (1, 2)] == [1, 1]
    assert snapshots.read(ARRAY).count() == 2_000


def test_missing_snapshot_error_includes_partition_path(spark, snapshots):
    snapshots.write(ARRAY, staged(spark, ("a", 1)))
    with pytest.raises(FileNotFoundError, match=f"feed=array/run_date={day(2)}"):
        snapshots.read(ARRAY, [day(1), day(2)])
    with pytest.raises(FileNotFoundError, match="feed=envelope"):
        snapshots.read(ENVELOPE, [day(1)])


def test_extract_deduplicates_payloads_but_keeps_duplicate_records(
    spark, snapshots, rejects
):
    duplicate_payloads = [payload(1, {"jobs": [{"id": 7}, {"id": 7}, {}]})] * 2
    extract({ENVELOPE: payloads(spark, *duplicate_payloads)}, snapshots, rejects)
    assert collect_sorted(snapshots.read(ENVELOPE), "id") == [(None,), ("7",), ("7",)]
    [file] = csv_files(snapshots, 1)
    assert file.read_text().splitlines()[0] == ",".join(ENVELOPE.snapshot_columns)


def test_quarantining_invalid_payloads_is_idempotent(spark, snapshots, rejects):
    rows = [
        payload(1, "[0,{}]"),
        payload(2, "[0,{"),
        payload(3, "busy", http_status=503),
    ]
    for _ in range(2):
        extract({ARRAY: payloads(spark, *rows, *rows)}, snapshots, rejects)
    assert snapshots.read(ARRAY).count() == 1
    assert collect_sorted(rejects.payloads(), "payload_id", "outcome", "body") == [
        (2, "not_json", "[0,{"),
        (3, "http_error", "busy"),
    ]


def test_day_without_records_is_overwritten_with_empty_snapshot(
    spark, snapshots, rejects
):
    snapshots.write(ARRAY, staged(spark, ("stale", 1)))
    assert extract({ARRAY: payloads(spark, payload(1, "[]"))}, snapshots, rejects) == {
        ARRAY: [day(1)]
    }
    assert snapshots.read(ARRAY, [day(1)]).count() == 0


def test_extracts_only_requested_days(spark, snapshots, rejects):
    payloads_df = payloads(
        spark, payload(1, "[0,{}]", on=1), payload(2, "[0,{}]", on=2)
    )
    extract({ARRAY: payloads_df}, snapshots, rejects, [day(2)])
    assert snapshots.days(ARRAY) == [day(2)]


def test_restages_only_days_with_late_arriving_rows(spark, snapshots, rejects):
    late_arrival = {"fetched_at": datetime(2025, 4, 9, tzinfo=UTC)}
    payloads_df = payloads(
        spark,
        payload(1, "[0,{}]", on=1),
        payload(2, "[0,{},{}]", on=1, **late_arrival),
        payload(3, "[0,{}]", on=2),
        payload(4, "[]", on=2, **late_arrival),
        payload(5, "[0,{}]", on=3, **late_arrival),
    )
    assert collect_sorted(
        restage_late_days({ARRAY: payloads_df}, snapshots, rejects)
    ) == [
        ("array", day(1), 1, 3, True),
        ("array", day(2), 1, 1, False),
        ("array", day(3), 0, 1, True),
    ]
