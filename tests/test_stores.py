"""Tests for the common store contract and implementation-specific behaviour."""

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from hirelake.sources.branch_store import OverlayStore
from hirelake.sources.folder_store import FolderStore
from hirelake.workspace import materialize, unique_name
from tests.support import posting, postings, collect_sorted


@pytest.fixture
def folder(spark, tmp_path) -> FolderStore:
    folder_store = FolderStore(spark, str(tmp_path / "a store"))
    folder_store.create()
    return folder_store


@pytest.fixture(params=["folder", "store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["folder", "store"])
def file_store(request):
    return request.getfixturevalue(request.param)


def test_merge_upserts_whole_rows_and_preserves_unmatched_rows(spark, file_store):
    file_store.append(
        postings(spark, posting("a", company="Old"), posting("b", company="Kept"))
    )
    file_store.merge(postings(spark, posting("a"), posting("c", company="New")))
    assert collect_sorted(file_store.read(), "id", "company") == [
        ("a", None),
        ("b", "Kept"),
        ("c", "New"),
    ]


def test_new_catalog_entry_resolves_latest_version_from_location(spark, store):
    store.append(postings(spark, posting("a")))
    store.merge(postings(spark, posting("b")))
    attached = replace(store, name=f"{unique_name('jobs')}.postings", buckets=None)
    attached.create()
    attached.append(postings(spark, posting("c")))
    assert collect_sorted(attached.read().where("id in ('a', 'b', 'c')"), "id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_failed_merge_leaves_store_unchanged(spark, file_store):
    file_store.append(postings(spark, posting("a", company="Old")))
    updates_df = materialize(postings(spark, posting("a", company="New")), "update")
    with pytest.raises(PySparkException, match="disk full"):
        file_store.merge(
            updates_df.withColumn("company", raise_error("disk full").cast("string"))
        )

    reopened = FolderStore(spark, file_store.location)
    for reader in (file_store, reopened):
        assert collect_sorted(reader.read(), "company") == [("Old",)]
    file_store.merge(updates_df)
    assert collect_sorted(file_store.read(), "company") == [("New",)]


def test_compaction_leaves_one_file_per_bucket(spark, store):
    for batch in "abc":
        store.append(postings(spark, *(posting(f"{batch}{i}") for i in range(40))))
    rows_before = collect_sorted(store.read())
    store.compact()
    assert len(store.read().inputFiles()) == store.buckets
    assert collect_sorted(store.read()) == rows_before


def test_overlay_does_not_modify_base_store(spark, store):
    store.append(postings(spark, posting("a", company="Old")))
    overlay = OverlayStore.of(store.read())
    overlay.append(postings(spark, posting("b")))
    assert collect_sorted(overlay.own_rows(), "id") == [("b",)]
    overlay.merge(postings(spark, posting("a", company="New")))
    assert collect_sorted(overlay.read(), "id", "company") == [
        ("a", "New"),
        ("b", None),
    ]
    assert collect_sorted(store.read(), "id", "company") == [("a", "Old")]
