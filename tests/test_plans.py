"""Tests for the physical plans of queries that must scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from hirelake.catalog import discover_queries
from hirelake.feeds import ARRAY, load_order
from hirelake.operators.decode import decode_payloads
from hirelake.operators.listings import ID_KEYS, with_stored_flag
from hirelake.operators.sightings import take_until_resolved, with_resolved_flag
from hirelake.sources.tables import FeedTables
from tests.support import (
    LARGE_DATA_SETTINGS,
    largest_partition_share,
    get_physical_plan,
    plans_written,
    session_settings,
)


@pytest.fixture
def tables(spark, data_root) -> FeedTables:
    return FeedTables(spark, str(data_root / "sf0.01"))


@pytest.fixture
def plan(spark, as_if_large, tables):
    return lambda name: get_physical_plan(
        discover_queries()[name](spark, tables.folder)
    )


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: (\S*)", plan)
    ]


def test_level_reports_use_column_pruning_and_predicate_pushdown(plan):
    assert get_scanned_columns(plan("jobs_by_level")) == [["level"]]
    assert "PushedFilters: [In(level" in plan("jobs_by_level")
    assert get_scanned_columns(plan("min_salary_by_level")) == [
        ["salary_min", "average_salary", "level"]
    ]


def test_top_companies_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("top_companies")
    assert plan("top_companies").count("Exchange") == 1


def test_top_companies_by_level_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_companies_by_level"))


def test_decoding_and_normalization_stay_in_jvm(plan, tables):
    normalize_plan = plan("normalize_array_postings")
    assert "Exchange" not in normalize_plan
    decode_plan = get_physical_plan(decode_payloads(tables.payloads(ARRAY), ARRAY))
    assert not re.search("Python|Arrow|Pandas", normalize_plan + decode_plan)


@pytest.mark.parametrize("name", ["cross_feed_id_collisions"])
def test_listing_selection_uses_one_shuffle(plan, name):
    assert plan(name).count("Exchange") == 1


def test_load_into_bucketed_store_uses_one_shuffle(spark, tables, store):
    store.append(tables.postings())
    settings = {
        **LARGE_DATA_SETTINGS,
        "spark.sql.shuffle.partitions": str(store.buckets),
    }
    with session_settings(spark, settings):
        selected_df = take_until_resolved(tables.listings(), ID_KEYS, load_order())
        assert (
            get_physical_plan(with_stored_flag(selected_df, store.ids())).count(
                "Exchange"
            )
            == 1
        )


@pytest.mark.parametrize("hot_id", ["hot", None])
def test_hot_id_does_not_cause_partition_skew(as_if_large, tables, hot_id):
    skewed_id = when(pmod(F.hash("id"), lit(3)) == 0, lit(hot_id)).otherwise(col("id"))
    flagged_df = with_resolved_flag(
        tables.listings().withColumn("id", skewed_id), ID_KEYS, col("run_date")
    )
    assert largest_partition_share(flagged_df) < 0.17


@pytest.mark.parametrize(
    ("name", "joins"), [("upsert_latest_postings", 1), ("repair_derived_columns", 0)]
)
def test_rewrite_joins_store_at_most_once(plan, name, joins):
    with plans_written() as plans:
        plans.append(plan(name))
    store_plans = "".join(
        text for text in plans if "Union" in text and "run_date" not in text
    )
    assert len(re.findall(r"\w+Join ", "".join(plans))) == joins
    assert store_plans and store_plans.count("Exchange") == 2 * joins
