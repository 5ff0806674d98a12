"""Tests that compare the distributed operators with simple reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_agg, col, collect_list, lag, when

from hirelake.operators.bloom import build_bloom_filter, might_contain
from hirelake.operators.components import connected_components
from hirelake.operators.frequent import approx_frequent_values
from hirelake.operators.itemsets import find_frequent_itemsets
from hirelake.operators.ordered import with_previous_row, with_running_total
from hirelake.operators.percentiles import exact_percentiles
from hirelake.operators.skew import (
    hot_key_condition,
    lookup,
    repeat_rows,
    repeated_lookup,
)
from hirelake.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    brute_force_components,
    largest_partition_share,
    get_physical_plan,
    collect_sorted,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the keys are 0, some are null, and the rest are rare."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 101 != 0, row_id % 997)
    return spark.range(20_000).select(
        key.alias("key"), "id", (row_id * 7 % 53).alias("amount")
    )


@pytest.fixture
def labels(spark):
    df = spark.range(0, 997, 3).select(
        col("id").alias("key"), (-col("id")).alias("label")
    )
    return materialize(df, "labels")


def test_small_input_has_no_hot_keys(skewed):
    assert hot_key_condition(skewed, ["key"]) is None


def test_only_dominant_key_is_hot(as_if_large, skewed):
    hot_df = skewed.where(hot_key_condition(skewed, ["key"]))
    assert collect_sorted(hot_df) == collect_sorted(skewed.where("key = 0"))
    assert hot_key_condition(skewed, ["id"]) is None
    assert hot_key_condition(skewed.where("id < 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, skewed, labels, how):
    salted_df = lookup(skewed, labels, ["key"], how)
    assert collect_sorted(salted_df) == collect_sorted(skewed.join(labels, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(as_if_large, skewed, labels):
    assert largest_partition_share(skewed.join(labels, "key", "left")) > 0.5
    assert largest_partition_share(lookup(skewed, labels, ["key"], "left")) < 0.2


def test_repeated_lookup_matches_plain_joins(as_if_large, skewed, labels):
    with repeated_lookup(skewed, labels, ["key"]) as look_up:
        for df in (labels, labels.where("key > 0")):
            assert collect_sorted(look_up(df)) == collect_sorted(skewed.join(df, "key"))


def test_lookup_broadcasts_only_small_tables(spark, skewed, labels):
    large_df = spark.range(10**10).withColumnRenamed("id", "key")
    assert "Broadcast" in get_physical_plan(lookup(skewed, labels, ["key"], "left"))
    assert "Broadcast" not in get_physical_plan(
        lookup(skewed, large_df, ["key"], "left")
    )


def test_repeat_rows_spreads_copies_across_partitions(spark, as_if_large):
    counts = {"once": 1, "chunk": 1000, "flood": 60_001}
    rows = [{"name": name, "times": times} for name, times in counts.items()]
    repeated_df = repeat_rows(make_df(spark, rows, "name string, times long"), "times")
    assert dict(repeated_df.groupBy("name").count().collect()) == counts
    assert largest_partition_share(repeated_df) < 0.3


def test_ordered_operators_match_window_functions_and_split_large_group(
    as_if_large, skewed
):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "id",
        F.sum("amount").over(window.orderBy("id")) - col("amount"),
        F.sum("amount").over(window),
    )
    totals = with_running_total(skewed, ["key"], ["id"], "amount")
    assert collect_sorted(
        totals, "id", "total_before", "group_total"
    ) == collect_sorted(expected)
    assert largest_partition_share(totals.where("total_before >= 0")) < 0.45

    expected_lag = skewed.select("id", lag("amount").over(window.orderBy("id")))
    actual_lag = with_previous_row(skewed, ["key"], ["id"])
    assert collect_sorted(actual_lag, "id", "previous.amount") == collect_sorted(
        expected_lag
    )


def test_percentiles_use_linear_interpolation(as_if_large, skewed):
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    groups = skewed.groupBy("key").agg(collect_list("amount")).collect()
    expected = [
        (key, *np.quantile(values, list(quantiles.values()))) for key, values in groups
    ]
    actual = exact_percentiles(skewed, ["key"], col("amount").cast("double"), quantiles)
    assert_same_rows(collect_sorted(actual), expected)


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    rng = Random(3)
    chain = rng.sample(range(300), 300)
    edges = {
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1100)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)),
        (5000, 5000),
    }
    rows = [{"source": source, "target": target} for source, target in edges]
    actual = connected_components(make_df(spark, rows * 2, "source long, target long"))
    groups = [
        nodes
        for _, nodes in actual.groupBy("component").agg(array_agg("node")).collect()
    ]
    nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    expected = brute_force_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert sorted(map(sorted, groups)) == sorted(map(sorted, expected))


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(5)
    baskets = [
        {"items": rng.sample("abcdefgh", rng.randrange(7)), "weight": rng.randint(1, 3)}
        for _ in range(80)
    ]
    counts = Counter()
    for basket in baskets:
        for size in (1, 2, 3):
            subsets = combinations(sorted(basket["items"]), size)
            counts.update(dict.fromkeys(subsets, basket["weight"]))
    df = materialize(
        make_df(spark, baskets, "items array<string>, weight long"), "baskets"
    )
    actual = {
        tuple(items): support
        for items, support in find_frequent_itemsets(df, 15, 3).collect()
    }
    assert actual == {items: count for items, count in counts.items() if count >= 15}


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = when(row_id % 50 == 0, -1).when(row_id % 500 == 1, -2).otherwise(row_id)
    [row] = approx_frequent_values(
        spark.range(500_000), value, share=0.01, error=0.002
    ).collect()
    assert (row.value, row.total_rows) == (-1, 500_000)
    assert row.approx_rows == pytest.approx(10_000, abs=1000)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(20_000), "id")
    matched_df = might_contain(bloom_filter, spark.range(40_000), "id", "passes").where(
        "passes"
    )
    assert matched_df.where("id < 20000").count() == 20_000
    assert matched_df.where("id >= 20000").count() < 200
