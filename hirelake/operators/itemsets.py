"""Level-wise frequent itemset mining up to a maximum size (Agrawal and Srikant, 1994).

MLlib's FP-growth cannot cap itemset size, so one long recurring basket makes it enumerate every
subset. It also sends all baskets containing the most frequent item to a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from hirelake.operators.skew import lookup
from hirelake.workspace import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return each sorted `itemset` whose `support` (total basket weight) is at least `min_support`.

    Candidates are only generated by joining two frequent itemsets, one item shorter, from the same
    basket. The cost scales with a basket's frequent itemsets rather than all its item combinations.

    Args:
        baskets: A materialized table with `items` (an array of distinct values) and `weight`.
    """
    # A branch is a frequent `prefix` within one basket, plus the `items` that could extend it.
    branches = baskets.select(
        monotonically_increasing_id().alias("basket"),
        "weight",
        F.slice("items", 1, 0).alias("prefix"),
        "items",
    )
    itemset_dfs = []
    for size in range(1, max_size + 1):
        candidates = branches.select(
            "basket", "weight", "prefix", explode("items").alias("item")
        )
        counts = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("support")
        )
        frequent = materialize(counts.where(col("support") >= min_support), "itemsets")
        itemset = array_append("prefix", col("item"))
        itemset_dfs.append(frequent.select(itemset.alias("itemset"), "support"))
        if size < max_size:
            frequent_candidates = lookup(
                candidates, frequent, ["prefix", "item"], "left_semi"
            )
            branches = _extend_prefixes(frequent_candidates)
    return reduce(DataFrame.unionByName, itemset_dfs)


def _extend_prefixes(frequent_candidates: DataFrame) -> DataFrame:
    """Turn each frequent candidate into a prefix, paired with its later siblings in the basket.

    Baskets that differ only in pruned items are merged and their weights summed.
    """
    siblings = materialize(
        frequent_candidates.groupBy("basket", "weight", "prefix")
        .agg(sort_array(collect_list("item")).alias("items"))
        .where(F.size("items") > 1)
        .groupBy("prefix", "items")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("basket", monotonically_increasing_id()),
        "siblings",
    )
    return siblings.select("*", posexplode("items").alias("position", "item")).select(
        "basket",
        "weight",
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("items", col("position") + 2, F.size("items")).alias("items"),
    )
