"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node takes the label with the lowest hash among itself and its neighbours,
and the resulting self-loops are dropped. The graph shrinks by a constant factor each time, so even
a long chain converges in a logarithmic number of progressively cheaper iterations, and no component
is collected into a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from hirelake.operators.sizing import can_broadcast, materialize_if_large
from hirelake.operators.skew import find_hot_keys, lookup
from hirelake.workspace import drop_materialized, materialize

EDGE_COLUMNS = ("source", "target")


def build_star_edges(pairs: DataFrame, node_col: str, via: str) -> DataFrame:
    """Link each node to the smallest node with the same `via` value, avoiding all-pairs edges."""
    hubs = (
        pairs.groupBy(via)
        .agg(F.min(node_col).alias("target"), count(node_col).alias("nodes"))
        .where(col("nodes") > 1)
    )
    return lookup(pairs, materialize(hubs, "hubs"), [via]).select(
        col(node_col).alias("source"), "target"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each non-isolated `node` to its `component`.

    Edges are undirected, with `source` and `target` columns. Each component is labelled with one of
    its nodes, and the label does not depend on the order or partitioning of the edges.
    """
    edges = _deduplicate_edges(edges)
    label_history = []
    while not label_history or not edges.isEmpty():
        # Use each seed twice, so the second iteration collapses the stars left by the first.
        labels = materialize(
            _find_min_neighbours(edges, seed=len(label_history) // 2), "contraction"
        )
        label_history.append(labels)
        previous_edges = edges
        edges = _contract_edges(edges, labels)
        drop_materialized(previous_edges)
    drop_materialized(edges)

    components = label_history.pop()
    for earlier_labels in reversed(label_history):
        later_labels = components
        components = materialize(
            _relabel_nodes(earlier_labels, "component", later_labels), "components"
        )
        drop_materialized(earlier_labels, later_labels)
    return components


def with_component_aggregates(
    df: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Replace each row's `node` with aggregates over all rows in its connected component."""
    members = materialize_if_large(
        _relabel_nodes(df, "node", connected_components(edges)), "members"
    )
    aggregates = materialize(
        members.groupBy("node").agg(*agg_exprs), "component_figures"
    )
    return lookup(members, aggregates, ["node"]).drop("node")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_loops = edges.where(col("source") != col("target"))
    canonical = without_loops.select(
        greatest(*EDGE_COLUMNS).alias("source"), least(*EDGE_COLUMNS).alias("target")
    )
    return materialize(canonical.distinct(), "edges")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array(*EDGE_COLUMNS)).alias("node"))
    hot_keys = {} if can_broadcast(labels) else find_hot_keys(endpoints, ["node"])
    return _deduplicate_edges(
        _relabel_nodes(
            _relabel_nodes(edges, "source", labels, hot_keys),
            "target",
            labels,
            hot_keys,
        )
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        # Seed 0 ranks by label alone, so stars centred on their smallest node collapse immediately.
        rank = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("name"))

    min_endpoint = least(*map(rank_endpoint, EDGE_COLUMNS))
    return (
        edges.select(
            explode(array(*EDGE_COLUMNS)).alias("node"), min_endpoint.alias("lower_end")
        )
        .groupBy("node")
        .agg(F.min("lower_end")["name"].alias("component"))
    )


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    labels: DataFrame,
    hot_keys: Mapping[int, float] | None = None,
) -> DataFrame:
    """Replace each node in `node_col` with its new label, leaving unmatched nodes unchanged."""
    new_labels = labels.select(
        col("node").alias(node_col), col("component").alias("new_name")
    )
    return (
        lookup(df, new_labels, [node_col], "left", hot_keys)
        .withColumn(node_col, coalesce("new_name", node_col))
        .drop("new_name")
    )
