"""Near-duplicate embedding detection by collision counting (based on Huang et al., 2015).

Vectors are sorted along many projections. Two vectors collide when one falls in the window centred
on the other. Pairs with enough collisions for the target recall are verified by exact cosine
similarity.

Identical vectors are deduplicated into one node. Vectors that cluster at the same end of a
projection, as near-duplicates do, form a dense group (the `crowd` column). The group is treated as
one unit that collides wherever any member would, so its pairs are never materialized as rows. They
are verified in tiles, which return only a link count and a component root for each vector.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    nvl2,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from hirelake.llm.batches import make_batched_udf
from hirelake.llm.projections import Projections, rescale_vectors
from hirelake.operators.components import with_component_aggregates
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

THRESHOLD = 0.9
RECALL = 0.999
VECTORS_PER_CHUNK = 256
MIN_DENSE_GROUP_SIZE = 8


def find_near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    chunk_size: int = VECTORS_PER_CHUNK,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    `n_links` counts the other rows found whose `embedding` has a cosine similarity of at least
    `threshold`. `component_id` is the minimum id in the connected component, and `kept` flags the
    row with that id. It is null only if every id in the component is null.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, and
    neither do vectors of different lengths. All rows are preserved, and duplicate rows match each
    other. Other columns are ignored. Empty input yields empty output.

    Args:
        recall: Probability of finding a pair exactly at the threshold. Higher for closer pairs.
        chunk_size: Vectors per chunk when a dense group is split across tasks for verification.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rows = embeddings.select(
        "vec_id", col("embedding").cast("array<double>").alias("vector")
    )
    is_valid = _is_valid_vector(col("vector"))
    distinct = rows.where(is_valid).groupBy("vector").agg(count("*").alias("copies"))
    nodes = materialize(
        distinct.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    tile_links = materialize(
        _find_links(nodes, threshold, recall, chunk_size, seed), "links"
    )

    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    node_links = nodes.join(link_counts, "node", "left").select(
        "vector", "node", n_links
    )
    components = with_component_aggregates(
        lookup(rows.where(is_valid), node_links, ["vector"]).drop("vector"),
        tile_links.selectExpr("node AS source", "leader AS target"),
        F.min("vec_id").alias("component_id"),
    )
    invalid = rows.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    is_canonical = col("vec_id").eqNullSafe(col("component_id"))
    return invalid.unionByName(components).withColumn("kept", is_canonical)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (all_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def _find_links(
    nodes: DataFrame, threshold: float, recall: float, chunk_size: int, seed: int
) -> DataFrame:
    """Return each matched node's link count (`links`) and component root (`leader`) per tile."""
    n_nodes = nodes.count()
    projections = Projections.for_corpus(n_nodes, threshold, seed)
    project_udf = make_batched_udf(
        projections.entries, "array<struct<end: long, value: float>>"
    )
    nodes = nodes.withColumn("entries", project_udf("vector"))
    # The group key is the projection end where the vector is most extreme, negated to keep it
    # distinct from node ids.
    nodes = materialize(
        nodes.withColumn("crowd", -get("entries", 0)["end"]), "projected"
    )

    expected_size = n_nodes / (2 * projections.count)
    groups = (
        nodes.groupBy("crowd")
        .count()
        .where(col("count") >= MIN_DENSE_GROUP_SIZE + 3 * expected_size)
    )
    groups = groups.select("crowd", ceil(col("count") / chunk_size).alias("chunks"))
    groups = materialize(groups, "crowds")
    members = lookup(nodes, groups, ["crowd"], "left").withColumns(
        {
            "unit": nvl2("chunks", "crowd", "node"),
            "chunk": zeroifnull(pmod(xxhash64("node"), "chunks")),
        }
    )

    candidates = (
        members.select("unit", inline("entries"))
        .groupBy("end", "unit")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .repartition("end")
        .sortWithinPartitions("end", "low")
        .mapInArrow(projections.collisions, "left long, right long")
        .groupBy("left", "right")
        .count()
        .where(col("count") >= projections.least_collisions(recall))
        .drop("count")
        .union(groups.select("crowd", "crowd"))
    )
    tiles = _build_tiles(materialize(candidates, "candidates"), groups, members)
    return tiles.mapInArrow(
        lambda batches: _verify_tiles(batches, threshold),
        "node long, links long, leader long",
    )


def _build_tiles(
    candidates: DataFrame, groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Expand candidate unit pairs into tiles, each holding the vectors of one pair of chunks."""
    chunks = members.groupBy("unit", "chunk").agg(
        collect_list(struct("node", "copies", "vector")).alias("members")
    )
    tiles = candidates
    for side in ("left", "right"):
        tiles = lookup(tiles, groups.toDF(side, f"{side}_chunks"), [side], "left")
    for side in ("left", "right"):
        chunk_ids = sequence(lit(0), coalesce(f"{side}_chunks", lit(1)) - 1)
        tiles = tiles.withColumn(f"{side}_chunk", explode(chunk_ids)).join(
            chunks.toDF(side, f"{side}_chunk", f"{side}_members"),
            [side, f"{side}_chunk"],
        )
    return tiles.where("left != right OR left_chunk <= right_chunk").selectExpr(
        "left_members",
        "right_members",
        "left = right AND left_chunk = right_chunk AS same",
    )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        tiles = zip(
            _chunks(batch[0]), _chunks(batch[1]), batch[2].to_pylist(), strict=True
        )
        for (
            (left_nodes, left_copies, left),
            (right_nodes, right_copies, right),
            same_chunk,
        ) in tiles:
            squared_norms = np.outer(
                (left * left).sum(axis=1), (right * right).sum(axis=1)
            )
            adjacency = left @ right.T / np.sqrt(squared_norms) >= threshold
            adjacency &= left_nodes[:, None] != right_nodes
            if adjacency.any():
                left_roots, right_roots = _min_connected_nodes(
                    adjacency, left_nodes, right_nodes
                )
                results.append((left_nodes, adjacency @ right_copies, left_roots))
                # A chunk compared with itself has already counted each link in both directions.
                if not same_chunk:
                    results.append((right_nodes, left_copies @ adjacency, right_roots))
        if results:
            nodes, link_counts, roots = map(np.concatenate, zip(*results, strict=True))
            verified = pa.record_batch(
                {"node": nodes, "links": link_counts, "leader": roots}
            )
            yield verified.filter(link_counts > 0)


def _chunks(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the node ids, duplicate counts and vector matrix of each row's chunk."""
    nodes, copies, vectors = column.values.flatten()
    nodes = nodes.to_numpy()
    copies = copies.to_numpy()
    values = vectors.values.to_numpy()
    offsets = column.offsets.to_pylist()
    value_offsets = vectors.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:], strict=False):
        matrix = values[value_offsets[start] : value_offsets[end]].reshape(
            end - start, -1
        )
        yield nodes[start:end], copies[start:end], rescale_vectors(matrix)


def _min_connected_nodes(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label the nodes on both sides of a tile with the minimum id in their connected component."""
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        next_left = np.where(adjacency, right, left[:, None]).min(axis=1)
        if (next_left == left).all():
            return left, right
        left = next_left
