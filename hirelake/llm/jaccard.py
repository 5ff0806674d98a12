"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A tree over the whole corpus would not fit in one task, so sets are first assigned to blocks such
that every similar pair shares a block. Within each block, a tree finds candidate pairs from their
count vectors. Only sets in a candidate pair are then fetched and verified against their shingles.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, xxhash64

from hirelake.llm.batches import repartition_small_input
from hirelake.llm.set_blocks import assign_blocks, fetch_sets, profile_texts
from hirelake.llm.set_tiles import connect_similar_members, count_links
from hirelake.operators.components import with_component_aggregates
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
SETS_PER_CHUNK = 4096


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    chunk_size: int = SETS_PER_CHUNK,
    with_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles` and `component_id` per row.

    Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`. A text with fewer words is a single shingle. A text that is null or has no words
    has no shingles and never matches.

    `component_id` is the minimum id in the connected component, and is null only if every id in it
    is null. All rows, including duplicates, are preserved. Other columns are ignored. Empty input
    yields empty output.

    Args:
        chunk_size: Sets per chunk when a larger block is split across tasks for the join.
        with_links: Add `n_links`, the number of other rows each row directly matches. This verifies
            every pair in a near-duplicate group, whereas clustering needs only enough pairs to
            connect it.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = repartition_small_input(documents.select("doc_id", "text")).select(
        "doc_id",
        coalesce(col("doc_id").try_cast("long"), xxhash64("text")).alias("handle"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    profiles = materialize(profile_texts(texts, width), "profiles")
    distinct_sets = profiles.groupBy("node", "size", "counts").agg(
        F.min("handle").alias("handle")
    )

    members = assign_blocks(texts, profiles, ratio, width).join(distinct_sets, "handle")
    members = members.select("block", col("handle").alias("member"), "size", "counts")
    candidates = connect_similar_members(
        materialize(members, "block_members"), ratio, chunk_size
    )
    candidates = candidates.selectExpr("leader AS block", "member AS handle")

    sets = fetch_sets(candidates, texts, width)
    edges = connect_similar_members(sets, ratio, chunk_size).selectExpr(
        "member AS source", "leader AS target"
    )
    singleton_node = col("handle").cast("string").cast("binary")
    rows = profiles.select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(col("size") > 0, col("node")).otherwise(singleton_node).alias("node"),
    )
    if with_links:
        copies = (
            profiles.where("size > 0").groupBy("node").count().toDF("member", "copies")
        )
        links = copies.join(
            count_links(sets, copies, ratio, chunk_size), "member", "left"
        )
        links = links.selectExpr(
            "member AS node", "copies - 1 + zeroifnull(links) AS n_links"
        )
        rows = lookup(rows, links, ["node"], "left").fillna({"n_links": 0})
    return with_component_aggregates(rows, edges, F.min("doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, **cluster_options) -> DataFrame:
    """Keep the lowest-id document of each `cluster_near_duplicates` cluster, with all its columns.

    An id is kept if it is the `component_id` of any cluster, with one row per distinct text. Rows
    with a null id cannot be identified and pass through unchanged.
    """
    is_canonical = bool_or(col("doc_id") == col("component_id"))
    duplicate_ids = materialize(
        cluster_near_duplicates(documents, **cluster_options)
        .groupBy("doc_id")
        .agg(is_canonical.alias("stays"), count("*").alias("rows"))
        .where("NOT stays OR rows > 1"),
        "duplicates",
    )
    deduplicated = lookup(
        documents, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated = duplicate_ids.where("stays").select("doc_id")
    if not repeated.isEmpty():
        repeated = lookup(documents, repeated, ["doc_id"], "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(*documents.columns)
