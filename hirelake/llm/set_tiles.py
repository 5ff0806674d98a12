"""Set similarity self-join within each block, split into bounded-size tiles with their own R-trees.

A DataFrame of members has the columns `block`, `member` (the set's id), `size` and `counts`.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_set,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hirelake.llm.batches import find_runs, align_batches_to_groups
from hirelake.llm.count_tree import (
    find_component_roots,
    find_candidate_pairs,
    verify_candidates,
)
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

# When sizing chunks, a set takes up one slot per this many shingles.
SHINGLES_PER_SLOT = 1000


def connect_similar_members(
    members: DataFrame, threshold: Fraction, chunk_size: int
) -> DataFrame:
    """Return `member` to `leader` mappings such that every pair found in a block shares a leader.

    Pairs are verified if `members` has a `shingles` column. Members with no match are omitted.

    Large blocks are split into chunks, and the block's first member is replicated to each chunk as
    a pivot. Members connected to the pivot need not be compared with each other, so a cluster of
    near duplicates takes linear time. Only the unresolved members are compared with every chunk.
    """
    schema = members.select("block", "member", col("member").alias("leader")).schema

    def find_leaders(df: DataFrame, tiles: Column) -> DataFrame:
        tiled = df.select(*members.columns, explode(tiles).alias("tile"))
        return _apply_per_tile(tiled, partial(_find_batch_leaders, threshold), schema)

    chunk_count = _chunk_count(chunk_size)
    large_blocks = members.groupBy("block").agg(
        chunk_count.alias("chunks"), F.min("member").alias("leader")
    )
    large_blocks = materialize(large_blocks.where("chunks > 1"), "large_blocks")
    if large_blocks.isEmpty():
        return find_leaders(members, array("block"))

    chunked = lookup(members, large_blocks, ["block"], "left")
    chunk_id = _chunk_id("chunks")
    pivot_tiles = _map_chunks("chunks", lambda chunk: xxhash64("block", chunk))
    member_tiles = array(xxhash64("block", chunk_id))
    tiles = when(col("member") == col("leader"), pivot_tiles).otherwise(member_tiles)
    first_pass = materialize(find_leaders(chunked, tiles), "near_pivot")

    resolved = first_pass.distinct().withColumn("settled", lit(True))
    chunked = chunked.dropna(subset="chunks").join(
        resolved, ["block", "member", "leader"], "left"
    )
    is_unresolved = isnull("settled")
    probe_chunk_id = _chunk_id("stray_chunks")
    probe_chunk_counts = (
        chunked.where(is_unresolved)
        .groupBy("block")
        .agg(chunk_count.alias("stray_chunks"))
    )
    target_tiles = _map_chunks(
        "stray_chunks", lambda probe: xxhash64("block", probe, chunk_id)
    )
    probe_tiles = _map_chunks(
        "chunks", lambda target: xxhash64("block", probe_chunk_id, target)
    )
    tiles = when(is_unresolved, array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    chunked = lookup(chunked, materialize(probe_chunk_counts, "strays"), ["block"])
    return first_pass.unionByName(find_leaders(chunked, tiles))


def count_links(
    members: DataFrame, copies: DataFrame, threshold: Fraction, chunk_size: int
) -> DataFrame:
    """Return `links` for each `member`: the total `copies` of all other members similar to it.

    Requires a `shingles` column. Every pair must be verified, so all chunks of a block are compared
    with each other. A pair is counted only in its first shared block and is never emitted as a row.
    """
    set_aggs = (first(name).alias(name) for name in ("size", "counts", "shingles"))
    members = members.groupBy("member").agg(
        collect_set("block").alias("blocks"), *set_aggs
    )
    members = materialize(members.join(copies, "member"), "linkable_sets")
    members = members.withColumn("block", explode("blocks"))
    chunk_counts = members.groupBy("block").agg(
        _chunk_count(chunk_size).alias("chunks")
    )

    def build_tile(other_chunk: Column) -> Column:
        tile = xxhash64(
            "block", least("chunk", other_chunk), greatest("chunk", other_chunk)
        )
        return struct(tile.alias("tile"), other_chunk.alias("other_chunk"))

    tiled = (
        lookup(members, materialize(chunk_counts, "chunks"), ["block"])
        .withColumn("chunk", _chunk_id("chunks"))
        .withColumn("blocks", F.filter("blocks", lambda block: block < col("block")))
        .select("*", inline(_map_chunks("chunks", build_tile)))
    )
    link_counts = _apply_per_tile(
        tiled, partial(_count_batch_links, threshold), "member binary, links long"
    )
    return link_counts.groupBy("member").agg(F.sum("links").alias("links"))


def _chunk_count(chunk_size: int) -> Column:
    slots = least(ceil(col("size") / SHINGLES_PER_SLOT), lit(chunk_size / 2))
    return ceil(F.sum(slots) / chunk_size)


def _chunk_id(count: str) -> Column:
    return pmod(xxhash64("member"), count)


def _map_chunks(count: str, func: Callable[[Column], Column]) -> Column:
    return transform(sequence(lit(0), col(count) - 1), func)


def _apply_per_tile(
    tiled: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply `func` to batches of complete tiles, each sorted by member."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, align_batches_to_groups(batches, "tile"))

    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "member")
    return sorted_tiles.mapInArrow(process_partition, schema)


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[slice, dict[str, np.ndarray]]]:
    """Yield the row slice and column arrays of each tile that has more than one member."""
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.column_names
    }
    for start, end in find_runs(columns["tile"]):
        if end - start > 1:
            yield slice(start, end), {
                name: values[start:end] for name, values in columns.items()
            }


def _find_batch_leaders(threshold: Fraction, batch: pa.RecordBatch) -> pa.RecordBatch:
    leaders = np.arange(len(batch))
    for rows, tile in _iter_tiles(batch):
        roots = find_component_roots(
            tile["counts"], tile["size"], threshold, tile.get("shingles")
        )
        leaders[rows] = rows.start + roots
    result = batch.select(["block", "member"]).append_column(
        "leader", batch["member"].take(leaders)
    )
    return result.filter(np.bincount(leaders)[leaders] > 1)


def _count_batch_links(threshold: Fraction, batch: pa.RecordBatch) -> pa.RecordBatch:
    links = np.zeros(len(batch), np.int64)
    for rows, tile in _iter_tiles(batch):
        earlier_blocks = [frozenset(blocks.tolist()) for blocks in tile["blocks"]]
        for row, candidates in find_candidate_pairs(
            tile["counts"], tile["size"], threshold
        ):
            candidates = candidates[
                tile["chunk"][candidates] == tile["other_chunk"][row]
            ]
            is_first_block = (
                earlier_blocks[row].isdisjoint(earlier_blocks[i]) for i in candidates
            )
            candidates = candidates[np.fromiter(is_first_block, bool)]
            candidates = verify_candidates(tile["shingles"], row, candidates, threshold)
            links[rows.start + row] += tile["copies"][candidates].sum()
            links[rows.start + candidates] += tile["copies"][row]
    return pa.record_batch({"member": batch["member"], "links": links}).filter(
        links > 0
    )
