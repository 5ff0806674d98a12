"""Convert texts to shingle sets and assign blocking keys so that every similar pair shares a block.

A DataFrame of texts has a `doc_id`, a binary `text` and an integer `handle`. The handle is only a
lookup key for fetching a text again, so it does not need to be unique.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    posexplode,
    when,
)
from xxhash import xxh3_128_digest

from hirelake.llm.batches import make_batched_udf, to_list_array, lengths_to_offsets
from hirelake.llm.budget import select_within_budget
from hirelake.llm.shingles import count_vector, shingle_set
from hirelake.operators.skew import lookup
from hirelake.workspace import drop_materialized, materialize

COMMON_SHINGLES = 1_000_000
# Common shingles are detected by repeats within a batch of this many bytes of text.
NEIGHBOURHOOD_BYTES = 4 * 1024 * 1024


def profile_texts(texts: DataFrame, width: int) -> DataFrame:
    """Profile each text's shingle set as a digest (`node`), a `size` and a `counts` vector.

    A shingle found in several texts of a batch is listed in the `repeats` of the first of them,
    with its frequency in that batch as `uses`.
    """

    def profile_batch(values: pa.Array) -> pa.StructArray:
        sets = [shingle_set(text, width) for text in values.to_pylist()]
        shingles = np.concatenate(sets)
        _, first_indices, freqs = np.unique(
            shingles, return_index=True, return_counts=True
        )
        order = np.argsort(first_indices[freqs > 1])
        first_indices = first_indices[freqs > 1][order]
        freqs = freqs[freqs > 1][order]
        repeats = pa.ListArray.from_arrays(
            np.searchsorted(first_indices, lengths_to_offsets(map(len, sets))),
            pa.StructArray.from_arrays(
                [shingles[first_indices], freqs], ["shingle", "uses"]
            ),
        )
        return _build_profile_array(sets, repeats=repeats)

    result_type = _profile_schema("repeats: array<struct<shingle: long, uses: long>>")
    profile = make_batched_udf(profile_batch, result_type, NEIGHBOURHOOD_BYTES)(
        "text"
    ).alias("set")
    return texts.select("doc_id", "handle", profile).select("doc_id", "handle", "set.*")


def assign_blocks(
    texts: DataFrame, profiles: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return (`handle`, `block`) pairs such that any two similar texts share a block.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): under any fixed ordering, similar
    sets share a shingle within their first (1 - threshold) fraction. Common shingles sort last, so
    boilerplate does not group unrelated texts. A shingle's block id is the handle of one text that
    contains it, which merges the shingles of a shared passage into one block. Block ids of common
    shingles are precomputed, so no hot key reaches the shuffle. The choice of common shingles
    affects only performance, never the result.
    """
    repeats = materialize(
        profiles.select("handle", inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"), F.min("handle").alias("block")),
        "repeated_shingles",
    )
    common_table = select_within_budget(
        repeats, col("uses"), lit(1), COMMON_SHINGLES
    ).toArrow()
    drop_materialized(repeats)
    # A zero-frequency sentinel keeps lookups in bounds for shingles that sort after every entry.
    sentinel = {"shingle": 2**63 - 1, "uses": 0, "block": 0}
    common_table = common_table.sort_by("shingle")
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        [
            np.append(common_table[name].to_numpy(), value)
            for name, value in sentinel.items()
        ]
    )

    def extract_prefix_keys(values: pa.Array) -> pa.StructArray:
        common_shingles, common_freqs, common_blocks = common_broadcast.value
        keys, block_counts = [], []
        for shingles in (shingle_set(text, width) for text in values.to_pylist()):
            indices = np.searchsorted(common_shingles, shingles)
            freqs = np.where(
                common_shingles[indices] == shingles, common_freqs[indices], 0
            )
            prefix = np.argsort(freqs, kind="stable")[
                : int(len(shingles) * (1 - threshold)) + 1
            ]
            is_common = freqs[prefix] > 0
            blocks = np.unique(common_blocks[indices[prefix[is_common]]])
            keys.append(np.concatenate((blocks, shingles[prefix[~is_common]])))
            block_counts.append(len(blocks))
        return pa.StructArray.from_arrays(
            [to_list_array(keys), block_counts], ["keys", "blocks"]
        )

    prefix_keys = make_batched_udf(
        extract_prefix_keys, "struct<keys: array<long>, blocks: long>"
    )("text")
    is_block = col("is_block")
    key_window = Window.partitionBy("key", when(is_block, col("handle")))
    shared_block = when(
        count("*").over(key_window) > 1, F.min("handle").over(key_window)
    )
    return (
        texts.select("handle", prefix_keys.alias("leading"))
        .select(
            "handle", "leading.blocks", posexplode("leading.keys").alias("place", "key")
        )
        .select("handle", "key", (col("place") < col("blocks")).alias("is_block"))
        .select(
            "handle", when(is_block, col("key")).otherwise(shared_block).alias("block")
        )
        .dropna()
        .distinct()
    )


def fetch_sets(candidates: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Materialize the shingle sets for the candidate handles in each block."""

    def shingle_batch(values: pa.Array) -> pa.StructArray:
        sets = [shingle_set(text, width) for text in values.to_pylist()]
        return _build_profile_array(sets, shingles=to_list_array(sets))

    handle_blocks = candidates.groupBy("handle").agg(
        collect_set("block").alias("blocks")
    )
    profile = make_batched_udf(shingle_batch, _profile_schema("shingles: array<long>"))(
        "text"
    )
    members = (
        lookup(
            texts.select("handle", "text"),
            materialize(handle_blocks, "survivors"),
            ["handle"],
        )
        .dropDuplicates(["handle", "text"])
        .select("blocks", profile.alias("set"))
        .select(explode("blocks").alias("block"), "set.*")
        .where("size > 0")
        .withColumnRenamed("node", "member")
    )
    return materialize(members, "surviving_sets")


def _build_profile_array(
    sets: list[np.ndarray], **extra_fields: pa.Array
) -> pa.StructArray:
    fields = {
        "node": pa.array(map(xxh3_128_digest, sets)),
        "size": pa.array(map(len, sets)),
        "counts": pa.array(map(count_vector, sets)),
        **extra_fields,
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _profile_schema(extra_fields: str) -> str:
    return f"struct<node: binary, size: long, counts: binary, {extra_fields}>"
