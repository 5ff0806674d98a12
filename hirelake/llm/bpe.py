"""Byte-level BPE encoding and decoding, without a shuffle.

Encoding has two paths. A pre-token that is already in the vocabulary is resolved with a minimal
perfect hash. Any other falls back to rank-ordered BPE merges, using a heap over a linked list.
"""

import base64
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.llm.batches import (
    MemoizedBatchFunction,
    make_batched_udf,
    merge_by_position,
    lengths_to_offsets,
    repartition_small_input,
    to_python_list,
)
from hirelake.llm.perfect_hash import MinimalPerfectHash
from hirelake.llm.pre_tokens import SPLIT_PATTERN, split_texts
from hirelake.llm.texts import sanitize_text


class ByteVocabulary:
    """A BPE vocabulary in which a token's rank is also its id. Must contain all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._pair_ranks = [
            [ranks.get(bytes([a, b])) for b in range(256)] for a in range(256)
        ]
        self._merged = MemoizedBatchFunction(self._merge_each)
        self._pattern = pattern
        self._hash = MinimalPerfectHash(list(ranks))
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        id_to_token = {rank: token for token, rank in ranks.items()}
        # Append a null sentinel after the last token. All out-of-range ids map to it.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteVocabulary":
        """Load a .tiktoken file, which has a Base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        splits = split_texts(texts, self._pattern)
        pre_tokens = splits.values.cast(pa.binary()).dictionary_encode()
        ids = self._ids_of(pre_tokens.dictionary).take(pre_tokens.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(splits.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        sentinel = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat < 0) | (flat > sentinel), sentinel, flat)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _ids_of(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        slot_ids = self._id_in_slot[self._hash.slots(to_python_list(pre_tokens))]
        in_vocab = pc.equal(self._tokens.take(slot_ids), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        hits = np.flatnonzero(in_vocab)
        misses = np.flatnonzero(~in_vocab)
        return merge_by_position(
            (hits, pa.ListArray.from_arrays(np.arange(len(hits) + 1), slot_ids[hits])),
            (misses, self._merged(pre_tokens.take(misses))),
        )

    def _merge_each(self, pieces: pa.BinaryArray) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for piece in to_python_list(pieces):
            ids.extend(self._merge(piece))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.int32))

    def _merge(self, piece: bytes) -> list[int]:
        """Encode a pre-token by merging the lowest-ranked pair first, or the leftmost on ties.

        Segments are indexed by start offset, and `ends` and `previous` form a doubly linked list.
        Each heap entry packs a pair's rank and start offset into one integer. An entry is stale
        if its rank no longer matches `ranks[start]`.
        """
        get_rank = self._ranks.get
        pair_ranks = self._pair_ranks
        size = len(piece)
        ids = [self._byte_ids[byte] for byte in piece]
        ends = list(range(1, size + 1))
        previous = list(range(-1, size))
        ranks = [pair_ranks[first][second] for first, second in pairwise(piece)]
        heap = [
            rank * size + start for start, rank in enumerate(ranks) if rank is not None
        ]
        heapify(heap)
        ranks.append(None)
        while heap:
            entry = heappop(heap)
            rank, start = entry // size, entry % size
            if ranks[start] != rank:
                continue
            right_start = ends[start]
            ids[start], ids[right_start], ranks[right_start] = rank, None, None
            end = ends[start] = ends[right_start]
            previous[end] = start
            rank = ranks[start] = (
                get_rank(piece[start : ends[end]]) if end < size else None
            )
            if rank is not None:
                heappush(heap, rank * size + start)
            if start:
                start = previous[start]
                rank = ranks[start] = get_rank(piece[start:end])
                if rank is not None:
                    heappush(heap, rank * size + start)
        return [token_id for token_id in ids if token_id is not None]


def encode_documents(documents: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add a `token_ids` column that encodes the full `text`, without special tokens.

    Null text yields an empty array. All rows, including duplicates, and all columns are preserved,
    except that an existing `token_ids` is replaced. Empty input yields empty output.
    """
    encode_udf = make_batched_udf(vocabulary.encode, "array<int>")
    return repartition_small_input(documents).withColumn(
        "token_ids", encode_udf(sanitize_text())
    )


def decode_documents(documents: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. A partial sequence may end mid-character.

    The result is null if the array is null or contains a null or unknown id. All rows, including
    duplicates, and all columns are preserved, except that an existing `decoded` is replaced. Empty
    input yields empty output.
    """
    decode_udf = make_batched_udf(vocabulary.decode, "binary")
    return documents.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents` to use one Python worker per task, not two."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "bytes"]
        )

    round_trip_udf = make_batched_udf(
        encode_and_decode, "struct<ids: array<int>, bytes: binary>"
    )
    return (
        repartition_small_input(documents)
        .withColumn("decoded", round_trip_udf(sanitize_text()))
        .withColumns({"token_ids": col("decoded.ids"), "decoded": col("decoded.bytes")})
    )
