"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from hirelake.operators.sizing import spread

# Intermediate arrays can be up to 50 times the size of the input text.
SLICE_BYTES = 512 * 1024
CACHE_BYTES = 32 * 1024 * 1024
# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split. Leave larger inputs unchanged."""
    return spread(df, MIN_SPLIT_BYTES)


def make_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of a string, binary or array column."""

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch, slice_bytes))
            # Arrow would otherwise retain its peak memory, on top of what NumPy and Python need.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer cannot copy the UDF into a filter and run it twice.
    return apply_to_slices.asNondeterministic()


def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of `values`, each within `slice_bytes` excluding its last value."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values)
        byte_width = values.type.value_type.byte_width
    else:
        lengths, byte_width = pc.binary_length(values), 1
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * byte_width
    for start, end in find_runs((np.cumsum(sizes) - sizes) // slice_bytes):
        yield values.slice(start, end - start)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list. `to_pylist` is 10x slower on short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def find_runs(keys: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key`, so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays of the same dtype, one per row."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(map(len, arrays)), np.concatenate(arrays)
    )


def merge_by_position(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Merge `(indices, values)` pairs into a single array ordered by index."""
    indices, values = zip(*parts, strict=True)
    return pa.concat_arrays(values).take(
        np.argsort(np.concatenate(indices), kind="stable")
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(lengths)))
    non_empty = lengths > 0
    if non_empty.any():
        sums[..., non_empty] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][non_empty], axis=-1
        )
    return sums


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


class MemoizedBatchFunction:
    """Memoizes a function over arrays of distinct byte strings, computing only cache misses.

    Results are cached as Arrow arrays, which use far less memory than a `dict`. The cache is
    cleared whenever it exceeds `capacity_bytes`.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity_bytes: int = CACHE_BYTES
    ):
        self._function = func
        self._capacity_bytes = capacity_bytes
        self._keys, self._values, self._bytes = [], [], 0

    def __call__(self, keys: pa.BinaryArray) -> pa.Array:
        indices = pc.index_in(pa.chunked_array(self._keys, keys.type), keys)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(keys)), hit_indices)
        new_keys = keys.take(miss_indices)
        computed = self._function(new_keys)
        cached = pa.chunked_array(self._values, computed.type).filter(
            indices.is_valid()
        )
        if len(miss_indices):
            self._keys.append(new_keys)
            self._values.append(computed)
            self._bytes += new_keys.nbytes + computed.nbytes
        if self._bytes > self._capacity_bytes:
            self._keys, self._values, self._bytes = [], [], 0
        return merge_by_position(
            (hit_indices, cached.combine_chunks()), (miss_indices, computed)
        )
