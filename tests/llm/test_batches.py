import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hirelake.llm.batches import (
    MemoizedBatchFunction,
    slices,
    segment_sums,
    align_batches_to_groups,
)
from hirelake.llm.budget import select_within_budget
from hirelake.llm.texts import letter_words
from tests.support import collect_sorted


def test_slices_preserve_values_and_exceed_budget_by_at_most_one_value():
    values = pa.array(["abc", None, "", "x" * 50, "de", "fgh", "ijklmnop", "q"])
    chunks = [chunk.to_pylist() for chunk in slices(values, 5)]
    assert sum(chunks, []) == values.to_pylist()
    assert all(len("".join(filter(None, chunk[:-1]))) <= 5 for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3)), st.integers(1, 5))
def test_groups_are_not_split_across_batches(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    aligned_batches = align_batches_to_groups(table.to_batches(batch_size), "key")
    batches = [batch["key"].to_pylist() for batch in aligned_batches]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.arange(1, 5), np.array([0, 3, 0, 1, 0])).tolist() == [
        0,
        6,
        0,
        4,
        0,
    ]


@pytest.mark.parametrize(
    ("capacity_bytes", "expected"), [(1000, [3, 0, 1, 50]), (60, [3, 0, 1, 50, 1, 50])]
)
def test_memoized_function_computes_each_key_once_until_cache_is_full(
    capacity_bytes, expected
):
    computed = []

    def compute_lengths(keys: pa.Array) -> pa.Array:
        computed.extend(map(len, keys.to_pylist()))
        return pc.binary_length(keys)

    memoized = MemoizedBatchFunction(compute_lengths, capacity_bytes)
    for lengths in ([], [3, 0], [1, 0, 3], [], [3, 50], [1, 50]):
        assert (
            memoized(
                pa.array([b"x" * size for size in lengths], pa.binary())
            ).to_pylist()
            == lengths
        )
    assert computed == expected


@settings(deadline=None)
@given(st.lists(st.text("aBéÉж日 \n,1—😀́"), min_size=1))
def test_letter_words_matches_reference_regex(texts):
    words = letter_words(pa.array(texts))
    expected = [regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower()) for text in texts]
    assert words.lengths.tolist() == list(map(len, expected))
    assert words.distinct.take(words.codes).to_pylist() == sum(expected, [])


def test_selects_most_used_rows_within_budget(spark):
    df = spark.range(10).withColumn("uses", F.pow(2, "id"))
    assert collect_sorted(select_within_budget(df, col("uses"), lit(10), 35), "id") == [
        (7,),
        (8,),
        (9,),
    ]
    assert select_within_budget(df, lit(1), lit(10), 35).isEmpty()
