import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from hirelake.llm.mixing import cyclic_weights, mix_sources, named_weights
from tests.llm.corpus import documents
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_physical_plan,
    collect_sorted,
    session_settings,
)

BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "B", "é", "a", None], [10, 1, 4, 5, 3], k=600)
    texts = ["w " * rng.choice([0, 1, 5, 20, 90]) for _ in sources]
    return documents(spark, texts, source=sources)


@pytest.fixture(scope="module")
def mix(corpus):
    return mix_sources(corpus, cyclic_weights(5, 2, 1), block_words=BLOCK_WORDS)


def test_excess_quota_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 80, "c": 400, "d": 10, None: 500}
    df = documents(spark, ["w " * size for size in sizes.values()], source=list(sizes))
    allocation_df = mix_sources(df, cyclic_weights(5, 2, 1)).taken()
    # With a and d capped at 30 words each, b would get 376 of the remaining 940,
    # so it is capped at 240. The other two sources split the remaining 700.
    targets = [
        target for _, target in collect_sorted(allocation_df, "doc_id", "target")
    ]
    assert targets == pytest.approx([30, 240, 700 / 3, 30, 1400 / 3])
    assert collect_sorted(allocation_df, "doc_id", "taken") == list(
        enumerate([30, 240, 233, 30, 467])
    )


def test_each_source_meets_target_by_sampling_documents_evenly(mix):
    rows = collect_sorted(
        mix.taken(), "source", "target", "source_size", "size", "taken"
    )
    for (_, target, source_size), source_rows in groupby(rows, key=lambda row: row[:3]):
        source_rows, epochs = [row[3:] for row in source_rows], target // source_size
        assert abs(sum(taken for _, taken in source_rows) - target) <= 0.5
        assert all(
            epochs * size <= taken <= min(epochs + 1, 3) * size
            for size, taken in source_rows
        )
    assert len(rows) == 600 and "Python" not in get_physical_plan(mix.taken())


def test_slots_follow_van_der_corput_sequence_and_hold_full_blocks(mix):
    pieces = collect_sorted(mix.pieces, "slot", "source_number", "offset", "words")
    sources = collect_sorted(mix.sources, "source_number", "blocks")
    block_sources = [source for source, blocks in sources for _ in range(blocks)]
    num_bits = (len(block_sources) - 1).bit_length()
    points = [int(f"{index:0{num_bits}b}"[::-1], 2) for index in range(2**num_bits)]
    schedule = [block_sources[point] for point in points if point < len(block_sources)]
    assert sorted({piece[:2] for piece in pieces}) == list(enumerate(schedule))

    for (slot, source), slot_pieces in groupby(pieces, key=lambda piece: piece[:2]):
        positions = [
            pos
            for *_, offset, words in slot_pieces
            for pos in range(offset, offset + words)
        ]
        is_last = source not in schedule[slot + 1 :]
        assert positions == list(range(len(positions) if is_last else BLOCK_WORDS))
    for source, count in Counter(schedule[100:200]).items():
        assert abs(count - 100 * schedule.count(source) / len(schedule)) < 4


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus, mix):
    weights = cyclic_weights(5, 2, 1)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        repartitioned_mix = mix_sources(
            corpus.repartition(5), weights, block_words=BLOCK_WORDS
        )
        assert collect_sorted(repartitioned_mix.pieces) == collect_sorted(mix.pieces)
    reseeded_mix = mix_sources(corpus, weights, block_words=BLOCK_WORDS, seed=1)
    assert collect_sorted(reseeded_mix.pieces) != collect_sorted(mix.pieces)


def test_handles_edge_case_rows_and_excludes_unweighted_source(spark):
    df = documents(
        spark,
        ["a b", "a b", None, "c d", "e f g h i j k l"],
        doc_id=[1, 1, 2, None, 4],
        source=[None, None, None, None, "unwanted"],
    ).withColumns(dict.fromkeys(["size", "copies", "row", "document"], lit("own")))
    mixed_df = mix_sources(df, named_weights({None: 1})).apply(df)
    assert mixed_df.columns == df.columns
    assert collect_sorted(mixed_df, "doc_id", "text", "size") == (
        [(None, "c d", "own")] * 3 + [(1, "a b", "own")] * 3
    )
