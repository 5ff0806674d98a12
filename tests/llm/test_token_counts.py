import json
import random
import re

import pytest
from pyspark.sql.functions import lit

from hirelake.llm.tables import tokenizer_file
from hirelake.llm.token_counts import (
    STABLE_CHARACTERS,
    count_tokens,
    load_piece_counter,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, reference_token_counts
from tests.support import collect_sorted

WORD_BPE_TOKENIZER = "word_bpe_49k.json"


def random_texts() -> list[str]:
    """Return each character the JVM pre-tokenizes in several contexts, plus random strings."""
    rng = random.Random(1)
    stable_chars = re.findall(
        f"[{STABLE_CHARACTERS}]", "".join(map(chr, range(0x3000)))
    )
    basic_parts = [*"aB1'.,  \n\t", "'s", "'LL", "the", "é"]
    extended_parts = [*basic_parts, *"Σİ́ 日▁😀", "<|endoftext|>"]
    return [
        *(f"{c} a{c}b 1{c}2 .{c}{c}. '{c}" for c in stable_chars),
        *(
            "".join(rng.choices(parts, k=12))
            for parts in (basic_parts, extended_parts)
            for _ in range(600)
        ),
    ]


@pytest.mark.parametrize(
    "name", [WORD_BPE_TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_for_common_and_rare_pre_tokens(
    spark, as_if_large, name
):
    texts = [*EDGE_CASE_TEXTS, *random_texts()]
    counter = load_piece_counter(tokenizer_file(name))
    counts_df = count_tokens(documents(spark, texts), counter, broadcast_bytes=1000)
    texts = [text or "" for text in texts]
    byte_lengths = (len(text.encode()) for text in texts)
    expected = zip(
        range(len(texts)),
        byte_lengths,
        reference_token_counts(name, texts),
        strict=True,
    )
    assert collect_sorted(counts_df) == list(expected)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    df = documents(spark, ["a b", "a b", "a b c", "a"], doc_id=[1, 1, 1, None])
    df = df.withColumns(dict.fromkeys(["n_tokens", "pre_token", "pieces"], lit(9)))
    counts_df = count_tokens(df, load_piece_counter(tokenizer_file(WORD_BPE_TOKENIZER)))
    assert collect_sorted(counts_df) == [(None, 1, 1), (1, 3, 2), (1, 5, 3)]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(tokenizer_file(WORD_BPE_TOKENIZER).read_text()) | {
        "pre_tokenizer": None
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        load_piece_counter(tmp_path / "other.json")
