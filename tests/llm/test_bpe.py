import random
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hirelake.llm.bpe import (
    ByteVocabulary,
    decode_documents,
    encode_documents,
    round_trip,
)
from hirelake.llm.perfect_hash import MinimalPerfectHash
from hirelake.llm.pre_tokens import CONTRACTIONS, SPLIT_PATTERN, split_texts
from hirelake.llm.tables import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_reference_encoding
from tests.support import make_df, get_physical_plan, collect_sorted

FRAGMENTS = [*"  ''aSé語😀1².\0\n\x1c\x85\xa0\u0301\u2003\u2014", *CONTRACTIONS]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def both(request) -> tuple[ByteVocabulary, tiktoken.Encoding]:
    return ByteVocabulary.load(tokenizer_file(request.param)), load_reference_encoding(
        request.param
    )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=4), min_size=1, unique=True))
def test_hash_is_perfect_and_minimal(keys):
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(len(keys)))


@settings(deadline=None, max_examples=300)
@given(st.text(st.characters(exclude_categories=["Cn", "Cs"])) | st.text("ab 's\n1."))
def test_token_ids_match_tiktoken(both, text):
    vocabulary, reference = both
    ids = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode_ordinary(text)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+ ?|\W"])
@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_split_texts_matches_regex_on_sliced_array(pattern, texts):
    pre_tokens = split_texts(pa.array(["before ", *texts, " after"])[1:-1], pattern)
    assert pre_tokens.to_pylist() == [regex.findall(pattern, text) for text in texts]


def test_split_texts_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(7)
        for chars in product(" \n'sle1.", repeat=size)
    ]
    expected = map(regex.compile(SPLIT_PATTERN).findall, texts)
    assert split_texts(pa.array(texts)).to_pylist() == list(expected)


def test_encodes_exact_token_match_unreachable_by_merges():
    vocabulary = ByteVocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    )
    ids = vocabulary.encode(pa.array(["abc", "abcd"]))
    assert ids.to_pylist() == [[256], list(b"abcd")]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteVocabulary({b"a": 0})


def test_edge_case_and_duplicate_rows_round_trip_exactly(spark, both):
    vocabulary, reference = both
    texts = [*EDGE_CASE_TEXTS, "".join(random.Random(0).choices("etaoin", k=20_000))]
    df = documents(spark, texts).withColumns(
        {"token_ids": lit("old"), "decoded": lit(1)}
    )
    result = decode_documents(encode_documents(df.union(df), vocabulary), vocabulary)
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(result, "doc_id", "token_ids", "decoded") == sorted(
        expected * 2
    )
    assert (
        collect_sorted(round_trip(df, vocabulary), "doc_id", "token_ids", "decoded")
        == expected
    )


def test_null_or_unknown_ids_decode_to_null(spark, both):
    token_id_lists = [None, [None], [-1], [5, 10**6], []]
    df = make_df(
        spark, ({"token_ids": ids} for ids in token_id_lists), "token_ids array<int>"
    )
    assert collect_sorted(decode_documents(df, both[0]), "decoded") == [(None,)] * 4 + [
        (b"",)
    ]


def test_filter_on_token_ids_does_not_encode_twice(spark, both):
    encoded = encode_documents(documents(spark, ["a"]), both[0])
    assert (
        get_physical_plan(encoded.where(F.size("token_ids") > 0)).count(
            "ArrowEvalPython"
        )
        == 1
    )
