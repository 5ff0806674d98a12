"""End-to-end query tests that check results on the sample tables against independent references."""

import hashlib
import html
import re
import zlib
from statistics import mean

import pyarrow.parquet as pq
import pytest

from hirelake.llm import queries
from hirelake.plain_sql import get_query_sql
from tests.llm.corpus import reference_token_counts, load_reference_encoding
from tests.support import sort_rows, collect_sorted, run_sql, to_tuples

ALL_QUERIES = [
    queries.archived_pages,
    queries.token_counts,
    queries.source_mix,
    queries.embedding_duplicates,
    queries.token_round_trip,
    queries.toxicity_scores,
    queries.document_languages,
    queries.page_texts,
    queries.text_duplicates,
]


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.archived_pages, queries.text_duplicates])
def test_result_matches_sql(spark, sample, query):
    expected = to_tuples(run_sql(sample, get_query_sql(query)))
    assert collect_sorted(query(spark, sample)) == sort_rows(expected)


def test_token_counts_match_reference_tokenizer(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    counts = zip(
        texts,
        reference_token_counts(queries.WORD_VOCABULARY, [*texts.values()]),
        strict=True,
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts
    ]
    assert collect_sorted(queries.token_counts(spark, sample)) == expected


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    encoding = load_reference_encoding(queries.BYTE_VOCABULARY)
    encoded = {doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()}
    assert collect_sorted(queries.token_round_trip(spark, sample)) == [
        (
            doc_id,
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(texts[doc_id]),
        )
        for doc_id, token_ids in encoded.items()
    ]


def test_source_mix_preserves_corpus_size_and_meets_targets(spark, sample):
    mix = queries.source_mix(spark, sample).toPandas()
    sources = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    total_words = sum(
        len(text.encode().split())
        for text in read_column_by_id(sample, "documents", "text").values()
    )
    assert mix["size"].sum() == total_words == pytest.approx(sources["target"].sum())
    assert (sources["taken"] - sources["target"]).abs().max() <= 0.5
    assert (mix["taken"] <= 3 * mix["size"]).all()


def test_detects_held_out_toxic_documents(spark, data_root):
    # The smaller samples hold out fewer than ten toxic documents.
    sample = str(data_root / "sf0.1")
    labels = read_column_by_id(sample, "labels", "toxic")
    rows = collect_sorted(
        queries.toxicity_scores(spark, sample), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _ in rows
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in rows
        if held_out and doc_id in labels
    ]
    assert mean(predicted for toxic, predicted in pairs if toxic) >= 0.85
    assert mean(predicted for toxic, predicted in pairs if not toxic) <= 0.01


def test_identifies_languages_of_held_out_documents(spark, sample):
    langs = read_column_by_id(sample, "documents", "lang")
    rows = collect_sorted(
        queries.document_languages(spark, sample), "doc_id", "held_out", "lang_pred"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _ in rows
    )
    assert (
        mean(
            predicted == langs[doc_id]
            for doc_id, held_out, predicted in rows
            if held_out
        )
        >= 0.97
    )


def test_main_text_matches_article_content(spark, sample):
    def extract_article_text(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in read_column_by_id(sample, "pages", "html").items()
    ]
    assert (
        collect_sorted(queries.page_texts(spark, sample), "page_id", "text") == expected
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
