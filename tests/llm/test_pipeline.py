import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from hirelake.llm.queries import BYTE_VOCABULARY
from hirelake.llm.tables import read_table
from hirelake.workspace import materialize
from tests.llm.corpus import (
    CORPUS_TABLES,
    documents,
    edited,
    generate_words,
    load_reference_encoding,
)
from tests.support import make_df, collect_sorted


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: generate_words(rng, 80) for doc_id in range(100)}
    # "blorgface" is a synthetic insult. Half of the texts containing it are unlabelled.
    texts |= {
        doc_id: [*generate_words(rng, 80), "blorgface"] for doc_id in range(100, 140)
    }
    texts |= {
        200: ["12", "+", "3"],
        201: [],
        300: texts[0],
        301: edited(rng, texts[1], 1),
    }
    texts[203] = "Это текст на другом языке".split() * 10
    doc_ids = [*texts, 2, 202]
    docs_df = documents(
        spark,
        [" ".join(texts[doc_id]) if doc_id in texts else None for doc_id in doc_ids],
        doc_id=doc_ids,
        lang=[None if doc_id % 7 == 0 else "aa" for doc_id in doc_ids],
        source=[None if doc_id % 2 else "web" for doc_id in doc_ids],
    ).withColumns(
        dict.fromkeys(["toxicity", "language", "document", "size"], lit("own"))
    )
    labels = ({"doc_id": doc_id, "toxic": int(doc_id >= 100)} for doc_id in range(120))
    make_df(spark, labels, CORPUS_TABLES["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    input_rows = set(collect_sorted(docs_df))
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert set(collect_sorted(docs_df)) <= input_rows
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")]
    assert ids_by_stage["toxicity"] == sorted(
        [*range(100), 2, 200, 201, 202, 203, 300, 301]
    )
    assert ids_by_stage["language_id"] == sorted([*range(100), 2, 300, 301])
    assert ids_by_stage["near_duplicates"] == list(range(100))
    # With 100 equal-length documents, weights of 5 and 2 give targets of 71.4 and 28.6 documents.
    assert Counter(doc_id % 2 for doc_id in ids_by_stage["source_mix"]) == {
        0: 72,
        1: 29,
    }


def test_pipeline_outputs_token_ids_of_deduplicated_texts(spark, sample):
    texts = dict(
        collect_sorted(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    reference_encoding = load_reference_encoding(BYTE_VOCABULARY)
    rows = collect_sorted(corpus_pipeline.run(spark, sample), "doc_id", "token_ids")
    assert all(
        token_ids == reference_encoding.encode_ordinary(texts[doc_id])
        for doc_id, token_ids in rows
    )
    copy_counts = Counter(doc_id for doc_id, _ in rows)
    assert (
        len({texts[doc_id] for doc_id in copy_counts}) == len(copy_counts) > 400
        and max(copy_counts.values()) <= 3
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
