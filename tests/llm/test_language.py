import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hirelake.llm import language
from hirelake.llm.language import train_language_model, with_language
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted

SYLLABLES = {
    "aa": "ta ri mo ne lu ka si do",
    "bb": "sch ein ge ung ne ber ta lich",
    "cc": "eau é ou ment oi ri que ne",
}


def generate_text(rng: random.Random, **word_counts: int) -> str:
    parts = (
        generate_words(rng, count, SYLLABLES[lang])
        for lang, count in word_counts.items()
    )
    return " ".join(word for words in parts for word in words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    langs = ["aa"] * 60 + ["bb", "cc"] * 10
    texts = [generate_text(rng, **{lang: 100}) for lang in langs]
    train_df = documents(
        spark, [*texts, "unlabelled", None, "123"], lang=[*langs, None, "dd", "ee"]
    )
    return train_language_model(train_df)


def identify_languages(model, *texts: str) -> list[dict]:
    return model.identify(pa.array(texts)).to_pylist()


def test_training_ignores_unlabelled_texts_and_texts_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_identifies_unseen_monolingual_texts_case_insensitively(model):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 40
    predictions = identify_languages(
        model, *(generate_text(rng, **{lang: 8}).upper() for lang in langs)
    )
    assert [pred["shares"] for pred in predictions] == [[(lang, 1.0)] for lang in langs]


def test_estimates_language_shares_and_ignores_single_foreign_word(model):
    rng = random.Random(2)
    word_counts = [
        {"aa": 60, "cc": 140},
        {"aa": 150, "bb": 90, "cc": 60},
        {"bb": 200, "cc": 1},
    ]
    bilingual, trilingual, noisy = identify_languages(
        model, *(generate_text(rng, **counts) for counts in word_counts)
    )
    assert dict(bilingual["shares"]) == pytest.approx({"aa": 0.3, "cc": 0.7}, abs=0.04)
    assert dict(trilingual["shares"]) == pytest.approx(
        {"aa": 0.5, "bb": 0.3, "cc": 0.2}, abs=0.04
    )
    assert (bilingual["lang"], bilingual["score"]) == (
        "cc",
        pytest.approx(0.7, abs=0.04),
    )
    assert noisy["shares"] == [("bb", 1.0)]


def test_word_shared_by_all_languages_has_low_confidence(model):
    assert identify_languages(model, "ne")[0]["score"] < 0.7


@pytest.mark.parametrize(
    "foreign", ["Это текст на другом языке. ", "日本語の文章、空白なし。"]
)
def test_unknown_language_scores_near_zero_but_short_quote_keeps_confidence(
    model, foreign
):
    with_quote = f"{generate_text(random.Random(3), bb=100)} {foreign}"
    short, long, with_quote = identify_languages(
        model, foreign, foreign * 5000, with_quote
    )
    assert all(
        pred["lang"] in SYLLABLES and 0 < pred["score"] < 0.01 for pred in (short, long)
    )
    assert (with_quote["lang"], with_quote["score"]) == (
        "bb",
        pytest.approx(1, abs=0.01),
    )


def test_handles_edge_case_and_duplicate_texts(spark, model):
    texts = ["12 + 3 = 15 😀", *EDGE_CASE_TEXTS]
    df = documents(spark, texts * 2).withColumn("language", lit("old"))
    predictions = collect_sorted(
        with_language(df, model), "doc_id", "language.lang", "language.score"
    )
    predictions = [row[1:] for row in predictions]
    assert predictions[: len(texts)] == predictions[len(texts) :]
    assert predictions[:4] == [("und", 0.0)] * 4
    assert all(
        lang in SYLLABLES and 0 < score <= 1
        for lang, score in predictions[4 : len(texts)]
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = train_language_model(documents(spark, ["some text"]))
    assert identify_languages(model, "some text") == [
        {"lang": "und", "score": 0.0, "shares": []}
    ]


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1"):
        train_language_model(documents(spark, ["a", "b"], lang=["aa", "bb"]))
