import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hirelake.llm.toxicity import train_toxicity, with_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, generate_words
from tests.support import make_df, collect_sorted

# These insults are made up for the test.
INSULTS = ["blorgface", "snirkwit", "grubnozzle", "zwackhead", "ploofbrain"]


def generate_text(rng: random.Random, toxic: int, length: int = 120) -> str:
    words = generate_words(rng, length) + rng.sample(INSULTS, 2 * toxic)
    return " ".join(rng.sample(words, len(words)))


def labels(spark, pairs):
    rows = ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs)
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def much_copied() -> list[str]:
    return generate_words(random.Random(5), 100, "qua zo fi gre bu hy wex ju")


@pytest.fixture(scope="module")
def model(spark, much_copied):
    rng = random.Random(0)
    toxic = [int(doc_id % 5 == 0) for doc_id in range(400)]
    texts = [generate_text(rng, label) for label in toxic]
    texts += [" ".join(edited(rng, much_copied, 1) + INSULTS[:2]) for _ in range(60)]
    edge_case_labels = [(None, 1), (1, None), (9999, 1), (0, 1)]
    labels_df = labels(
        spark,
        [*enumerate(toxic + [1] * 60 + [0] * len(EDGE_CASE_TEXTS)), *edge_case_labels],
    )
    return train_toxicity(documents(spark, texts + EDGE_CASE_TEXTS), labels_df)


def test_classifies_unseen_texts(model):
    rng = random.Random(1)
    expected = [i % 2 for i in range(200)]
    texts = [generate_text(rng, toxic, rng.randrange(5, 300)) for toxic in expected]
    assert (model.scores(pa.array(texts)).to_numpy() >= 0.5).tolist() == expected


def test_uppercase_or_unspaced_toxic_suffix_increases_score(model):
    clean_text = generate_text(random.Random(2), 0, 100_000)
    suffixes = ["", " ".join(INSULTS).upper(), "".join(INSULTS * 3)]
    clean_score, uppercase_score, unspaced_score = model.scores(
        pa.array([f"{clean_text} {suffix}" for suffix in suffixes])
    )
    assert (
        clean_score.as_py() < 0.5 <= uppercase_score.as_py()
        and unspaced_score.as_py() > clean_score.as_py()
    )


def test_benign_words_from_heavily_duplicated_toxic_text_score_low(model, much_copied):
    assert model.scores(pa.array([" ".join(much_copied)]))[0].as_py() < 0.5


def test_edge_case_and_duplicate_texts_score_low(spark, model):
    df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn("toxicity", lit("old"))
    scores = [
        score
        for _, score in collect_sorted(with_toxicity(df, model), "doc_id", "toxicity")
    ]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert all(0 <= score < 0.5 for score in scores)


@pytest.mark.parametrize("pairs", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, pairs):
    model = train_toxicity(documents(spark, ["a b c", None]), labels(spark, pairs))
    assert max(model.scores(pa.array(["", "a b c", INSULTS[0]])).to_pylist()) < 0.5
