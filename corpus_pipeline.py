"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the output of the previous stage, and the corpus directory. All stages
except the last return rows of their input and preserve its schema, including any extra columns.
Empty input produces empty output. Each stage documents how it handles nulls and duplicates.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from hirelake.llm.bpe import ByteVocabulary, encode_documents
from hirelake.llm.jaccard import drop_near_duplicates
from hirelake.llm.language import train_language_model, with_language
from hirelake.llm.mixing import cyclic_weights, mix_sources
from hirelake.llm.queries import BYTE_VOCABULARY, SOURCE_WEIGHTS, TOXICITY_THRESHOLD
from hirelake.llm.tables import read_table, tokenizer_file
from hirelake.llm.toxicity import train_toxicity, with_toxicity
from hirelake.session import build_session
from hirelake.workspace import drop_materialized, materialize, tidied_up

# One language must cover at least a third of the text, so texts in two or three languages pass.
MIN_LANGUAGE_SCORE = 1 / 3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `labels`. Keep empty texts and duplicates."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored_df = with_toxicity(_nest_document(docs), model)
    return scored_df.where(col("toxicity") < TOXICITY_THRESHOLD).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or no identifiable language, using a model trained on `lang`.

    Documents with a null `lang` are scored too, and dropped if they match no known language.
    Duplicates are kept. If every `lang` is null, there is no training data and all rows are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    scored_df = with_language(_nest_document(docs), model)
    return scored_df.where(col("language.score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Rows with no words or id are kept."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, targeting the same total word count.

    A null source is also weighted. Duplicate rows count once; documents with no words are dropped.
    """
    return mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS)).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `token_ids` and `n_tokens`. Null text has no tokens."""
    vocabulary = ByteVocabulary.load(tokenizer_file(BYTE_VOCABULARY))
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_text),
    ("source_mix", mix_by_source),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(previous_docs)
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select `text` and nest each row in `document`, so scores cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))


def main() -> None:
    parser = ArgumentParser(
        description="Turn a corpus into the token ids of a training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with tidied_up(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
