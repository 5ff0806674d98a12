"""Queries that run each operator on a full table of a corpus folder, with production parameters."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    length,
    sha2,
    size,
    substring_index,
)

from hirelake.llm import bpe, mixing, warc
from hirelake.llm.embeddings import find_near_duplicate_embeddings
from hirelake.llm.jaccard import cluster_near_duplicates
from hirelake.llm.language import train_language_model, with_language
from hirelake.llm.style_tree import extract_main_text
from hirelake.llm.tables import assign_fold, read_table, tokenizer_file
from hirelake.llm.token_counts import count_tokens, load_piece_counter
from hirelake.llm.toxicity import train_toxicity, with_toxicity
from hirelake.workspace import new_folder_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return one row per capture."""

    def extract_page_id(metadata_col: str) -> Column:
        return get(col(metadata_col)["page-id"], 0).cast("long")

    archive_dir = new_folder_path(spark, "archives")
    warc.write_archives(
        read_table(spark, sf_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.assemble_captures(warc.read_records(spark, archive_dir)).select(
        extract_page_id("metadata").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        substring_index("request.http_head", "\r\n", 1).alias("request_line"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counter = load_piece_counter(tokenizer_file(WORD_VOCABULARY))
    counts = count_tokens(read_table(spark, sf_dir, "documents"), counter)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    documents = read_table(spark, sf_dir, "documents")
    mix = mixing.mix_sources(documents, mixing.cyclic_weights(*SOURCE_WEIGHTS))
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links, duplicate cluster and keep flag at a cosine similarity of 0.9."""
    return find_near_duplicate_embeddings(read_table(spark, sf_dir, "embeddings"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the decoded bytes."""
    vocabulary = bpe.ByteVocabulary.load(tokenizer_file(BYTE_VOCABULARY))
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(documents, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = assign_fold(5) == 0
    model = train_toxicity(
        documents, read_table(spark, sf_dir, "labels").where(~is_held_out)
    )
    return with_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's main language, holding out one of three folds from training."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = assign_fold(3) == 1
    model = train_language_model(documents.where(~is_held_out))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        size("language.shares").alias("n_languages"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
