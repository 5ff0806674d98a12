"""Helpers for reading a corpus's Parquet tables and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table (`documents`, `labels`, `pages`, `embeddings`) from `<name>.parquet`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def assign_fold(num_folds: int) -> Column:
    """Assign each `doc_id` to a fold using CRC32, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
