"""Small synthetic test corpora and reference results from the tokenizer libraries."""

import base64
import random
from collections.abc import Iterable

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelake.llm.pre_tokens import SPLIT_PATTERN
from hirelake.llm.tables import tokenizer_file
from tests.support import make_df

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "It's 1,234.50 O'CLOCK!!  They'RE  here\n\n\n  now ",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ café ́x",
    "no break wide\u0085next\x1cfile\x00nul​zero",
    "日本語のテキスト、空白なし。😀👩‍👩‍👧 ٣٤٥ ½",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s> ▁x ▁ y",
    "“Quoted” — Привет, мир…",
    "x" * 5000,
    "very long text " * 20_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None], **columns) -> DataFrame:
    """Build a documents DataFrame with ids from 0. Each extra column lists one value per text."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            **{name: values[doc_id] for name, values in columns.items()},
        }
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, CORPUS_TABLES["documents"])


def generate_words(
    rng: random.Random, count: int, syllables: str = "ta ri mo ne lu ka si do pe va"
) -> list[str]:
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` random positions replaced by unique words."""
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"w{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def load_reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = str(tokenizer_file(name))
    if name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )
