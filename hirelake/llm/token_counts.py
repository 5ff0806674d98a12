"""Token counting without materializing token IDs.

Tokenizers never merge across pre-tokens, so a text's token count is the sum of its pre-tokens'
piece counts. Texts are pre-tokenized in the JVM, and only the corpus's distinct pre-tokens are
passed to the tokenizer.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    split,
    when,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelake.llm.batches import make_batched_udf, repartition_small_input
from hirelake.llm.budget import select_within_budget
from hirelake.llm.pre_tokens import SPLIT_PATTERN
from hirelake.llm.texts import WORD, sanitize_text
from hirelake.workspace import materialize

BROADCAST_BYTES = 16 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32

# Pre-tokenization pattern for vocabularies that use end-of-word markers and drop whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Characters unchanged by NFC, with the same case and category in every Unicode version:
# ASCII, Latin (except the dotted capital I), Cyrillic, and typographic dashes and quotes.
STABLE_CHARACTERS = r"\x09-\x0D\x20-\x7E¡-įı-ɏЀ-ҁ‐-‧"


class PieceCounter(NamedTuple):
    """Tokenizer-specific functions to pre-tokenize a text column and count a pre-token's pieces."""

    pre_tokens: Callable[[Column], Column]
    pieces: Callable[[str], int]


def load_piece_counter(path: str | Path) -> PieceCounter:
    """Load a `tokenizers` .json or SentencePiece .model file. Only the driver needs the file.

    Raises:
        ValueError: The tokenizer uses an unsupported pre-tokenization scheme.
    """
    path = Path(path)
    if path.suffix == ".model":
        return _build_sentencepiece_counter(path.read_bytes())
    return _build_json_counter(path.read_text(encoding="utf-8"))


def count_tokens(
    documents: DataFrame, counter: PieceCounter, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Compute `n_bytes` (UTF-8) and `n_tokens` for the full `text` of each `doc_id`.

    No BOS or EOS token is added, and special tokens in the text get the tokenizer's default
    handling. Null text is treated as empty, and null IDs are grouped like any other value. Rows are
    deduplicated, but different texts with the same ID each produce a row. Other columns are
    ignored, and empty input returns an empty DataFrame.

    Args:
        broadcast_bytes: Size budget for broadcasting the most frequent pre-tokens. This keeps hot
            keys out of the shuffle join that handles the remaining pre-tokens.
    """
    text = sanitize_text()
    document_keys = ["doc_id", "n_bytes", "text_hash"]
    occurrences = (
        repartition_small_input(documents.select("doc_id", "text"))
        .select(
            "doc_id",
            octet_length(text).cast("long").alias("n_bytes"),
            F.hash(text).alias("text_hash"),
            text.alias("text"),
        )
        .select(
            *document_keys,
            posexplode_outer(counter.pre_tokens(col("text"))).alias(
                "position", "pre_token"
            ),
        )
    )
    vocabulary = _count_pieces_per_pre_token(occurrences, counter.pieces)
    row_bytes = octet_length("pre_token") + ROW_OVERHEAD_BYTES
    common_pre_tokens = select_within_budget(
        vocabulary, col("count"), row_bytes, broadcast_bytes
    )

    # Each document gets one row per rare pre-token, plus one aggregating all its common ones. That
    # row needs no match in the join, so its join key is just a salt to avoid skew.
    is_rare = col("pieces").isNull() & col("pre_token").isNotNull()
    frequencies = (
        occurrences.join(
            broadcast(common_pre_tokens.drop("count")), "pre_token", "left"
        )
        .groupBy(*document_keys, when(is_rare, col("pre_token")).alias("rare"))
        .agg(
            count_if(is_rare).alias("frequency"),
            zeroifnull(F.sum("pieces")).alias("common_pieces"),
            count_if(zeroifnull("position") == 0).alias("copies"),
        )
        .withColumn(
            "pre_token", coalesce("rare", F.hash(*document_keys).cast("string"))
        )
    )
    piece_count = col("common_pieces") + col("frequency") * zeroifnull("pieces")
    return (
        frequencies.join(vocabulary.drop("count"), "pre_token", "left")
        .groupBy(*document_keys)
        .agg(F.sum(piece_count).alias("pieces"), F.sum("copies").alias("copies"))
        .select("doc_id", "n_bytes", expr("pieces DIV copies").alias("n_tokens"))
    )


def _count_pieces_per_pre_token(
    occurrences: DataFrame, count_pieces: Callable[[str], int]
) -> DataFrame:
    count_pieces_udf = make_batched_udf(
        lambda pre_tokens: pa.array(
            map(count_pieces, pre_tokens.to_pylist()), pa.int32()
        ),
        "int",
    )
    pre_token_counts = (
        occurrences.where(col("pre_token").isNotNull()).groupBy("pre_token").count()
    )
    return materialize(
        pre_token_counts.withColumn("pieces", count_pieces_udf("pre_token")),
        "pre_tokens",
    )


def _build_json_counter(tokenizer_json: str) -> PieceCounter:
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_exact, split_on_spaces = _build_splitters(config)
    added_token_patterns = (
        re.escape(token["content"]) for token in config["added_tokens"]
    )
    fallback_pattern = "(?i)" + "|".join(
        [f"[^{STABLE_CHARACTERS}]", *added_token_patterns]
    )

    def pre_tokenize(text: Column) -> Column:
        # If the JVM might split differently, split on spaces and leave the rest to the tokenizer.
        return when(text.rlike(fallback_pattern), split_on_spaces(text)).otherwise(
            split_exact(text)
        )

    return PieceCounter(
        pre_tokenize,
        lambda pre_token: len(tokenizer.encode(pre_token, add_special_tokens=False)),
    )


def _build_splitters(
    config: dict,
) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Return the tokenizer's exact splitter and a coarser, always-safe whitespace splitter."""
    normalizers = [
        step["type"] for step in _get_stage_steps(config["normalizer"], "normalizers")
    ]
    first_step, *remaining_steps = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    if any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    ):
        raise ValueError("Added tokens that take up white space are not supported")
    if (
        normalizers == ["NFC", "Replace", "Lowercase"]
        and first_step.get("pattern") == {"Regex": WORD_END_PATTERN}
        and first_step["behavior"] == "Removed"
    ):
        return (
            lambda text: regexp_extract_all(lower(text), lit(WORD_END_PATTERN), 0),
            lambda text: regexp_extract_all(text, lit(WORD), 0),
        )
    if (
        not (normalizers or remaining_steps)
        and first_step.get("type") == "ByteLevel"
        and first_step.get("use_regex", True)
        and not first_step["add_prefix_space"]
    ):
        return (
            lambda text: regexp_extract_all(text, lit(SPLIT_PATTERN), 0),
            lambda text: split(text, r"(?<=[\p{L}\p{N}\p{P}])(?= )"),
        )
    raise ValueError(
        "Only byte-level tokenizers and those that mark word ends are supported"
    )


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


def _build_sentencepiece_counter(model: bytes) -> PieceCounter:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if (
        any("▁" in piece.lstrip("▁") for piece in pieces)
        or processor.normalize("a") != "▁a"
    ):
        raise ValueError(
            "Only models that start each word with a piece of its own are supported"
        )
    return PieceCounter(
        # The space consumed by the split is restored by the model's dummy prefix.
        lambda text: split(text, r"(?s)(?<=[^ ▁]) (?=.)"),
        lambda pre_token: len(processor.encode(pre_token)),
    )
