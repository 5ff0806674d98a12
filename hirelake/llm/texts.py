"""Text sanitization and word tokenization helpers shared by the operators."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count

from hirelake.llm.batches import lengths_to_offsets, segment_sums

WORD = r"[^\x20\x09-\x0D]+"

# Maps non-letter ASCII characters to spaces and leaves all other bytes unchanged.
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def sanitize_text(column: str = "text") -> Column:
    """Return valid UTF-8 text, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


class Words(NamedTuple):
    """Dictionary-encoded words: `codes` index `distinct`, and `lengths` counts words per text."""

    distinct: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence["Words"]) -> "Words":
        """Concatenate one or more batches, re-encoding them against a shared vocabulary."""
        merged = pa.concat_arrays(
            [batch.distinct for batch in batches]
        ).dictionary_encode()
        offsets = lengths_to_offsets(len(batch.distinct) for batch in batches)
        new_codes = merged.indices.to_numpy()
        codes = [
            new_codes[offset:][batch.codes]
            for offset, batch in zip(offsets, batches, strict=False)
        ]
        lengths = [batch.lengths for batch in batches]
        return cls(merged.dictionary, np.concatenate(codes), np.concatenate(lengths))

    def of_texts(self, text_mask: np.ndarray) -> "Words":
        return self._replace(
            codes=self.codes[np.repeat(text_mask, self.lengths)],
            lengths=self.lengths[text_mask],
        )


def letter_words(texts: pa.Array) -> Words:
    """Tokenize non-null texts into lowercase runs of letters and their combining marks.

    Texts are first split on ASCII separators using a lookup table, so the slower Unicode rules run
    only once per distinct token.
    """
    translated = [
        text.translate(_ASCII_SEPARATOR_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    raw_tokens = pc.ascii_split_whitespace(pa.array(translated, pa.large_string()))
    encoded = raw_tokens.flatten().dictionary_encode()

    lowercased = pc.utf8_lower(encoded.dictionary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), r"^\pM+|[^\pL\pM]\pM*", " "
    )
    subtokens = pc.ascii_split_whitespace(
        pc.replace_with_mask(lowercased, has_non_alpha, cleaned)
    )
    flattened = subtokens.flatten()
    words = pc.if_else(pc.equal(flattened, ""), None, flattened).dictionary_encode()

    codes = pa.ListArray.from_arrays(subtokens.offsets, words.indices).take(
        encoded.indices
    )
    word_counts = segment_sums(
        words.is_valid().to_numpy(zero_copy_only=False).astype(np.int64),
        _list_lengths(subtokens),
    )
    lengths = segment_sums(
        word_counts[encoded.indices.to_numpy()], _list_lengths(raw_tokens)
    )
    return Words(
        words.dictionary,
        codes.flatten().drop_null().to_numpy(),
        lengths.astype(np.int64),
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy()
