"""Language identification with a mixture model (based on Lui, Lau and Baldwin, 2014).

Each word is drawn from one of the document's languages, with a likelihood given by its byte
n-grams. Expectation-maximisation (EM) estimates the language proportions. Languages are then added
greedily, largest first, while the log-likelihood gain exceeds the penalty for an extra language.
An unknown language with a uniform n-gram distribution is scored under the same penalty.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    SLICE_BYTES,
    make_batched_udf,
    lengths_to_offsets,
    repartition_small_input,
    slices,
    segment_sums,
)
from hirelake.llm.texts import letter_words, sanitize_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
MOST_LANGUAGES = 400
# Interpolation weight for smoothing each language's n-gram distribution with the pooled one.
SMOOTHING_WEIGHT = 0.01
# The inverse of this caps the likelihood ratio that one word can contribute between two languages.
MIN_WORD_LIKELIHOOD = 1e-4
LANGUAGE_PENALTY = 6.0
# Keeps the odds finite for long texts in unknown languages, reserving a score of 0 for `und`.
MAX_LOG_ODDS = 30.0
SHARE_TOLERANCE = 0.002


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages and their per-bucket log-likelihoods, plus an unknown-language column."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict `lang`, `score` and `shares` for each text. Texts must not be null."""
        words = letter_words(texts)
        shares = np.zeros((len(texts), len(self.languages) + 1))
        scores = np.zeros(len(texts))
        scorable = (words.lengths > 0) & bool(self.languages)
        if scorable.any():
            likelihoods, unknown_loglik = self._word_likelihoods(words.distinct)
            lengths = words.lengths[scorable]
            mixture, confidence = _select_mixture(
                likelihoods.take(words.codes, axis=1), lengths
            )
            unknown_log_odds = (
                segment_sums(unknown_loglik[words.codes], lengths) - LANGUAGE_PENALTY
            )
            confidence /= 1 + np.exp(np.minimum(unknown_log_odds, MAX_LOG_ODDS))
            shares[scorable, 1:], scores[scorable] = (
                mixture.T,
                mixture.max(axis=0) * confidence,
            )

        labels = pa.array([UNDETERMINED, *self.languages])
        present = shares > 0
        offsets = lengths_to_offsets(present.sum(axis=1))
        selected = labels.take(present.nonzero()[1])
        fields = {
            "lang": labels.take(shares.argmax(axis=1)),
            "score": scores.clip(0, 1),
            "shares": pa.MapArray.from_arrays(offsets, selected, shares[present]),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _word_likelihoods(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word likelihoods (one row per language) and unknown-language log-likelihoods.

        Both are relative to each word's most likely trained language.
        """
        buckets, lengths = _ngram_buckets(words)
        byte_loglik = sum(
            self.log_likelihoods.take(bucket_ids, axis=0) for bucket_ids in buckets
        )
        # Average over n-gram orders, since each byte is counted once per order.
        loglik = (
            np.add.reduceat(byte_loglik, lengths_to_offsets(lengths)[:-1]).T.copy()
            / MAX_NGRAM_LENGTH
        )
        limit = -np.log(np.float32(MIN_WORD_LIKELIHOOD))
        loglik = (loglik - loglik[:-1].max(axis=0)).clip(-limit, limit)
        return np.exp(loglik[:-1]), loglik[-1]


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the n-gram counts of the full `text` per `lang`, ignoring nulls in either.

    The model has a fixed number of buckets per language, regardless of corpus size.

    Raises:
        ValueError: `lang` has more than `MOST_LANGUAGES` distinct values, which suggests it is not
            a language column.
    """
    labelled = documents.dropna(subset="lang").select(
        "lang", sanitize_text().alias("text")
    )
    if labelled.select("lang").distinct().count() > MOST_LANGUAGES:
        raise ValueError(f"A model holds at most {MOST_LANGUAGES} languages")
    totals = (
        repartition_small_input(labelled)
        .mapInArrow(_count_ngrams, "lang string, bucket int, count double")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return _build_model(totals)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `language` struct column with the prediction for the full `text`.

    `shares` maps each selected language to its proportion of the words. `lang` is the language with
    the largest share, with ties broken by sort order. `score` is that share scaled by confidence:
    it is lower for short, ambiguous texts and near 0 for texts unlike any trained language, such
    as those in another script.

    A null text, a text without letters or a model without languages yields `und`, a score of 0 and
    empty shares. All rows, including duplicates, and all columns are preserved, except that an
    existing `language` is replaced. Empty input yields empty output.
    """
    identify_udf = make_batched_udf(
        model.identify,
        "struct<lang: string, score: double, shares: map<string, double>>",
        # Memory usage per slice grows with the number of languages.
        slice_bytes=SLICE_BYTES * 4 // max(len(model.languages), 4),
    )
    return repartition_small_input(documents).withColumn(
        "language", identify_udf(sanitize_text())
    )


def _build_model(totals: pa.Table) -> LanguageModel:
    """Build a model from the `count` per `lang` and `bucket`.

    Likelihoods are relative to the mean across languages.
    """
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((2**BUCKET_BITS + 1, len(languages)))
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["bucket"].to_numpy(), lang_indices] = totals["count"].to_numpy()

    probs = counts / counts.sum(axis=0)
    pooled = probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
    ratio = np.divide(probs, pooled, out=np.ones_like(probs), where=pooled > 0)
    smoothed = (1 - SMOOTHING_WEIGHT) * ratio + SMOOTHING_WEIGHT
    # Unseen n-grams get the same smoothing floor as n-grams seen only in other languages.
    unknown = 1 / np.maximum(pooled * 2**BUCKET_BITS, SMOOTHING_WEIGHT)
    unknown[-1] = 1
    return LanguageModel(
        tuple(languages), np.log(np.hstack([smoothed, unknown]), dtype=np.float32)
    )


def _ngram_buckets(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each byte for every n-gram order, and the padded word byte lengths.

    Words are padded with a space on each side. N-grams that extend past the padding map to the
    sentinel bucket at the last index.
    """
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    lengths = pc.binary_length(padded).to_numpy()
    size = int(lengths.sum())
    data = np.zeros(size + MAX_NGRAM_LENGTH, np.uint32)
    data[:size] = np.frombuffer(padded.buffers()[2], np.uint8, size)
    bytes_left = np.repeat(np.cumsum(lengths), lengths) - np.arange(size)

    buckets, ngrams = [], np.zeros(size, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | data[offset : offset + size]
        hashed = ngrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
        buckets.append(np.where(bytes_left > offset, hashed, 2**BUCKET_BITS))
    return buckets, lengths


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**BUCKET_BITS + 1))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for words in map(
                letter_words, slices(batch["text"].filter(pc.equal(batch[0], lang)))
            ):
                buckets, lengths = _ngram_buckets(words.distinct)
                weights = np.repeat(
                    np.bincount(words.codes, minlength=len(lengths)), lengths
                )
                for bucket_ids in buckets:
                    counts[lang] += np.bincount(bucket_ids, weights, 2**BUCKET_BITS + 1)
    for lang, lang_counts in counts.items():
        seen = np.flatnonzero(lang_counts[:-1]).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(seen)),
                "bucket": seen,
                "count": lang_counts[seen],
            }
        )


def _select_mixture(
    likelihoods: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Choose each text's languages by greedy forward selection.

    Args:
        likelihoods: One row per language and one column per word, with texts concatenated.
        lengths: The word count of each text. All must be positive.

    Returns:
        The language proportions, with one column per text, and each text's single-language
        posterior summed over its selected languages.
    """
    mono_loglik = segment_sums(np.log(likelihoods), lengths)
    best_loglik = mono_loglik.max(axis=0)
    selected = np.eye(len(mono_loglik))[:, mono_loglik.argmax(axis=0)]
    posterior = np.exp(mono_loglik - best_loglik)

    full_mixture, _ = _fit_mixture(likelihoods, lengths, np.ones_like(mono_loglik))
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    active = np.arange(len(lengths))
    for n_languages in range(2, len(mono_loglik) + 1):
        initial_shares = np.where(
            ranks[:, active] < n_languages, full_mixture[:, active], 0
        )
        shares, loglik = _fit_mixture(likelihoods, lengths, initial_shares)
        improved = loglik - best_loglik[active] > LANGUAGE_PENALTY + np.log(lengths) / 2
        active = active[improved]
        selected[:, active], best_loglik[active] = shares[:, improved], loglik[improved]
        likelihoods, lengths = _select_texts(likelihoods, lengths, improved)
    return selected, (posterior * (selected > 0)).sum(axis=0) / posterior.sum(axis=0)


def _fit_mixture(
    likelihoods: np.ndarray, lengths: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on each text until it converges, and return its proportions and log-likelihood."""
    shares = start / start.sum(axis=0)
    loglik = np.zeros(len(lengths))
    active = np.arange(len(lengths))
    while len(active):
        joint = np.repeat(shares[:, active].astype(np.float32), lengths, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        joint /= marginal
        expected = segment_sums(joint, lengths)
        expected /= expected.sum(axis=0)
        unconverged = np.abs(expected - shares[:, active]).max(axis=0) > SHARE_TOLERANCE
        shares[:, active], loglik[active] = expected, segment_sums(
            np.log(marginal), lengths
        )
        active = active[unconverged]
        likelihoods, lengths = _select_texts(likelihoods, lengths, unconverged)
    return shares, loglik


def _select_texts(
    likelihoods: np.ndarray, lengths: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if mask.all():
        return likelihoods, lengths
    return likelihoods.compress(np.repeat(mask, lengths), axis=1), lengths[mask]
