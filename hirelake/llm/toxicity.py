"""Toxicity classification using compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. A window's
gain is the number of bytes saved by compressing it with the toxic dictionary instead. Windows span
a single word, because even toxic documents are mostly ordinary words, which would dilute the signal
in a wider window. Each passage's windows are counted at several gain thresholds. The weight of each
threshold, and the decision boundary for a given passage length, are calibrated on documents held
out from dictionary training.
"""

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from hirelake.llm.batches import (
    SLICE_BYTES,
    MemoizedBatchFunction,
    make_batched_udf,
    mix_hashes,
    lengths_to_offsets,
    repartition_small_input,
    to_python_list,
    find_runs,
    slices,
)
from hirelake.llm.texts import Words, letter_words, sanitize_text

SAMPLE_DOCUMENTS = 2500
SAMPLE_BYTES = 10 * 1024 * 1024
WINDOW_BYTES = 32
PASSAGE_WORDS = 512
TOXIC_DICTIONARY_BYTES = 16 * 1024
ORDINARY_DICTIONARY_BYTES = 110 * 1024
COMPRESSION_LEVEL = 6
MIN_MATCH_LENGTH = 6
# zstandard stores tiny inputs uncompressed. Zero padding ensures every window gets compressed.
PADDING = bytes(32)
STEM_LENGTHS = (4, 5, 6, 7, WINDOW_BYTES)
MIN_ENRICHMENT = 10
MIN_TOXIC_TEXTS = 3
CALIBRATION_FOLDS = 3
GAIN_THRESHOLDS = range(1, 8)
EMPTY_TEXT_FEATURES = (*(0.0 for _ in GAIN_THRESHOLDS), 0.0, 1.0)
L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and the calibrated weights for `_extract_features` output."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: tuple[float, ...] = ()

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic. Texts must be non-null."""
        words = letter_words(texts)
        features = _extract_features(words, self.gains(words.distinct))
        return pa.array(_sigmoid(features @ self.weights))

    def gains(self, words: pa.Array) -> np.ndarray:
        """Return each distinct word's compression gain, or the maximum if it spans many windows."""
        return self._gains_of(words.cast(pa.binary())).to_numpy()

    @cached_property
    def _gains_of(self) -> MemoizedBatchFunction:
        compress_toxic = _make_compressor(self.toxic_dictionary)
        compress_ordinary = _make_compressor(self.ordinary_dictionary)

        def compute_gain(word: bytes) -> int:
            delimited = b" %b " % word
            stride = WINDOW_BYTES // 2
            starts = range(0, max(len(delimited) - stride, 1), stride)
            windows = (
                delimited[start : start + WINDOW_BYTES] + PADDING for start in starts
            )
            return max(
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            )

        return MemoizedBatchFunction(
            lambda words: pa.array(
                np.fromiter(map(compute_gain, to_python_list(words)), np.int32)
            )
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_gains_of"
        }


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on the `text` of documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    The model is fitted on full texts, capped at `sample_documents` and `sample_bytes` per class.
    Texts larger than a tenth of `sample_bytes` are skipped. Samples are reweighted to match the
    true class distribution. Null IDs and labels are ignored, an ID with conflicting labels counts
    as toxic, and duplicates count once. With no toxic examples, all text is scored as non-toxic.
    """
    texts, targets, class_sizes = _sample_training_data(
        documents, labels, sample_documents, sample_bytes
    )
    words = Words.joined(
        [*map(letter_words, [*slices(texts, 2 * SLICE_BYTES)] or [texts])]
    )
    del texts
    pa.default_memory_pool().release_unused()
    dedup_mask = _near_dedup_mask(words, targets)
    words = words.of_texts(dedup_mask)
    targets = targets[dedup_mask]
    text_ids = np.arange(len(targets), dtype=np.int32)
    occurrences = _Uses(np.repeat(text_ids, words.lengths), words.codes).distinct()

    folds = np.argsort(np.argsort(targets, kind="stable")) % CALIBRATION_FOLDS
    features = np.zeros((len(targets), len(EMPTY_TEXT_FEATURES)))
    for fold in range(CALIBRATION_FOLDS):
        holdout_mask = folds == fold
        model = _train_dictionaries(
            words.distinct, occurrences.within(~holdout_mask), targets
        )
        holdout_words = np.unique(occurrences.within(holdout_mask).words)
        gains = np.zeros(len(words.distinct))
        gains[holdout_words] = model.gains(words.distinct.take(holdout_words))
        features[holdout_mask] = _extract_features(words.of_texts(holdout_mask), gains)

    sample_counts = np.bincount(targets, minlength=2)
    sample_weights = (
        class_sizes[targets]
        / sample_counts[targets]
        * len(targets)
        / max(class_sizes.sum(), 1)
    )
    model = _train_dictionaries(words.distinct, occurrences, targets)
    return replace(model, weights=_fit_logistic(features, targets, sample_weights))


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability that `text` is toxic, computed over all its windows.

    Null text is treated as empty, and scores like any short text with no toxic window. All rows
    (including duplicates) and columns are preserved, but an existing `toxicity` is overwritten.
    Empty input returns an empty DataFrame.
    """
    score_udf = make_batched_udf(model.scores, "double")
    return repartition_small_input(documents).withColumn(
        "toxicity", score_udf(sanitize_text())
    )


class _Uses(NamedTuple):
    """Word occurrences as (text ID, word code) pairs, stored in parallel arrays."""

    texts: np.ndarray
    words: np.ndarray

    def distinct(self) -> "_Uses":
        """Return the deduplicated pairs, sorted by text ID."""
        pairs = self.texts.astype(np.int64) << 32
        pairs |= self.words
        pairs.sort()
        pairs = np.concatenate((pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]]))
        return self._make(((pairs >> 32).astype(np.int32), pairs.astype(np.int32)))

    def within(self, text_mask: np.ndarray) -> "_Uses":
        return self.where(text_mask[self.texts])

    def where(self, mask: np.ndarray) -> "_Uses":
        return self._make(column[mask] for column in self)


def _extract_features(words: Words, gains: np.ndarray) -> np.ndarray:
    """Build per-text features: max windows per passage at each threshold, length and a bias term.

    Passages overlap by half, and each distinct window counts once per passage. This stops the
    surrounding text from diluting a toxic passage, and a repeated borderline word from inflating
    the score.
    """
    offsets = lengths_to_offsets(words.lengths)
    max_counts = np.zeros((len(GAIN_THRESHOLDS), len(words.lengths)))

    def get_text_ids(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(offsets, positions, side="right") - 1

    hits = np.flatnonzero((gains >= GAIN_THRESHOLDS[0])[words.codes])
    offset_in_text = hits - offsets[get_text_ids(hits)]
    for shift in (0, PASSAGE_WORDS // 2):
        offset_in_passage = np.minimum(
            (offset_in_text + shift) % PASSAGE_WORDS, offset_in_text
        )
        occurrences = _Uses(hits - offset_in_passage, words.codes[hits]).distinct()
        starts, passage_ids = np.unique(occurrences.texts, return_inverse=True)
        for max_per_text, threshold in zip(max_counts, GAIN_THRESHOLDS, strict=True):
            window_counts = np.bincount(
                passage_ids, gains[occurrences.words] >= threshold
            )
            np.maximum.at(max_per_text, get_text_ids(starts), window_counts)
    lengths = np.minimum(words.lengths, PASSAGE_WORDS)
    return np.column_stack(
        [*np.log1p(max_counts), np.log1p(lengths / 100), np.ones(len(lengths))]
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Sample by ID hash, and return the texts, their labels and the total ID count per class."""
    labelled_ids = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    label_counts = dict(labelled_ids.groupBy("toxic").count().collect())
    id_hash = xxhash64("doc_id")
    ordinary_ids, toxic_ids = (
        labelled_ids.where(col("toxic") == label).orderBy(id_hash).limit(max_documents)
        for label in (0, 1)
    )
    class_window = Window.partitionBy("toxic").orderBy("lot", "text")
    sample = (
        documents.select("doc_id", "text")
        .join(broadcast(ordinary_ids.union(toxic_ids)), "doc_id")
        .groupBy("toxic", sanitize_text().alias("text"))
        .agg(F.min(id_hash).alias("lot"))
        .where(octet_length("text") <= max_bytes // 10)
        .withColumn("bytes", F.sum(octet_length("text")).over(class_window))
        .where(col("bytes") <= max_bytes)
        .toArrow()
        .sort_by([("lot", "ascending"), ("bytes", "ascending")])
    )
    class_sizes = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy(), class_sizes


def _near_dedup_mask(words: Words, targets: np.ndarray) -> np.ndarray:
    """Return a mask of texts that share no word-trigram MinHash with an earlier one in their class.

    Without this, rare words in a heavily duplicated text would look predictive of its class.
    """
    num_hashes = 3
    min_hashes = np.tile(np.arange(len(targets), dtype=np.uint64), (num_hashes, 1))
    for text_id, (start, end) in enumerate(pairwise(lengths_to_offsets(words.lengths))):
        codes = words.codes[start:end].astype(np.uint64)
        hashes = (
            mix_hashes(mix_hashes(codes[:-2]) + codes[1:-1])
            + codes[2:] * 2
            + int(targets[text_id])
        )
        for row in min_hashes if len(hashes) else ():
            hashes = mix_hashes(hashes)
            row[text_id] = hashes.min()
    retained_ids = np.arange(len(targets))
    for row in min_hashes:
        retained_ids = retained_ids[np.unique(row[retained_ids], return_index=True)[1]]
    return np.isin(np.arange(len(targets)), retained_ids)


def _train_dictionaries(
    words: pa.Array, occurrences: _Uses, targets: np.ndarray
) -> ToxicityModel:
    """Train one dictionary on ordinary texts and one on the windows enriched in toxic texts.

    Each is then extended with the windows of its class that the initial model misclassifies.
    """
    toxic_occurrences = occurrences.within(targets == 1)
    ordinary_occurrences = occurrences.within(targets == 0)
    is_predictive = _flag_enriched_words(words, toxic_occurrences, ordinary_occurrences)
    toxic_occurrences = toxic_occurrences.where(is_predictive[toxic_occurrences.words])
    ordinary_occurrences = ordinary_occurrences.where(
        ~is_predictive[ordinary_occurrences.words]
    )
    windows = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    windows = windows.cast(pa.binary()).to_numpy(zero_copy_only=False)
    pa.default_memory_pool().release_unused()
    initial_model = ToxicityModel(
        _train_dictionary(windows, toxic_occurrences, TOXIC_DICTIONARY_BYTES),
        _train_dictionary(windows, ordinary_occurrences, ORDINARY_DICTIONARY_BYTES),
    )

    toxic_words = np.unique(toxic_occurrences.words)
    ordinary_words = np.unique(ordinary_occurrences.words)
    false_negatives = toxic_words[
        initial_model.gains(words.take(toxic_words)) < GAIN_THRESHOLDS[-1]
    ]
    false_positives = ordinary_words[
        initial_model.gains(words.take(ordinary_words)) > GAIN_THRESHOLDS[0]
    ]
    return ToxicityModel(
        initial_model.toxic_dictionary + b"".join(windows[false_negatives]),
        initial_model.ordinary_dictionary + b"".join(windows[false_positives]),
    )


def _flag_enriched_words(
    words: pa.Array, toxic_occurrences: _Uses, ordinary_occurrences: _Uses
) -> np.ndarray:
    """Flag words whose full form or stem is significantly overrepresented in toxic text."""
    is_predictive = np.zeros(len(words), bool)
    if not (len(toxic_occurrences.words) and len(ordinary_occurrences.words)):
        return is_predictive
    toxic_fraction = len(toxic_occurrences.words) / (
        len(toxic_occurrences.words) + len(ordinary_occurrences.words)
    )
    for length in STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        text_stem_pairs = toxic_occurrences._replace(
            words=stems[toxic_occurrences.words]
        ).distinct()
        toxic_counts, ordinary_counts, toxic_text_counts = (
            np.bincount(stem_codes, minlength=len(words))
            for stem_codes in (
                stems[toxic_occurrences.words],
                stems[ordinary_occurrences.words],
                text_stem_pairs.words,
            )
        )
        totals = np.maximum(toxic_counts + ordinary_counts, 1)
        log_likelihood_ratio = toxic_counts * np.log(
            np.maximum(toxic_counts, 1) / (totals * toxic_fraction)
        )
        log_likelihood_ratio += ordinary_counts * np.log(
            np.maximum(ordinary_counts, 1) / (totals * (1 - toxic_fraction))
        )
        is_significant = log_likelihood_ratio > math.log(
            np.count_nonzero(toxic_counts > 1) + 2
        )
        is_significant &= toxic_text_counts >= MIN_TOXIC_TEXTS
        is_enriched = (
            toxic_counts / toxic_fraction
            >= MIN_ENRICHMENT * ordinary_counts / (1 - toxic_fraction)
        )
        # A longer stem that is common in ordinary text overrides a match on a shorter one.
        is_predictive = (is_predictive | is_significant[stems]) & is_enriched[stems]
    return is_predictive


def _train_dictionary(windows: np.ndarray, occurrences: _Uses, dict_size: int) -> bytes:
    """Train a dictionary on each text's distinct windows, or use the raw samples for tiny input."""
    samples = [
        b"".join(
            sorted(
                windows[occurrences.words[start:end]],
                key=lambda w: zlib.crc32(w, start),
            )
        )
        for start, end in find_runs(occurrences.texts)
    ]
    if len(samples) < 10 or sum(map(len, samples)) < 512:
        return b" " * 8 + b"".join(samples)
    return zstandard.train_dictionary(
        dict_size,
        samples,
        k=2 * WINDOW_BYTES,
        d=MIN_MATCH_LENGTH,
        split_point=1.0,
        steps=1,
        level=3,
    ).as_bytes()


def _make_compressor(dict_bytes: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=WINDOW_BYTES + len(PADDING),
        dict_size=len(dict_bytes),
        min_match=MIN_MATCH_LENGTH,
        write_dict_id=False,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(dict_bytes)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit L2-regularized logistic regression weights, adding empty text as a negative example."""
    features = np.vstack([features, EMPTY_TEXT_FEATURES])
    targets, sample_weights = np.append(targets, 0), np.append(sample_weights, 1)

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * targets) * (features @ weights))
        return sample_weights @ log_losses + L2_PENALTY / 2 * weights @ weights

    num_features = len(EMPTY_TEXT_FEATURES)
    weights, step, ridge = (
        np.zeros(num_features),
        np.ones(num_features),
        L2_PENALTY * np.eye(num_features),
    )
    while np.abs(step).max() > 1e-6:
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + L2_PENALTY * weights
        )
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return tuple(weights.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
