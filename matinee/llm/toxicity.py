"""Bag-of-subwords toxicity classifier (Joulin et al., Bag of Tricks for Text Classification).

Each word is represented by itself and its character n-grams, so an obfuscated spelling shares most
of its embeddings with the original word. A document is the mean of its subword embeddings, which a
linear softmax layer maps to a probability. The embeddings and the output layer are trained jointly.
Only discriminative subwords get their own embedding. All others share one, which keeps the model
small and prevents overfitting to the few labelled documents.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from matinee.llm.corpus import apply_text_udf
from matinee.llm.kernels.learning import (
    minimise_with_adam,
    softmax,
    cross_entropy_gradient,
)
from matinee.llm.kernels.ragged import concat_ranges, run_starts, run_sums, splitmix64
from matinee.llm.kernels.texts import (
    sliding_uint64,
    texts_to_bytes,
    split_normalised_words,
    chunk_slices,
)
from matinee.llm.sampling import Sample, SampleBounds, draw_stratified_sample

THRESHOLD = 0.7
NGRAM_SIZES = range(3, 7)
EMBEDDING_DIM = 16
MAX_SUBWORD_EMBEDDINGS = 2048
TRAINING_STEPS = 400

_BUCKET_BITS = 21
_NO_SUBWORD = 2**_BUCKET_BITS
_CHUNK_BYTES = 2**22
_VOCABULARY_BYTES = 2**16
# Smoothing: each bag includes this many copies of the shared embedding, so that a single n-gram
# cannot dominate the score of a short text.
_NEUTRAL_SUBWORDS = 400
# Chi-squared critical value for p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8


class ToxicityModel(NamedTuple):
    """Classifier weights. ``embeddings`` has the shared row, then one per hash in ``buckets``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        # The logits are linear in the mean, so the embeddings can be projected before averaging.
        subword_logits = np.append(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0]), 0
        )
        words = split_normalised_words(texts)
        lookup = _build_embedding_lookup(self.buckets)
        word_totals = np.zeros((2, len(words.vocabulary)))
        for chunk in chunk_slices(words.vocabulary, _VOCABULARY_BYTES):
            subwords, offsets = _hash_subwords(words.vocabulary[chunk])
            for sums, values in zip(
                word_totals, (subwords != _NO_SUBWORD, subword_logits[lookup[subwords]])
            ):
                sums[chunk] = run_sums(values.sum(axis=0), offsets)
        counts, logit_sums = (
            run_sums(sums[words.ids], words.offsets) for sums in word_totals
        )
        mean = (logit_sums + _NEUTRAL_SUBWORDS * subword_logits[0]) / (
            counts + _NEUTRAL_SUBWORDS
        )
        logits = self.bias + np.outer(mean, [0, 1])
        return pa.array(softmax(logits)[:, 1] * (counts > 0))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> ToxicityModel:
    """Train on a sample, limited by ``bounds``, of ``docs`` whose ``labels.toxic`` is 0 or 1."""
    int_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    return fit_toxicity_model(
        draw_stratified_sample(docs, int_labels.filter("label IN (0, 1)"), bounds)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row of ``docs``, including duplicates.

    A text that is null or has no words scores 0. If the model was not trained on both classes, all
    other texts score 0.5. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` scoring below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(_score_column(model) < threshold)


def fit_toxicity_model(
    sample: Sample, steps: int = TRAINING_STEPS, seed: int = 0
) -> ToxicityModel:
    """Fit the classifier on class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    labels = sample.labels.astype(np.int64)
    output_weights = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    class_indices = [np.flatnonzero(labels == n) for n in (0, 1)]
    if not all(map(len, class_indices)):
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros((1, EMBEDDING_DIM)), output_weights, bias
        )

    buckets, subword_weights = _select_significant_subwords(sample.texts, labels)
    lookup = _build_embedding_lookup(buckets)
    features = np.zeros((len(labels), len(buckets) + 1), np.float32)
    for row, bag in zip(features, _iter_subword_bags(sample.texts)):
        row[:] = np.bincount(lookup[bag], minlength=len(row)) / (
            len(bag) + _NEUTRAL_SUBWORDS
        )
    # Scale each embedding by the strength of the evidence for its subword. The shared embedding
    # is fixed at zero.
    scales = np.append(0, subword_weights).astype(np.float32)
    scales /= np.median((features @ scales)[class_indices[1]]) or 1
    features *= scales
    embeddings = np.zeros((len(scales), EMBEDDING_DIM), np.float32)

    def compute_gradients() -> tuple[np.ndarray, ...]:
        batch_indices = np.concatenate(
            [rng.choice(indices, 64) for indices in class_indices]
        )
        batch = features[batch_indices]
        means = batch @ embeddings
        logit_grads = cross_entropy_gradient(
            means @ output_weights + bias, labels[batch_indices]
        )
        return (
            batch.T @ logit_grads @ output_weights.T,
            means.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    minimise_with_adam(
        (embeddings, output_weights, bias), compute_gradients, steps, rate=0.1
    )
    return ToxicityModel(buckets, embeddings * scales[:, None], output_weights, bias)


def _score_column(model: ToxicityModel) -> Column:
    return apply_text_udf(model.predict, "double", _CHUNK_BYTES)


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword hashes of every ``<word>``, and the offset of each word.

    Hashes are indexed by n-gram size and character position. Positions where the n-gram would run
    past the end of the word hold ``_NO_SUBWORD``, except for one that stores the whole-word hash.
    """
    data, offsets = texts_to_bytes(vocabulary)
    brackets = np.tile(np.frombuffer(b"<>", np.uint8), len(vocabulary))
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], brackets)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    offsets = starts.searchsorted(offsets + 2 * np.arange(len(offsets)))
    widths = np.diff(starts, append=len(data)).clip(max=4).astype(np.uint64)
    hashes = char_hashes = splitmix64(sliding_uint64(data)[starts] << 64 - 8 * widths)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(starts))

    subwords = np.empty((len(NGRAM_SIZES), len(starts)), np.int32)
    for size in range(2, NGRAM_SIZES.stop):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(char_hashes, 1 - size)
        if size in NGRAM_SIZES:
            buckets = hashes >> 64 - _BUCKET_BITS
            subwords[NGRAM_SIZES.index(size)] = np.where(
                remaining >= size, buckets, _NO_SUBWORD
            )
    word_hashes = run_sums(
        splitmix64(char_hashes + remaining.astype(np.uint64)), offsets
    )
    subwords[0, offsets[1:] - 1] = word_hashes >> 64 - _BUCKET_BITS
    return subwords, offsets


def _iter_subword_bags(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the subword hashes of each text, including duplicates."""
    for chunk in chunk_slices(texts, _CHUNK_BYTES // 2):
        words = split_normalised_words(texts[chunk])
        subwords, offsets = _hash_subwords(words.vocabulary)
        is_subword = subwords != _NO_SUBWORD
        sizes = run_sums(is_subword.sum(axis=0), offsets)
        flat_hashes = subwords.T[is_subword.T]
        starts = np.cumsum(sizes) - sizes
        for word_ids in np.split(words.ids, words.offsets[1:-1]):
            yield flat_hashes[concat_ranges(starts[word_ids], sizes[word_ids])]


def _select_significant_subwords(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes overrepresented in toxic texts (chi-squared test), and their weights."""
    doc_freqs = np.zeros((2, _NO_SUBWORD), np.int32)
    for label, bag in zip(labels, map(np.sort, _iter_subword_bags(texts))):
        doc_freqs[label, bag[run_starts(bag)[:-1]]] += 1
    candidates = np.flatnonzero(doc_freqs[1])
    (clean_freq, toxic_freq), toxic_rate = (
        doc_freqs[:, candidates].astype(np.float64),
        labels.mean(),
    )
    total_freq = clean_freq + toxic_freq
    variance = (
        total_freq * (1 - total_freq / len(labels)) * toxic_rate * (1 - toxic_rate)
    )
    chi2 = np.maximum(toxic_freq - toxic_rate * total_freq, 0) ** 2 / np.maximum(
        variance, 1e-9
    )
    selected = np.argsort(-chi2, kind="stable")[:MAX_SUBWORD_EMBEDDINGS]
    selected = selected[
        chi2[selected] > min(_SIGNIFICANCE_THRESHOLD, chi2.max(initial=0) / 2)
    ]
    # The weight rises steeply with the odds, to favour subwords that never occur in clean texts.
    odds = (toxic_freq[selected] / toxic_rate + 1 / toxic_rate) / (
        clean_freq[selected] / (1 - toxic_rate) + 1 / toxic_rate
    )
    return candidates[selected], np.log(odds) ** 4


def _build_embedding_lookup(buckets: np.ndarray) -> np.ndarray:
    """Map each hash to its embedding row. ``_NO_SUBWORD`` maps to one past the last row."""
    lookup = np.zeros(_NO_SUBWORD + 1, np.min_scalar_type(len(buckets) + 1))
    lookup[np.append(buckets, _NO_SUBWORD)] = np.arange(len(buckets) + 1) + 1
    return lookup
