"""Language identification with a bidirectional GRU over UTF-8 bytes.

Each text is split into consecutive windows, without truncation. The network predicts language
probabilities for each byte, and these are mean-pooled over the whole document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from matinee.llm.corpus import apply_text_udf
from matinee.llm.kernels.learning import minimise_with_adam
from matinee.llm.kernels.ragged import lengths_to_offsets, run_sums
from matinee.llm.kernels.recurrent import PADDING, ByteNetwork, init_network
from matinee.llm.kernels.texts import texts_to_bytes
from matinee.llm.sampling import Sample, SampleBounds, draw_stratified_sample

UNDETERMINED = "und"
WINDOW_BYTES = 64
HIDDEN_UNITS_PER_LANGUAGE = 2
HIDDEN_UNIT_BOUNDS = (8, 64)
TRAINING_STEPS = 300

_TRAINING_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 1024


class LanguageModel(NamedTuple):
    """A trained network and its class labels, ``languages``."""

    languages: list[str]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely ``language`` and its mean-pooled probability ``score``."""
        windows, offsets = _windows(texts)
        window_sums = np.zeros((len(windows), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            window_sums[batch] = (
                self.network.probabilities(windows[batch]).sum(axis=1).T
            )
        pooled = run_sums(window_sums, offsets)
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1)
        predictions = pa.array(self.languages).take(pooled.argmax(axis=1))
        return pa.StructArray.from_arrays([predictions, scores], ["language", "score"])


def train_language_model(
    docs: DataFrame, bounds: SampleBounds = SampleBounds()
) -> LanguageModel:
    """Train on ``text`` and non-null ``lang`` from a stratified sample limited by ``bounds``."""
    labels = docs.select("doc_id", col("lang").alias("label"))
    return fit_language_model(draw_stratified_sample(docs, labels, bounds))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, including duplicates.

    Texts that are null or contain no letters are ``UNDETERMINED`` with score 0, as are all texts
    if the model had no training data. Ties go to the language that sorts first. Texts are never
    truncated, other columns are ignored, and empty input produces no rows.
    """
    predictions = docs.select(
        "doc_id",
        col("text").rlike(r"\p{L}").alias("has_letter"),
        apply_text_udf(model.predict, "language string, score double").alias("best"),
    )
    is_identified = col("has_letter") & (col("best.language") != UNDETERMINED)
    return predictions.select(
        "doc_id",
        when(is_identified, col("best.language"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(is_identified, col("best.score")).otherwise(0.0).alias("score"),
    )


def fit_language_model(
    sample: Sample, steps: int = TRAINING_STEPS, seed: int = 0
) -> LanguageModel:
    """Train on random windows of the sampled texts. Hidden size scales with the language count."""
    rng = np.random.default_rng(seed)
    windows, offsets = _windows(sample.texts)
    non_empty = np.flatnonzero(np.diff(offsets))
    if not len(non_empty):
        return LanguageModel([UNDETERMINED], init_network(1, 1, rng))
    languages, labels = np.unique(sample.labels[non_empty], return_inverse=True)
    units = np.clip(HIDDEN_UNITS_PER_LANGUAGE * len(languages), *HIDDEN_UNIT_BOUNDS)
    network = init_network(len(languages), units, rng)

    def compute_batch_gradients() -> ByteNetwork:
        batch = rng.integers(len(non_empty), size=_TRAINING_BATCH_SIZE)
        window_indices = rng.integers(
            offsets[non_empty[batch]], offsets[non_empty[batch] + 1]
        )
        return network.gradients(windows[window_indices], labels[batch])

    minimise_with_adam(network, compute_batch_gradients, steps, rate=0.03)
    return LanguageModel(languages.tolist(), network)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows. Return the windows and each text's window offset."""
    data, offsets = texts_to_bytes(texts)
    lengths = np.diff(offsets)
    padded = np.insert(data, np.repeat(offsets[1:], -lengths % WINDOW_BYTES), PADDING)
    return padded.reshape(-1, WINDOW_BYTES), lengths_to_offsets(
        -(-lengths // WINDOW_BYTES)
    )
