"""Quality scores from pooled random-indexing word vectors and a two-layer network.

The word vectors are learned from the whole corpus without labels. The network is trained on a
sample of labelled documents. 20% of that sample is held out to calibrate the softmax temperature,
so that a score can be interpreted as the probability that a document is high quality.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.llm.corpus import CHUNK_BYTES, apply_text_udf
from matinee.llm.kernels.learning import (
    fit_temperature,
    minimise_with_adam,
    softmax,
    cross_entropy_gradient,
)
from matinee.llm.kernels.texts import chunk_slices
from matinee.llm.sampling import Sample, SampleBounds, draw_stratified_sample
from matinee.llm.word_vectors import learn_word_vectors, pool_word_vectors

THRESHOLD = 0.5
HIDDEN_UNITS = 32
STEPS = 800

_CALIBRATION_EVERY = 5
_DECAY = 3e-3


class Network(NamedTuple):
    """A feed-forward network with a ReLU hidden layer and a linear output layer."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logits."""
        activations = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss, with weight decay."""
        activations, logits = self.forward(features)
        logit_grads = cross_entropy_gradient(logits, labels)
        hidden_grads = (logit_grads @ self.output.T) * (activations > 0)
        return Network(
            features.T @ hidden_grads + _DECAY * self.hidden,
            hidden_grads.sum(axis=0),
            activations.T @ logit_grads + _DECAY * self.output,
            logit_grads.sum(axis=0),
        )


class QualityModel(NamedTuple):
    """Word ``vectors``, a ``network`` over their pooled features, and a softmax ``temperature``."""

    vectors: np.ndarray
    network: Network
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        features = pool_word_vectors(self.vectors, texts)
        _, logits = self.network.forward(features)
        return pa.array(softmax(logits / self.temperature)[:, 1] * features.any(axis=1))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> QualityModel:
    """Learn word vectors from all ``docs``; fit ``labels.quality`` on a sample within ``bounds``."""
    quality_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    sample = draw_stratified_sample(
        docs, quality_labels.filter("label IN (0, 1)"), bounds
    )
    return fit_quality_model(learn_word_vectors(docs), sample)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row of ``docs``, including duplicates.

    Null, empty or blank text scores 0. A model trained without labels scores all other text 0.5.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", apply_text_udf(model.predict, "double").alias("score"))


def fit_quality_model(
    vectors: np.ndarray, sample: Sample, steps: int = STEPS, seed: int = 0
) -> QualityModel:
    """Train and calibrate the model, weighting classes by their frequency in all labelled rows."""
    rng = np.random.default_rng(seed)
    labels = sample.labels.astype(np.int64)
    chunks = list(chunk_slices(sample.texts, CHUNK_BYTES)) or [slice(0)]
    features = np.vstack(
        [pool_word_vectors(vectors, sample.texts[chunk]) for chunk in chunks]
    )
    hidden = rng.normal(0, 0.05, (features.shape[1], HIDDEN_UNITS))
    network = Network(
        hidden, np.zeros(HIDDEN_UNITS), np.zeros((HIDDEN_UNITS, 2)), np.zeros(2)
    )
    if not len(labels):
        return QualityModel(vectors, network, 1.0)

    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    scaled_features = (features - mean) / std
    calibration_rows = np.argsort(labels, kind="stable")[
        _CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY
    ]
    train_weights = sample.weights.copy()
    train_weights[calibration_rows] = 0
    batches = iter(
        rng.choice(len(labels), (steps, 128), p=train_weights / train_weights.sum())
    )

    def compute_gradients() -> Network:
        batch_rows = next(batches)
        return network.gradients(scaled_features[batch_rows], labels[batch_rows])

    minimise_with_adam(network, compute_gradients, steps, rate=0.01)
    _, logits = network.forward(scaled_features[calibration_rows])
    temperature = fit_temperature(
        logits, labels[calibration_rows], sample.weights[calibration_rows]
    )
    raw_feature_network = network._replace(
        hidden=hidden / std[:, None],
        hidden_bias=network.hidden_bias - mean / std @ hidden,
    )
    return QualityModel(vectors, raw_feature_network, temperature)
