"""Licence detection using a trained paragraph classifier, confirmed by template matching.

A multinomial logistic regression on binary unigram and bigram features assigns each paragraph to
a licence family, to ``UNKNOWN`` for an unrecognised licence, or to ``NONE``. It is trained on each
family's notices, both standalone and embedded in non-licence paragraphs from the corpus. A
held-out set calibrates the temperature and the confidence threshold below which a prediction
falls back to ``UNKNOWN``. A family is *confirmed* if the paragraph also matches a template for it.
"""

import random
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    get,
    length,
    size,
    sort_array,
    split,
    when,
)

from matinee.llm.corpus import apply_text_udf, uniform
from matinee.llm.kernels.learning import (
    fit_temperature,
    minimise_with_adam,
    softmax,
    cross_entropy_gradient,
)
from matinee.llm.kernels.ragged import offsets_to_run_ids, run_starts
from matinee.llm.kernels.texts import (
    NORMALISATION_TABLE,
    texts_to_bytes,
    split_normalised_words,
    bytes_to_texts,
)
from matinee.llm.licence_templates import (
    FAMILIES,
    GRANT_TEMPLATES,
    UNKNOWN_NAME_TEMPLATES,
    MINIMAL_GRANT_TEMPLATES,
)

NONE = "none"
UNKNOWN = "unknown"
CLASSES = (NONE, UNKNOWN, *FAMILIES)
MAX_NEGATIVE_PARAGRAPHS = 2000
MAX_NEGATIVE_CHARS = 4000
TEMPLATE_MATCH_THRESHOLD = 0.8

_EXAMPLES_PER_CLASS = 250
_LEGAL_TERMS_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|public domain"
)
_NOTICES_TYPE = (
    "array<struct<paragraph: int, family: string, probability: double, match: double>>"
)
# Typical range of line widths, in bytes, for hard-wrapped plain text.
_WRAPPED_WIDTHS = (40, 100)


class NgramVocabulary(NamedTuple):
    """Feature ids for unigrams (``words``) and a lookup table for bigrams (``pairs``).

    An id of -1 means no feature. The table's last row and column are for out-of-vocabulary words.
    """

    words: pa.Array
    pairs: np.ndarray

    @property
    def count(self) -> int:
        """The total number of unigram and bigram features."""
        return int(self.pairs.max()) + 1

    def present(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature ids in each paragraph, and each paragraph's offset."""
        words = split_normalised_words(paragraphs)
        unigram_ids = words.numbered_by(self.words)
        rows = offsets_to_run_ids(words.offsets)
        bigram_ids = np.where(
            rows[1:] == rows[:-1], self.pairs[unigram_ids[:-1], unigram_ids[1:]], -1
        )
        matches = [(ids, np.flatnonzero(ids >= 0)) for ids in (unigram_ids, bigram_ids)]
        keys = _sorted_union(
            *(rows[indices] << 32 | ids[indices] for ids, indices in matches)
        )
        return keys & 2**32 - 1, keys.searchsorted(np.arange(len(paragraphs) + 1) << 32)


class LicenceModel(NamedTuple):
    """A classifier with calibrated ``weights`` and ``bias``, and bigram ``templates`` by family."""

    grams: NgramVocabulary
    weights: np.ndarray
    bias: np.ndarray
    least_confidence: float
    templates: dict[str, list[set]]

    def notices(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the paragraphs whose probability of being a notice exceeds 0.5."""
        paragraphs, text_offsets = split_paragraphs(texts)
        ngram_ids, offsets = self.grams.present(paragraphs)
        rows = np.flatnonzero(np.diff(offsets))
        logits = (
            np.add.reduceat(self.weights.take(ngram_ids, axis=0), offsets[rows])
            + self.bias
        )
        probs = softmax(logits)
        is_notice = probs[:, CLASSES.index(NONE)] < 0.5
        rows = rows[is_notice]
        probs = probs[is_notice, 1:]
        class_ids = probs.argmax(axis=1) + 1
        confidence = probs.max(axis=1).astype(np.float64)
        is_confident = confidence >= self.least_confidence
        families = [
            CLASSES[i] if confident else UNKNOWN
            for i, confident in zip(class_ids, is_confident)
        ]
        match_scores = map(
            self._match, paragraphs.take(rows).cast(pa.large_binary()), families
        )
        paragraph_indices = (
            rows - text_offsets[text_offsets.searchsorted(rows, "right") - 1]
        )
        fields = {
            "paragraph": pa.array(paragraph_indices, pa.int32()),
            "family": pa.array(families, pa.string()),
            "probability": pa.array(confidence),
            "match": pa.array(match_scores, pa.float64()),
        }
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            pa.array(rows.searchsorted(text_offsets), pa.int32()), entries
        )

    def _match(self, paragraph: pa.Scalar, family: str) -> float:
        """Return the highest fraction of any family template's bigrams found in the paragraph."""
        bigrams = _extract_bigrams(paragraph.as_py())
        return max(
            (len(t & bigrams) / len(t) for t in self.templates.get(family, ())),
            default=0.0,
        )


def train_licence_model(
    docs: DataFrame, max_paragraphs: int = MAX_NEGATIVE_PARAGRAPHS
) -> LicenceModel:
    """Train the classifier with up to ``max_paragraphs`` negative examples from ``docs``.

    Samples about twice that many documents and takes one line from each, skipping overlong lines.
    """
    sample_key = uniform("doc_id")
    fraction = 2 * max_paragraphs / max(docs.count(), 1)
    lines = split("text", "\n")
    line = get(lines, floor(uniform("text") * size(lines)).cast("int"))
    sampled_lines = (
        docs.filter(sample_key < fraction)
        .select(explode(array(line)).alias("line"), sample_key.alias("turn"))
        .filter(length("line") <= MAX_NEGATIVE_CHARS)
        .orderBy("turn", "line")
        .limit(max_paragraphs)
        .filter(~col("line").rlike(_LEGAL_TERMS_PATTERN))
    )
    return fit_licence_model(sorted({row.line for row in sampled_lines.collect()}))


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Detect licences in every row of ``docs``, including duplicate rows.

    Returns ``doc_id``, the sorted confirmed ``families``, and ``licence``: the first confirmed
    family in the text, ``UNKNOWN`` if there are only unconfirmed notices, or otherwise ``NONE``
    (including for null or empty text). ``notices`` holds the evidence: each ``paragraph`` index
    with its predicted ``family``, the prediction's ``probability`` and a template ``match`` score.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    detections = docs.select(
        "doc_id", apply_text_udf(model.notices, _NOTICES_TYPE).alias("notices")
    )
    confirmed = F.filter(
        "notices", lambda notice: notice["match"] >= TEMPLATE_MATCH_THRESHOLD
    )["family"]
    fallback = when(size("notices") > 0, UNKNOWN).otherwise(NONE)
    return detections.select(
        "doc_id",
        coalesce(get(confirmed, 0), fallback).alias("licence"),
        sort_array(array_distinct(confirmed)).alias("families"),
        "notices",
    )


def fit_licence_model(
    negatives: Sequence[str], steps: int = 500, seed: int = 0
) -> LicenceModel:
    """Train on 80% of the examples and calibrate on the remaining 20%."""
    texts, class_names = zip(
        *_generate_training_examples([*negatives, ""], random.Random(seed))
    )
    labels = np.array([CLASSES.index(name) for name in class_names])
    vocabulary = _build_notice_vocabulary()
    ngram_ids, offsets = vocabulary.present(pa.array(texts))
    features = np.zeros((len(labels), vocabulary.count), bool)
    features[offsets_to_run_ids(offsets), ngram_ids] = True
    weights = np.zeros((vocabulary.count, len(CLASSES)), np.float32)
    bias = np.zeros(len(CLASSES), np.float32)
    rng = np.random.default_rng(seed)
    calibration_rows, train_rows = np.split(
        rng.permutation(len(labels)), [len(labels) // 5]
    )

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        batch_rows = rng.choice(train_rows, 128)
        batch = features[batch_rows].astype(np.float32)
        logit_grads = cross_entropy_gradient(batch @ weights + bias, labels[batch_rows])
        return batch.T @ logit_grads + 1e-5 * weights, logit_grads.sum(axis=0)

    minimise_with_adam((weights, bias), compute_gradients, steps, rate=0.1)
    logits = features[calibration_rows] @ weights + bias
    targets = labels[calibration_rows]
    temperature = fit_temperature(logits, targets, np.ones(len(targets)))
    # Set the threshold so that at most 1% of unknown licences are misclassified as a known family.
    max_family_probs = softmax(logits / temperature)[
        targets == CLASSES.index(UNKNOWN), 2:
    ].max(axis=1)
    min_confidence = max(float(np.quantile(max_family_probs, 0.99)), 0.5)
    templates = {
        family: [
            _extract_bigrams(text.encode())
            for text in _render_notices(family, MINIMAL_GRANT_TEMPLATES)
        ]
        for family in FAMILIES
    }
    return LicenceModel(
        vocabulary, weights / temperature, bias / temperature, min_confidence, templates
    )


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into paragraphs, and return them with the offset of each text's first one.

    A newline ends a paragraph unless the line looks hard-wrapped: it has a typical wrap width and
    ends mid-sentence.
    """
    data, offsets = texts_to_bytes(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    line_starts = _sorted_union(offsets, newlines + 1)
    widths = newlines - line_starts[line_starts.searchsorted(newlines, "right") - 1]
    last_bytes = data[newlines - 1 - (data[newlines - 1] == ord("\r"))]
    is_wrapped = (widths == widths.clip(*_WRAPPED_WIDTHS)) & ~np.isin(
        last_bytes, list(b".!?")
    )
    boundaries = _sorted_union(offsets, newlines[~is_wrapped] + 1)
    return bytes_to_texts(data, boundaries), boundaries.searchsorted(offsets)


def _sorted_union(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted union. ``np.union1d`` hashes and is much slower on nearly sorted input."""
    values = np.sort(np.concatenate(arrays))
    return values[run_starts(values)[:-1]]


def _extract_bigrams(text: bytes) -> set[tuple[bytes, bytes]]:
    return set(pairwise(text.translate(NORMALISATION_TABLE).split()))


def _render_notices(family: str, grants: Sequence[str] = GRANT_TEMPLATES) -> list[str]:
    names, sentences = FAMILIES[family]
    return [*sentences, *(grant.format(name) for name in names for grant in grants)]


def _render_unknown_notices(placeholder: str) -> list[str]:
    return [
        grant.format(name.format(placeholder))
        for name in UNKNOWN_NAME_TEMPLATES
        for grant in GRANT_TEMPLATES
    ]


def _build_notice_vocabulary() -> NgramVocabulary:
    """Build the unigram and bigram vocabulary from all notices.

    An out-of-vocabulary word only counts in a bigram where it precedes a known word.
    """
    known_notices = [text for family in FAMILIES for text in _render_notices(family)]
    vocabulary = split_normalised_words(
        pa.array(known_notices + _render_unknown_notices(""))
    ).vocabulary
    words = split_normalised_words(
        pa.array(known_notices + _render_unknown_notices("Unlisted"))
    )
    ids = words.numbered_by(vocabulary)
    rows = offsets_to_run_ids(words.offsets)
    is_valid_bigram = (rows[1:] == rows[:-1]) & (ids[1:] >= 0)
    seen = np.zeros((len(vocabulary) + 1,) * 2, bool)
    seen[ids[:-1][is_valid_bigram], ids[1:][is_valid_bigram]] = True
    bigram_ids = (
        len(vocabulary) - 1 + np.cumsum(seen, dtype=np.int32).reshape(seen.shape)
    )
    return NgramVocabulary(vocabulary, np.where(seen, bigram_ids, -1))


def _generate_training_examples(
    negatives: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, class) pairs, including hard negatives with isolated words from notices."""

    def add_context(text: str) -> str:
        prefix, suffix = (
            rng.choice(negatives) * (rng.random() < 0.3) for _ in range(2)
        )
        return f"{prefix} {text} {suffix}"

    notices = {family: _render_notices(family) for family in FAMILIES}
    words = sorted(
        {word for texts in notices.values() for text in texts for word in text.split()}
    )
    for family, (_, sentences) in FAMILIES.items():
        choices = [*notices[family], *sentences * len(GRANT_TEMPLATES)]
        yield from (
            (add_context(t), family)
            for t in rng.choices(choices, k=_EXAMPLES_PER_CLASS)
        )
    for text in rng.choices(
        _render_unknown_notices("Unlisted"), k=2 * _EXAMPLES_PER_CLASS
    ):
        yield add_context(text), UNKNOWN
    for _ in range(8 * _EXAMPLES_PER_CLASS):
        yield add_context(" unrelated ".join(rng.sample(words, rng.randrange(6)))), NONE
    yield from ((text, NONE) for text in negatives)
