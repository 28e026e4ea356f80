"""Size-limited sampling of labelled documents for training classifiers."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
)

from matinee.llm.corpus import uniform
from matinee.llm.kernels.ragged import splitmix64
from matinee.llm.kernels.texts import split_words


class SampleBounds(NamedTuple):
    """Upper limits on a sample's number of ``documents`` and total ``text_bytes``."""

    documents: int = 4000
    text_bytes: int = 2**24


class Sample(NamedTuple):
    """Full ``texts``, their ``labels``, and ``weights``: how many labelled rows each represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> Sample:
    """Sample documents evenly from the classes in ``labels``, a table of ``doc_id`` and ``label``.

    Sampling uses a hash of the id, so it is independent of storage layout. Null ids, null labels
    and labels with no matching document are ignored. Near-duplicate texts are deduplicated so that
    a large group of duplicates cannot dominate a class.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    class_counts = dict(
        valid_labels.groupBy("label").count().limit(bounds.documents + 1).collect()
    )
    if len(class_counts) > bounds.documents:
        raise ValueError(
            f"A sample of {bounds.documents} documents cannot cover all classes"
        )
    rows, remaining_bytes = [], bounds.text_bytes
    for row in (
        _sample_candidates(docs, valid_labels, class_counts, bounds).toLocalIterator(
            True
        )
        if class_counts
        else ()
    ):
        if row.size <= remaining_bytes and len(rows) < bounds.documents:
            rows.append(row)
            remaining_bytes -= row.size

    texts = pa.array([row.text for row in rows], pa.large_string())
    unique_indices = _deduplicate_by_minhash(texts, [row.label for row in rows])
    sample_labels = np.array([rows[i].label for i in unique_indices])
    classes, class_indices, sample_counts = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    weights = (
        np.array([class_counts[label] for label in classes.tolist()]) / sample_counts
    )
    return Sample(texts.take(unique_indices), sample_labels, weights[class_indices])


def _sample_candidates(
    docs: DataFrame,
    labels: DataFrame,
    class_counts: dict[object, int],
    bounds: SampleBounds,
) -> DataFrame:
    """Return candidate rows ordered by ``turn``, each row's expected rank within its class."""
    class_count_map = create_map(
        *(lit(value) for pair in class_counts.items() for value in pair)
    )
    sampled_labels = (
        labels.withColumn("turn", uniform("doc_id") * class_count_map[col("label")])
        .filter(col("turn") < bounds.documents)
        .orderBy("turn", "doc_id", "label")
        .limit(bounds.documents)
    )
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("size", octet_length("text"))
        .filter(col("size") <= bounds.text_bytes)
        .distinct()
        .orderBy("turn", "doc_id", "label", "text")
    )


def _deduplicate_by_minhash(texts: pa.Array, labels: list) -> np.ndarray:
    """Return the first row index for each (label, MinHash) pair, using three-word shingles."""
    words = split_words(texts)
    first_row_by_key: dict[tuple, int] = {}
    for row, (start, end) in enumerate(pairwise(words.offsets)):
        hashes = splitmix64(
            np.pad(words.ids[start:end] + 1, (0, max(start + 3 - end, 0)))
        )
        shingles = splitmix64(hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:])
        first_row_by_key.setdefault((labels[row], shingles.min()), row)
    return np.array(list(first_row_by_key.values()), np.int64)
