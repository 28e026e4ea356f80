"""Word vectors by random indexing (Sahlgren, An Introduction to Random Indexing).

Every word has a fixed, sparse *index vector* with entries of 1 and -1. Its *context vector* is the
sum of its neighbours' index vectors over the whole corpus. Words are hashed into a fixed number
of slots, so the table size is independent of the corpus. Runs of symbols are treated as words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.llm.kernels.ragged import splitmix64
from matinee.llm.kernels.texts import (
    NORMALISATION_TABLE,
    sliding_uint64,
    texts_to_bytes,
    chunk_slices,
)

WORD_SLOTS = 2**15
DIMENSIONS = 32
CONTEXT_WORDS = 2

_SIGNS = (1, -1, 1, -1)
_COLUMNS = [f"d{n}" for n in range(DIMENSIONS)]
_PORTION_BYTES = 2**18
_POOLED_AT_ONCE = 2**14
# Character class of each byte: 0 for whitespace, 1 for a symbol and 2 for a word character.
_KINDS = bytes(
    0 if bytes([b]).isspace() else 1 + (NORMALISATION_TABLE[b] != ord(" "))
    for b in range(256)
)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector for each word slot from the ``text`` column of ``docs``.

    Each task accumulates integer sums, so the result does not depend on the partitioning.
    """

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = np.zeros((WORD_SLOTS, DIMENSIONS), np.int64)
        for batch in batches:
            accumulate_contexts(contexts, batch["text"])
        nonzero_slots = np.flatnonzero(contexts.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *contexts[nonzero_slots].T], ["slot", *_COLUMNS]
        )

    schema = ", ".join(f"{name} bigint" for name in ("slot", *_COLUMNS))
    sums = (
        docs.select("text")
        .mapInArrow(sum_contexts, schema)
        .groupBy("slot")
        .sum(*_COLUMNS)
        .toArrow()
    )
    slots, *columns = (column.to_numpy() for column in sums.columns)
    contexts = np.zeros((WORD_SLOTS, DIMENSIONS))
    contexts[slots] = np.column_stack(columns)
    return contexts_to_vectors(contexts)


def accumulate_contexts(contexts: np.ndarray, texts: pa.Array) -> None:
    """Add the index vectors of each word's neighbours to its row. Texts are padded with slot 0."""
    flat_contexts = contexts.reshape(-1)
    index_dims = _index_vector_dimensions()
    for chunk in chunk_slices(texts, _PORTION_BYTES):
        slots, offsets = hash_words_to_slots(texts[chunk])
        slots = np.insert(slots, np.repeat(offsets, CONTEXT_WORDS), 0)
        row_offsets = slots * DIMENSIONS
        for sign, columns in zip(_SIGNS, index_dims.take(slots, axis=1)):
            for distance in range(1, CONTEXT_WORDS + 1):
                np.add.at(
                    flat_contexts, row_offsets[distance:] + columns[:-distance], sign
                )
                np.add.at(
                    flat_contexts, row_offsets[:-distance] + columns[distance:], sign
                )
    contexts[0] = 0


def contexts_to_vectors(contexts: np.ndarray) -> np.ndarray:
    """Subtract the mean context direction, and add the index vectors to distinguish synonyms."""
    index_vectors = np.zeros(contexts.shape)
    for sign, columns in zip(_SIGNS, _index_vector_dimensions()):
        index_vectors[np.arange(WORD_SLOTS), columns] += sign
    directions = _l2_normalise(contexts)
    centred = _l2_normalise(
        directions
        - _l2_normalise(contexts.sum(axis=0)) * directions.any(axis=1, keepdims=True)
    )
    return _l2_normalise(centred + _l2_normalise(index_vectors) / 2).astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool the word vectors of each text into one feature vector.

    The features are the mean, standard deviation, neighbour similarity and log word count.
    """
    slots, offsets = hash_words_to_slots(texts)
    sums, squares = np.zeros((2, len(texts), DIMENSIONS))
    similarity = np.zeros((len(texts), CONTEXT_WORDS))
    for row, words in enumerate(np.split(slots, offsets[1:-1])):
        for start in range(0, len(words), _POOLED_AT_ONCE):
            overlapping = vectors.take(
                words[start:][: _POOLED_AT_ONCE + CONTEXT_WORDS], axis=0
            )
            block = overlapping[:_POOLED_AT_ONCE]
            sums[row] += np.einsum("wd->d", block)
            squares[row] += np.einsum("wd,wd->d", block, block)
            for gap in range(CONTEXT_WORDS):
                shifted = overlapping[gap + 1 :][:_POOLED_AT_ONCE]
                similarity[row, gap] += np.vdot(shifted, block[: len(shifted)])
    counts = np.diff(offsets)[:, None]
    means, squares, similarity = (
        total / counts.clip(1) for total in (sums, squares, similarity)
    )
    return np.hstack(
        [means, np.sqrt((squares - means**2).clip(0)), similarity, np.log1p(counts)]
    )


def hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's slot and each text's offset.

    Slots start at 1 and are hashed from the word's length, prefix and suffix.
    """
    data, offsets = texts_to_bytes(texts)
    char_classes = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(char_classes[boundaries[:-1]] > 0)
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    widths = np.minimum(ends - starts, 8)
    windows = sliding_uint64(data).view(np.int64)
    prefixes, suffixes = (
        windows[pos] << 64 - 8 * widths for pos in (starts, ends - widths)
    )
    hashes = splitmix64(prefixes + 31 * (suffixes >> 5) + ends - starts)
    return (hashes & WORD_SLOTS - 1).view(np.int64).clip(1), starts.searchsorted(
        offsets
    )


def _index_vector_dimensions() -> np.ndarray:
    """Return the dimension assigned to each of ``_SIGNS`` in every slot's index vector."""
    hashes = splitmix64(np.arange(len(_SIGNS) * WORD_SLOTS)) % DIMENSIONS
    return hashes.astype(np.int64).reshape(len(_SIGNS), WORD_SLOTS)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True).clip(1e-12)
