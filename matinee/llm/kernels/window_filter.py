"""A Bloom filter of word n-grams, used to rule out texts that contain none of them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from matinee.llm.kernels.ragged import offsets_to_run_ids, splitmix64
from matinee.llm.kernels.texts import Words, split_normalised_words

_NUM_PROBES = 10


class WindowFilter:
    """A Bloom filter of ``size`` bytes for n-grams of any length, with no false negatives.

    At six bytes per n-gram, the false positive rate is about one in twenty million n-grams.
    """

    def __init__(self, size: int):
        self._bits = np.zeros(max(size, 1), np.uint8)
        self._lengths: set[int] = set()

    def add(self, words: Words, lengths: np.ndarray) -> None:
        """Add all n-grams of ``lengths[i]`` words from each text ``i``."""
        unique_lengths = set(lengths.tolist())
        self._lengths |= unique_lengths
        for length, hashes, rows in _windows(words, unique_lengths):
            hashes = hashes[lengths[rows] == length]
            for _ in range(_NUM_PROBES):
                hashes = splitmix64(hashes)
                np.bitwise_or.at(self._bits, *self._places(hashes))

    def passes(self, texts: pa.Array) -> pa.Array:
        """Return whether each text may contain an n-gram in the filter."""
        may_match = np.zeros(len(texts), bool)
        for _, hashes, rows in _windows(split_normalised_words(texts), self._lengths):
            for _ in range(_NUM_PROBES):
                hashes = splitmix64(hashes)
                byte_indices, masks = self._places(hashes)
                hits = np.flatnonzero(self._bits[byte_indices] & masks)
                hashes, rows = hashes[hits], rows[hits]
            may_match[rows] = True
        return pa.array(may_match)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each hash to a byte index in the filter and a bit mask within that byte."""
        byte_indices = ((hashes >> 32) * np.uint64(len(self._bits))) >> 32
        return byte_indices.view(np.int64), np.uint8(1) << (hashes.astype(np.uint8) & 7)


def _windows(
    words: Words, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, n-gram hashes, text indices) for each n-gram length in ``lengths``."""
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[words.ids]
    rows = offsets_to_run_ids(words.offsets)
    hashes = np.zeros_like(word_hashes)
    remaining = words.offsets[1:][rows] - np.arange(len(rows))
    for length in range(1, max(lengths, default=0) + 1):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(
            word_hashes, 1 - length
        )
        if length in lengths:
            in_bounds = remaining >= length
            yield length, hashes[in_bounds], rows[in_bounds]
