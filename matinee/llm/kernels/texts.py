"""Convert text columns to flat byte buffers and dictionary-encoded words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.kernels.ragged import chunk_runs

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text ``n`` are ``ids[offsets[n]:offsets[n + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def numbered_by(self, target_vocab: pa.Array) -> np.ndarray:
        """Return each word's index in ``target_vocab``, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.vocabulary, target_vocab)
            .fill_null(-1)
            .to_numpy()[self.ids]
        )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of :func:`texts_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of ``texts`` totalling at most ``max_bytes``, or one oversized text."""
    return chunk_runs(texts_to_bytes(texts)[1], max_bytes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    empty = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    return Words(
        encoded.dictionary, np.delete(ids, empty), offsets - empty.searchsorted(offsets)
    )


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = texts_to_bytes(texts)
    return split_words(
        bytes_to_texts(data.tobytes().translate(NORMALISATION_TABLE), offsets)
    )
