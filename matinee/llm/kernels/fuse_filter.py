"""Binary fuse filter (Graf and Lemire) for a static set of 64-bit keys, at about 10 bits each."""

import itertools
import math
from typing import NamedTuple

import numpy as np

from matinee.llm.kernels.ragged import splitmix64


class FuseFilter(NamedTuple):
    """Maps each key to one slot in each of three adjacent segments that XOR to its fingerprint."""

    seed: int
    segment_length: int
    slots: bytes

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test keys for membership, with no false negatives and a 1/256 false positive rate."""
        indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(self.slots)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.slots, np.uint8)[indices])
            == fingerprints
        )


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from the deduplicated ``keys``, trying seeds until peeling succeeds."""
    keys = np.unique(keys)
    num_keys = max(len(keys), 2)
    # Sizing recommended by the paper for a 3-wise filter.
    segment_length = 2 ** min(int(math.log(num_keys, 3.33) + 2.25), 16)
    capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
    slots = np.zeros(
        max(math.ceil(capacity / segment_length), 3) * segment_length, np.uint8
    )
    for seed in itertools.count():
        indices, fingerprints = _hash_keys(keys, seed, segment_length, len(slots))
        layers = _peel(indices, len(slots))
        if sum(len(peeled) for peeled, _ in layers) == len(keys):
            break
    for peeled, key_slots in reversed(layers):
        slots[key_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
            slots[indices[:, peeled]]
        )
    return FuseFilter(seed, segment_length, slots.tobytes())


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot indices, with shape ``(3, len(keys))``, and each key's fingerprint."""
    key_hash = splitmix64(splitmix64(keys) + np.uint64(seed))
    offset_hash = splitmix64(key_hash)
    segment = (key_hash >> 8) % (num_slots // segment_length - 2)
    indices = [
        (segment + i) * segment_length + (offset_hash >> 20 * i) % segment_length
        for i in range(3)
    ]
    return np.array(indices, np.int64), key_hash.astype(np.uint8)


def _peel(indices: np.ndarray, num_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton slots. Return each layer's key and slot indices."""
    key_counts = np.bincount(indices.ravel(), minlength=num_slots)
    key_sums = np.zeros(num_slots, np.int64)
    np.add.at(key_sums, indices.ravel(), np.tile(np.arange(indices.shape[1]), 3))
    layers = []
    singletons = np.flatnonzero(key_counts == 1)
    while len(singletons):
        peeled, first_indices = np.unique(key_sums[singletons], return_index=True)
        layers.append((peeled, singletons[first_indices]))
        updated_slots = indices[:, peeled].ravel()
        np.subtract.at(key_counts, updated_slots, 1)
        np.subtract.at(key_sums, updated_slots, np.tile(peeled, 3))
        singletons = updated_slots[key_counts[updated_slots] == 1]
    return layers
