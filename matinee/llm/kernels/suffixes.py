"""Build sparse suffix array entries and find duplicate substrings by sorting each bucket.

A *passage* is any substring of the minimum match length. Its *anchor* (minimizer) is the position
whose next ``ANCHOR_BYTES`` bytes have the lowest hash. The anchor depends only on the passage, so
equal passages have anchor suffixes with the same prefix and are bucketed together. About twenty
consecutive passages share an anchor, so one suffix plus some preceding bytes covers them all.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from matinee.llm.kernels.quicksort import to_uint64_keys, multikey_quicksort
from matinee.llm.kernels.ragged import offsets_to_run_ids, run_starts, splitmix64
from matinee.llm.kernels.texts import sliding_uint64, texts_to_bytes

ANCHOR_BYTES = 14
RANGE_KEY = np.dtype("S16")
MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "passage": pa.binary(),
    }
)

_CHUNK_BITS = 16
_CHUNK_PASSAGES = 2**_CHUNK_BITS - 512
_SORT_BATCH_SIZE = 2**18


class Suffixes(NamedTuple):
    """Suffix sort ``keys`` (see :class:`SuffixLayout`) and their (doc ID, offset) in ``places``."""

    keys: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Select suffixes by row index."""
        return Suffixes(
            self.keys.take(indices, axis=0), self.places.take(indices, axis=0)
        )

    def range_keys(self) -> np.ndarray:
        """Return range partition keys: prefixes salted by location so hot ones can be split."""
        salt = splitmix64(
            splitmix64(self.places[:, 0]) ^ self.places[:, 1].astype(np.uint64)
        )
        salt = salt.astype(np.uint16).view(np.uint8).reshape(-1, 2)
        return np.hstack([self.keys[:, :ANCHOR_BYTES], salt]).view(RANGE_KEY).ravel()


def concat_suffixes(batches: Iterable[Suffixes]) -> Suffixes:
    """Concatenate one or more batches of suffixes."""
    return Suffixes(*map(np.concatenate, zip(*batches)))


def serialize_blocks(
    suffixes: Suffixes, splitters: np.ndarray, width: int = 1
) -> pa.RecordBatch:
    """Serialize suffixes into one row per range of ``width`` buckets.

    Each row holds the range's first ``bucket`` and its compressed ``keys`` and ``places``.
    """
    buckets = splitters.searchsorted(suffixes.range_keys(), "right") // width * width
    order = np.argsort(
        buckets.astype(np.min_scalar_type(len(splitters))), kind="stable"
    )
    block_starts = run_starts(buckets[order])[:-1]
    compress = zstandard.ZstdCompressor(level=1).compress
    keys = []
    locations = []
    for block in map(suffixes.take, np.split(order, block_starts[1:])):
        keys.append(compress(block.keys))
        locations.append(compress(block.places.view(np.uint8).T.tobytes()))
    bucket_ids = buckets[order[block_starts]].astype(np.int32)
    return pa.record_batch({"bucket": bucket_ids, "keys": keys, "places": locations})


def deserialize_blocks(blocks: pa.Table | pa.RecordBatch) -> Suffixes:
    """Deserialize the suffixes in rows produced by :func:`serialize_blocks`."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_block(*blobs: pa.Scalar) -> Suffixes:
        keys, locations = (
            np.frombuffer(decompress(blob.as_buffer()), np.uint8) for blob in blobs
        )
        locations = locations.reshape(16, -1).T.copy().view(np.int64)
        return Suffixes(keys.reshape(len(locations), -1), locations)

    return concat_suffixes(map(decode_block, blocks["keys"], blocks["places"]))


class SuffixLayout:
    """Key layout for suffixes that cover passages of ``length`` bytes.

    A key holds ``length`` bytes starting at the anchor, the ``reach`` bytes before it, and then
    the minimum and maximum *lead*: the distance from a passage's start to the anchor. Bytes outside
    the covered passages are zeroed, so equal keys cover equal passages.
    """

    def __init__(self, length: int):
        self.length = length
        self.reach = length - ANCHOR_BYTES
        if not 0 < self.reach < 256:
            raise ValueError(
                f"Passages must have {ANCHOR_BYTES + 1} to {ANCHOR_BYTES + 255} bytes"
            )

    def suffixes(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[Suffixes]:
        """Yield bounded batches of suffixes that cover each passage of ``texts`` exactly once."""
        (data, offsets), ids = texts_to_bytes(texts), doc_ids.to_numpy()
        leads = np.arange(self.reach + 1)[:, None]
        after_masks = np.uint8(255) * (np.arange(self.length) < self.length - leads)
        before_masks = np.uint8(255) * (np.arange(self.reach) >= self.reach - leads)
        for start in range(0, len(data) - self.length + 1, _CHUNK_PASSAGES):
            chunk = data[start : start + _CHUNK_PASSAGES + self.length - 1]
            bounds = (
                offsets[slice(*offsets.searchsorted([start + 1, start + len(chunk)]))]
                - start
            )
            anchors, min_lead, max_lead = self._anchors(chunk, bounds)
            padded = np.pad(chunk, self.reach)
            after = sliding_window_view(padded, self.length)[anchors + self.reach]
            before = sliding_window_view(padded, self.reach)[anchors]
            after &= after_masks.take(min_lead, axis=0)
            before &= before_masks.take(max_lead, axis=0)
            rows = offsets.searchsorted(start + anchors, "right") - 1
            yield Suffixes(
                np.column_stack(
                    [
                        after,
                        before,
                        min_lead.astype(np.uint8),
                        max_lead.astype(np.uint8),
                    ]
                ),
                np.column_stack([ids[rows], start + anchors - offsets[rows]]),
            )

    def verdicts(self, bucket: Suffixes, bounds: np.ndarray) -> pa.Table:
        """Return the byte ranges that also occur in a document with a lower ID in ``bucket``.

        Suffixes sharing a prefix with one of the bucket's ``bounds`` may match in other buckets.
        Their passages' first occurrences are also returned, unresolved, with bytes in ``passage``.
        """
        order, runs = multikey_quicksort(bucket.keys)
        is_dup = _after_first_document(bucket.places[order, 0], runs)
        duplicates = bucket.take(order[is_dup])
        (doc_ids, anchors), (min_lead, max_lead) = (
            duplicates.places.T,
            duplicates.keys[:, -2:].T,
        )
        matches = [
            _build_matches_table(
                doc_ids, anchors - max_lead, anchors - min_lead + self.length
            )
        ]

        unique_keys = bucket.keys.take(order[runs[:-1]], axis=0)
        is_candidate = self._may_share_a_passage(unique_keys) | _is_at_boundary(
            unique_keys, bounds
        )
        pending = bucket.take(order[~is_dup & is_candidate[offsets_to_run_ids(runs)]])
        # Equal passages have the same lead, so a large bucket can be processed in batches of leads.
        num_passages = int((pending.keys[:, -1] - pending.keys[:, -2]).sum()) + len(
            pending.keys
        )
        for leads in np.array_split(
            np.arange(self.reach + 1), num_passages // _SORT_BATCH_SIZE + 1
        ):
            matches += self._compare_passages(pending, leads, bounds)
        return pa.concat_tables(matches)

    def _anchors(
        self, chunk: np.ndarray, doc_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return anchors and their min and max leads, skipping passages that span documents."""
        words = sliding_uint64(chunk)
        count = len(chunk) - ANCHOR_BYTES + 1
        hashes = words[:count] * np.uint64(0x9E3779B97F4A7C15)
        hashes += words[ANCHOR_BYTES - 8 :][:count] * np.uint64(0xBF58476D1CE4E5B9)
        hashes &= np.uint64(2**64 - 2**_CHUNK_BITS)
        hashes |= np.arange(count, dtype=np.uint64)
        window_size = 1
        while step := min(window_size, self.reach + 1 - window_size):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window_size = window_size + step
        minimizers = hashes.astype(np.uint16).astype(np.int32)
        cross_doc = (doc_bounds[:, None] - np.arange(1, self.length)).ravel()
        minimizers[cross_doc[(cross_doc >= 0) & (cross_doc < len(minimizers))]] = -1
        runs = run_starts(minimizers)
        valid_runs = np.flatnonzero(minimizers[runs[:-1]] >= 0)
        anchors = minimizers[runs[valid_runs]].astype(np.int64)
        return anchors, anchors - runs[valid_runs + 1] + 1, anchors - runs[valid_runs]

    def _may_share_a_passage(self, keys: np.ndarray) -> np.ndarray:
        """Flag keys that may share a passage with another key, with no false negatives.

        A shared passage has at least half of its non-anchor bytes on one side of the anchor.
        """
        half = self.reach // 2
        end = self.length + self.reach
        before = np.hstack([keys[:, end - half : end], keys[:, :ANCHOR_BYTES]])
        return _has_duplicate_hash(before) | _has_duplicate_hash(
            keys[:, : ANCHOR_BYTES + half]
        )

    def _compare_passages(
        self, suffixes: Suffixes, leads: np.ndarray, bounds: np.ndarray
    ) -> list[pa.Table]:
        """Sort the passages at the given ``leads``; return duplicate and unresolved ranges."""
        keys = suffixes.keys
        rows, columns = np.nonzero((keys[:, -2:-1] <= leads) & (leads <= keys[:, -1:]))
        context = np.hstack([keys[:, self.length : -2], keys[:, : self.length]])
        passages = sliding_window_view(context, self.length, 1)[
            rows, self.reach - leads[columns]
        ]
        doc_ids = suffixes.places[rows, 0]
        starts = suffixes.places[rows, 1] - leads[columns]
        order, runs = multikey_quicksort(passages)
        is_dup = _after_first_document(doc_ids[order], runs)
        dups = order[is_dup]
        unresolved = order[~is_dup & _is_at_boundary(keys, bounds)[rows[order]]]
        # The passages of a suffix overlap at its anchor, so its duplicates merge into one range.
        dups.sort()
        offsets = run_starts(rows[dups])
        last = dups[offsets[:-1]]
        first = dups[offsets[1:] - 1]
        ends = starts + self.length
        return [
            _build_matches_table(doc_ids[first], starts[first], ends[last]),
            _build_matches_table(
                doc_ids[unresolved],
                starts[unresolved],
                ends[unresolved],
                passages[unresolved],
            ),
        ]


def _after_first_document(doc_ids: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs))


def _is_at_boundary(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    prefixes = (
        np.ascontiguousarray(keys[:, :ANCHOR_BYTES]).view(f"S{ANCHOR_BYTES}").ravel()
    )
    return np.isin(prefixes, bounds.astype(prefixes.dtype))


def _has_duplicate_hash(strings: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that share a hash with another row."""
    hashes = np.zeros(len(strings), np.uint64)
    for digit in to_uint64_keys(strings).T:
        hashes = splitmix64(hashes ^ digit)
    row_bits = len(strings).bit_length()
    packed = np.sort(hashes << row_bits | np.arange(len(strings), dtype=np.uint64))
    pairs = np.flatnonzero((packed[1:] ^ packed[:-1]) >> row_bits == 0)
    has_duplicate = np.zeros(len(strings), bool)
    has_duplicate[packed[np.concatenate([pairs, pairs + 1])] % 2**row_bits] = True
    return has_duplicate


def _build_matches_table(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    passages: np.ndarray | None = None,
) -> pa.Table:
    texts = (
        pa.nulls(len(doc_ids)) if passages is None else pa.array(map(bytes, passages))
    )
    return pa.table([doc_ids, starts, ends, texts], MATCHES_SCHEMA.names).cast(
        MATCHES_SCHEMA
    )
