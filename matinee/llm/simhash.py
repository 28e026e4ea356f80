"""Near-duplicate detection with 64-bit SimHash fingerprints and a byte-position index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes.
Candidate pairs come from an inverted index on positional bytes. Pairs with too few matching bytes
are filtered out, and the rest are verified by their exact Hamming distance.

The posting list for a single byte would hold 1/256 of the corpus, so the index instead stores
intersections of the lists for several positions, chosen so that every near-duplicate pair still
shares a list. Pairs are never materialized as rows: each task emits only a spanning forest of the
edges it finds.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from matinee.execution import materialize
from matinee.llm.corpus import apply_text_udf, get_texts_by_id
from matinee.operators.blocks import compute_block_count, hash_block_id
from matinee.operators.components import connected_components
from matinee.operators.joins import skew_aware_join, spread_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_ENTRIES = 1024

_FINGERPRINT_BYTES = 8
_VOTE_BATCH_SIZE = 2**16
_BLOCK_POSTINGS = (20_000, 250_000)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per document: ``doc_id``, its signed ``fingerprint`` and ``component_id``, the
    smallest id in its group. Null, empty and blank texts have fingerprint zero, which is matched
    like any other. Rows with a null id are dropped, and duplicate ids count once. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprint = apply_text_udf(
        partial(_compute_fingerprints, shingle_words), "bigint"
    )
    fingerprints = materialize(
        get_texts_by_id(docs).select("doc_id", fingerprint.alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance, tile_entries)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Add ``component_id`` to rows with a unique ``doc_id`` and a ``fingerprint``.

    Fingerprints are deduplicated before indexing. Posting lists longer than ``tile_entries`` are
    split into tiles, and the tile pairs are distributed across tasks.
    """
    masks = build_index_masks(max_distance)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    postings = nodes.select("*", explode(lit(masks)).alias("mask")).select(
        "node",
        "fingerprint",
        xxhash64("mask", expr("fingerprint & mask")).alias("list"),
    )
    tiled_postings, num_extra_postings = _tile_long_lists(postings, tile_entries)
    num_postings = nodes.count() * len(masks) + num_extra_postings
    num_blocks = compute_block_count(
        fingerprints.sparkSession, num_postings, _BLOCK_POSTINGS
    )

    def find_block_edges(block: pa.Table) -> pa.Table:
        return _find_spanning_edges(block, max_distance)

    edges = (
        tiled_postings.withColumn("block", hash_block_id("list", num_blocks))
        .groupBy("block")
        .applyInArrow(find_block_edges, "node bigint, root bigint")
    )
    components = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return spread_join(fingerprints, components, "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def build_index_masks(max_distance: int) -> list[int]:
    """Build byte-position masks such that any ``max_distance`` changed bytes miss at least one."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "The distance must be from 0 to 7 bits, or no shared byte is guaranteed"
        )
    candidates = list(
        map(
            set,
            combinations(
                range(_FINGERPRINT_BYTES), max(_FINGERPRINT_BYTES - max_distance - 1, 1)
            ),
        )
    )
    uncovered, masks = list(combinations(range(_FINGERPRINT_BYTES), max_distance)), []
    while uncovered:
        best = max(
            candidates, key=lambda positions: sum(map(positions.isdisjoint, uncovered))
        )
        uncovered = [changed for changed in uncovered if not best.isdisjoint(changed)]
        masks.append(
            int.from_bytes(
                bytes(255 * (i in best) for i in range(_FINGERPRINT_BYTES)), signed=True
            )
        )
    return masks


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash, setting the bits that are set in over half its shingle hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, i, None) for i in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        batches = (
            hashes[i:][:_VOTE_BATCH_SIZE]
            for i in range(0, len(hashes), _VOTE_BATCH_SIZE)
        )
        bit_matrices = (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64) for batch in batches
        )
        bit_counts = sum(matrix.sum(axis=0, dtype=np.int32) for matrix in bit_matrices)
        bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(bits).view(np.int64))


def _tile_long_lists(postings: DataFrame, tile_entries: int) -> tuple[DataFrame, int]:
    """Split each long posting list into one list per tile pair, and count the postings added."""
    long_lists = materialize(
        postings.groupBy("list")
        .count()
        .filter(col("count") > tile_entries)
        .withColumn("tiles", ceil(col("count") / tile_entries))
    )
    num_extra_postings = (
        long_lists.agg(F.sum(col("count") * (col("tiles") - 1))).first()[0] or 0
    )
    num_tiles = coalesce("tiles", lit(1))
    tile_id = pmod(xxhash64("node"), num_tiles)
    tile_pair = xxhash64("list", least(tile_id, "other"), greatest(tile_id, "other"))
    tiled_postings = (
        skew_aware_join(postings, long_lists, "list", "left")
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .select("node", "fingerprint", tile_pair.alias("list"))
    )
    return tiled_postings, num_extra_postings


def _find_spanning_edges(postings: pa.Table, max_distance: int) -> pa.Table:
    """Run union-find on near-duplicate pairs and link each node to its component's smallest id."""
    postings = postings.sort_by("list")
    list_ids = postings["list"].to_numpy()
    fingerprints = postings["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(postings["node"].to_numpy(), return_inverse=True)
    parents = np.arange(len(nodes))
    left = np.arange(len(list_ids))
    for offset in range(1, len(list_ids)):
        left = left[: left.searchsorted(len(list_ids) - offset)]
        left = left[list_ids[left] == list_ids[left + offset]]
        if not len(left):
            break
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        _union_components(
            parents, node_indices[matches], node_indices[matches + offset]
        )
    roots = nodes[_find_roots(parents, np.arange(len(nodes)))]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _find_roots(parents: np.ndarray, node_indices: np.ndarray) -> np.ndarray:
    roots = parents[node_indices]
    while ((ancestors := parents[roots]) != roots).any():
        parents[node_indices] = roots = ancestors
    return roots


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
