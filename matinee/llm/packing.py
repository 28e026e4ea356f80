"""Bin packing of document pieces into as few fixed-size training sequences as possible.

Pieces are hash-partitioned into shards, so each shard has the same length distribution as the
corpus and can be packed independently, wasting less than one sequence per shard. Packing uses only
the lengths; the token ids are joined to the resulting plan afterwards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from matinee.execution import materialize
from matinee.llm.kernels.bins import best_fit_decreasing, exchange_items
from matinee.llm.kernels.ragged import (
    lengths_to_offsets,
    offsets_to_run_ids,
    run_starts,
)
from matinee.llm.tokenizing import MAX_SEQUENCE_TOKENS

SHARD_PIECES = 8192

_PLAN_SCHEMA = "doc_id bigint, piece int, sequence_id bigint, offset bigint"


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must be unique on (``doc_id``, ``piece``) with a ``length`` from 1 to ``capacity``,
    as produced by :func:`matinee.llm.tokenizing.tokenize`. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and other columns are preserved. Ties in length are broken by id, so
    the result is deterministic.
    """

    def plan_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sizes = shard["length"].to_numpy()
        if not ((sizes >= 1) & (sizes <= capacity)).all():
            raise ValueError(f"Every piece must have 1 to {capacity} tokens")
        bins = exchange_items(sizes, best_fit_decreasing(sizes, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        bin_starts = run_starts(bins[order])
        token_offsets = lengths_to_offsets(sizes[order])[:-1]
        sequence_ids = offsets_to_run_ids(bin_starts)
        return (
            shard.select(["doc_id", "piece"])
            .take(order)
            .append_column(
                "sequence_id", [(shard["shard"][0].as_py() << 32) + sequence_ids]
            )
            .append_column(
                "offset", [token_offsets - token_offsets[bin_starts[sequence_ids]]]
            )
        )

    materialized_pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_shards = max(math.ceil(materialized_pieces.count() / shard_pieces), 1)
    shard_id = pmod(xxhash64("doc_id", "piece"), lit(num_shards)).alias("shard")
    lengths = materialized_pieces.select(shard_id, "doc_id", "piece", "length")
    plan = lengths.groupBy("shard").applyInArrow(plan_shard, _PLAN_SCHEMA)
    return materialized_pieces.join(plan, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
