"""Tokenization of documents into pieces that fit the training sequence length."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.llm.corpus import get_texts_by_id
from matinee.llm.kernels.encoding import Encoder
from matinee.llm.kernels.memory import run_with_system_allocator
from matinee.llm.kernels.ragged import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from matinee.llm.kernels.texts import chunk_slices

MAX_SEQUENCE_TOKENS = 4096
EOD_TOKEN_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Larger chunks have more repeated words, but a chunk needs about 20 times its size in memory.
_CHUNK_BYTES = 2**21


def tokenize(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    eod_token_id: int = EOD_TOKEN_ID,
) -> DataFrame:
    """Encode each text, append ``eod_token_id``, and split into pieces of up to ``max_tokens``.

    Returns one row per piece with ``doc_id``, the ``piece`` index, its ``start`` offset in the
    document, its ``length`` and its token ``ids`` as little-endian 32-bit integers.

    The tokenizer is read on the driver and sent to the executors. It defaults to
    ``TOKENIZER_FILE`` in the directory given by the ``TOKENIZER_DIR`` environment variable.

    A null or empty text produces one piece containing only ``eod_token_id``. Rows with a null id
    are dropped, and the rest are deduplicated by id. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer_json = Path(path).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for doc_ids, texts in (batch.columns for batch in batches):
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                token_ids = run_with_system_allocator(encoder.encode, texts[chunk])
                offsets = token_ids.offsets.to_numpy()
                ids_with_eod = np.insert(
                    token_ids.values.to_numpy(), offsets[1:], eod_token_id
                )
                yield _split_into_pieces(
                    doc_ids[chunk], ids_with_eod, np.diff(offsets) + 1, max_tokens
                )

    return get_texts_by_id(docs).mapInArrow(encode, _PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = offsets_to_run_ids(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    pieces = np.split(token_ids.astype("<u4", copy=False), np.cumsum(lengths)[:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        }
    )
