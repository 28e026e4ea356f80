import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from matinee.llm import tokenizing
from matinee.llm.kernels import encoding
from matinee.llm.kernels.bins import best_fit_decreasing, exchange_items
from matinee.llm.packing import assemble_sequences, pack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_packed,
    create_documents_df,
    generate_text,
)


def load_tokenizer(filename=tokenizing.TOKENIZER_FILE):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def fills_after_exchange(bins, capacity):
    sizes = np.concatenate(bins)
    initial_bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))
    return sorted(
        filter(
            None, np.bincount(exchange_items(sizes, initial_bin_ids, capacity), sizes)
        )
    )


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


@pytest.mark.parametrize(
    "bins",
    [[[6], [7], [4, 3]], [[5, 4], [4, 3, 2], [2]], [[3, 3, 2], [5, 3], [4]]],
    ids=["moves", "one for one", "two for one"],
)
def test_exchange_items_reduces_bin_count(bins):
    assert fills_after_exchange(bins, 10) == [10, 10]


def test_exchange_items_improves_on_best_fit_for_similar_lengths():
    sizes = np.random.default_rng(0).integers(250, 450, 2000)
    initial_bin_ids = best_fit_decreasing(sizes, 4096)
    assert (
        len(set(exchange_items(sizes, initial_bin_ids, 4096)))
        == -(-sizes.sum() // 4096)
        < len(set(initial_bin_ids))
    )


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60).map(np.array))
@settings(deadline=None, database=None)
def test_exchange_items_never_exceeds_capacity_or_lowers_squared_fill(sizes):
    initial_bin_ids = best_fit_decreasing(sizes, 20)
    before, after = (
        np.bincount(ids, sizes)
        for ids in (initial_bin_ids, exchange_items(sizes, initial_bin_ids, 20))
    )
    assert after.max() <= 20 and after @ after >= before @ before


@pytest.mark.parametrize("name", [tokenizing.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 100)
    tokenizer = load_tokenizer(name)
    encoder = encoding.Encoder(tokenizer.to_str())
    texts = [text and text[:2000] for text in EDGE_CASE_TEXTS.values()]
    symbols = [
        *"aZsté'.,1 \n\x1c\x85\xa0\u0301\u030cİJΣ漢😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fuzz_texts = ["".join(random.Random(n).choices(symbols, k=12)) for n in range(3000)]
    for batch in (texts, fuzz_texts, texts[::-1], [None]):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("change", ["added word", "no lower case"])
def test_encoder_matches_tokenizer_with_added_token_or_custom_normalizer(change):
    tokenizer = load_tokenizer()
    if change == "added word":
        tokenizer.add_tokens(["zzyzx"])
    else:
        tokenizer.normalizer = NFC()
    texts = ["Plain Words", "zzyzx in azzyzxa"]
    encoded = encoding.Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert encoded.to_pylist() == [tokenizer.encode(text).ids for text in texts]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = {n: generate_text(n, n % 40) for n in range(300)} | {
        300: "a " * 63,
        301: "a " * 64,
        302: None,
    }
    packed = pack(
        tokenizing.tokenize(create_documents_df(spark, texts), max_tokens=64),
        64,
        shard_pieces=150,
    )
    chunks = sorted(packed.collect())
    rows = assemble_sequences(packed).collect()
    assert (
        assert_packed(chunks, 64)
        == len(rows)
        <= sum(c.length for c in chunks) / 64 * 1.03
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    }
    unpacked_ids = {n: [] for n in texts}
    tokenizer = load_tokenizer()
    for chunk in chunks:
        unpacked_ids[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert unpacked_ids == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in texts.items()
    }
    assert [chunk.length for chunk in chunks if chunk.doc_id >= 300] == [64, 64, 1, 1]


def test_rejects_chunk_exceeding_sequence_capacity(spark):
    with pytest.raises(PythonException, match="1 to 8 tokens"):
        pack(
            spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), capacity=8
        ).collect()
