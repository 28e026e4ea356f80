import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from matinee.llm import suffix_dedup
from matinee.llm.kernels.quicksort import multikey_quicksort
from matinee.llm.kernels.suffixes import (
    RANGE_KEY,
    SuffixLayout,
    deserialize_blocks,
    concat_suffixes,
    serialize_blocks,
)
from matinee.llm.spans import total_length
from tests.llm import brute_force
from tests.llm.corpora import PASSAGE, collect_by_id, create_documents_df, generate_text

NO_RANGE_BOUNDS = np.array([], RANGE_KEY)


def build_suffixes(layout, texts):
    return concat_suffixes(
        layout.suffixes(pa.array(texts.keys()), pa.array(texts.values()))
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=60
    )
)
@settings(deadline=None, database=None)
def test_multikey_quicksort_orders_rows_and_finds_equal_runs(triples):
    strings = np.array(triples, np.uint8).reshape(-1, 3).repeat([1, 9, 7], axis=1)
    order, run_offsets = multikey_quicksort(strings)
    rows = list(map(bytes, strings[order]))
    assert sorted(order) == list(range(len(strings))) and rows == sorted(rows)
    assert run_offsets.tolist() == [*map(rows.index, sorted(set(rows))), len(rows)]


@pytest.mark.parametrize("length", [15, 16, 23, 50, 269])
def test_single_bucket_matches_brute_force_on_repetitive_texts(length):
    rng = random.Random(length)
    blocks = ["".join(rng.choices("ab\0", k=rng.randint(1, length))) for _ in range(5)]
    texts = {
        n: "".join(rng.choices(blocks, k=rng.randint(0, 12))) for n in range(-30, 30)
    }
    layout = SuffixLayout(length)
    removed_offsets = {n: set() for n in texts}
    for span in layout.verdicts(
        build_suffixes(layout, texts), NO_RANGE_BOUNDS
    ).to_pylist():
        removed_offsets[span["doc_id"]].update(range(span["start"], span["end"]))
    for n, (_, num_removed, _, digest) in brute_force.find_repeated_passages(
        texts, length
    ).items():
        deduped_text = "".join(
            char
            for offset, char in enumerate(texts[n])
            if offset not in removed_offsets[n]
        )
        assert (len(removed_offsets[n]), brute_force.sha256(deduped_text.encode())) == (
            num_removed,
            digest,
        )


def test_serialized_blocks_preserve_and_range_partition_suffixes():
    suffixes = build_suffixes(
        SuffixLayout(50), {-(2**62): generate_text(1, 500), 7: generate_text(2, 500)}
    )
    range_bounds = np.sort(suffixes.range_keys())[50::50]
    blocks = pa.table(serialize_blocks(suffixes, range_bounds))
    assert sorted(map(bytes, deserialize_blocks(blocks).keys)) == sorted(
        map(bytes, suffixes.keys)
    )
    block_keys = deserialize_blocks(blocks.slice(1, 1)).range_keys()
    assert (
        len(block_keys) == 50
        and range_bounds[0] <= min(block_keys) <= max(block_keys) < range_bounds[1]
    )


@pytest.mark.parametrize("length", [14, 270])
def test_rejects_unsupported_length(length):
    with pytest.raises(ValueError, match="15 to 269"):
        SuffixLayout(length)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"FAN_OUT": 3}, {"FAN_OUT": 3, "WAVES": 2}],
    ids=["at once", "in waves", "in waves of several levels"],
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_frequent_passage_is_split_across_buckets_and_deduplicated(
    spark, monkeypatch, sizes
):
    for name, size in sizes.items():
        monkeypatch.setattr(suffix_dedup, name, size)
    texts = {
        n: f"{generate_text(n, n % 3)} {PASSAGE[:70]} {generate_text(-n, n % 2)}"
        for n in range(900)
    }
    docs = create_documents_df(spark, texts)
    layout = SuffixLayout(50)
    binary_docs = docs.withColumn("text", col("text").cast("binary"))
    range_bounds = suffix_dedup._sample_splitters(binary_docs, layout, 200)
    assert (
        np.bincount(
            range_bounds.searchsorted(build_suffixes(layout, texts).range_keys())
        ).max()
        < 450
    )

    result = suffix_dedup.remove_repeated_passages(docs, bucket_suffixes=200)
    summary_cols = (
        "n_bytes",
        total_length(col("spans")),
        F.size("spans"),
        sha2("kept", 256),
    )
    assert collect_by_id(result, *summary_cols) == brute_force.find_repeated_passages(
        texts
    )


def test_spans_are_byte_ranges_and_do_not_cross_document_boundaries(spark):
    prefix, suffix = PASSAGE[:30], PASSAGE[30:60]
    texts = {
        1: prefix,
        2: suffix,
        3: 2 * (prefix + suffix),
        4: f"é{prefix}{suffix}!",
        5: None,
    }
    assert collect_by_id(
        suffix_dedup.remove_repeated_passages(
            create_documents_df(spark, texts).coalesce(1)
        )
    ) == {
        **{n: (len(texts[n]), [], texts[n].encode()) for n in (1, 2, 3)},
        4: (63, [(2, 62)], "é!".encode()),
        5: (0, [], b""),
    }
