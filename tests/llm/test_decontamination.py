import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2

from matinee.llm import decontamination
from matinee.llm.decontamination import (
    MatchThresholds,
    find_contamination,
    remove_contamination,
)
from matinee.llm.kernels.automaton import SuffixAutomaton
from matinee.llm.kernels.texts import split_normalised_words
from matinee.llm.kernels.window_filter import WindowFilter
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df

TOKENS = st.lists(st.integers(0, 2), max_size=12)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@given(
    st.lists(TOKENS, max_size=5),
    TOKENS,
    st.lists(st.integers(1, 4), min_size=5, max_size=5),
)
@settings(deadline=None, database=None, max_examples=300)
def test_automaton_finds_longest_match_and_all_windows(items, tokens, window_sizes):
    automaton = SuffixAutomaton(items, window_sizes)
    for end, (state, length) in enumerate(automaton.matches(tokens), 1):
        suffix_matches = {
            (n, size)
            for n, item in enumerate(items)
            for size in range(1, end + 1)
            if bytes(tokens[end - size : end]) in bytes(item)
        }
        assert length == max((size for _, size in suffix_matches), default=0)
        windows = automaton.windows(state, length)
        actual = {
            (n, size)
            for node, size in windows
            for n in automaton.items_with(node, size)
        }
        assert actual == suffix_matches & set(enumerate(window_sizes))


@given(
    st.lists(st.tuples(TOKENS, st.integers(1, 4)), max_size=4),
    st.lists(TOKENS, max_size=5),
)
@settings(deadline=None, database=None, max_examples=200)
def test_filter_has_no_false_negatives_and_is_exact_when_large_enough(items, docs):
    def to_texts(sequences):
        return pa.array(
            [" ".join(map(str, tokens)) or None for tokens in sequences], pa.string()
        )

    def apply_filter(size):
        window_filter = WindowFilter(size)
        lengths = np.array([n for _, n in items], np.int64)
        window_filter.add(
            split_normalised_words(to_texts(tokens for tokens, _ in items)), lengths
        )
        return window_filter.passes(to_texts(docs)).to_pylist()

    ngrams = {
        bytes(item[i : i + n]) for item, n in items for i in range(len(item) - n + 1)
    }
    expected = [any(ngram in bytes(doc) for ngram in ngrams) for doc in docs]
    assert apply_filter(4096) == expected
    assert all(
        passed for passed, has_match in zip(apply_filter(1), expected) if has_match
    )


def test_additional_shards_share_one_corpus_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(n, f"question {n} of the test") for n in range(40)]
    docs_df = create_documents_df(
        spark, {n: f"Question {10 * n} of the test." for n in range(50)}
    )
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    result_df = find_contamination(docs_df, benchmark(spark, items), shard_bytes=120)
    assert collect_by_id(result_df, "item_ids") == {
        n: ([str(10 * n)] * (n < 4),) for n in range(50)
    }
    assert rows_read.value == 2 * 50


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "", 3: "a b c d, e"}], ids=["empty", "odd"]
)
def test_empty_shards_produce_no_matches(spark, monkeypatch, texts):
    monkeypatch.setattr(decontamination, "SHARDS_PER_FILTER", 1)
    benchmark_df = benchmark(spark, [(1, "a b c d"), (2, "?!")])
    result_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, shard_bytes=2
    )
    assert collect_by_id(result_df, "n_hit") == {n: (4 * (n == 3),) for n in texts}


@pytest.mark.parametrize("per_filter", [2, 32])
def test_sharded_benchmark_matches_brute_force(spark, monkeypatch, per_filter):
    monkeypatch.setattr(decontamination, "SHARDS_PER_FILTER", per_filter)
    rng = random.Random(1)

    def make_text(min_words, max_words):
        return " ".join(
            rng.choices(["a", "B,", "ç", "7"], k=rng.randint(min_words, max_words))
        )

    texts = {n: make_text(0, 40) for n in range(200)}
    items = [(n, make_text(3, 9)) for n in range(30)]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        benchmark(spark, items),
        MatchThresholds(words=5),
        shard_bytes=150,
    )
    digest = sha2(array_join("item_ids", ","), 256)
    actual = collect_by_id(
        result_df, "n_words", "n_hit", F.size("item_ids"), digest, col("n_hit") > 0
    )
    assert actual == brute_force.benchmark_overlap(texts, items, length=5)


def test_match_requires_length_or_coverage_threshold(spark):
    benchmark_df = benchmark(spark, [(1, "a b c d e f g h i j"), (2, "p q r s")])
    docs_df = create_documents_df(
        spark, {1: "So: B, c-d e f!", 2: "b c d e", 3: "p q r, or q r", 4: None}
    )
    result_df = find_contamination(
        docs_df, benchmark_df, MatchThresholds(words=5, coverage=0.75)
    )
    assert collect_by_id(result_df, "spans", "item_ids", "text") == {
        1: ([(1, 6)], ["1"], "So: !"),
        2: ([], [], "b c d e"),
        3: ([(0, 3)], ["2"], ", or q r"),
        4: ([], [], None),
    }


def test_removes_matched_passages_and_drops_mostly_contaminated_documents(spark):
    texts = {1: "né a b c d", 2: "a b c", 3: "clean", 4: None}
    docs_df = create_documents_df(spark, texts).selectExpr(
        "*", "99 AS n_chars", "'x' AS finding"
    )
    cleaned_df = remove_contamination(docs_df, benchmark(spark, [(1, "a b")]))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_by_id(cleaned_df) == {
        1: ("né  c d", 7, "x"),
        3: ("clean", 99, "x"),
        4: (None, 99, "x"),
    }
