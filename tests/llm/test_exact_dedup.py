from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matinee.llm import exact_dedup
from matinee.llm.kernels.fuse_filter import build_filter
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100, 50_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, 150_000), [size]
    )
    fuse_filter = build_filter(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() < 0.005
    assert size < 50_000 or len(fuse_filter.slots) < 1.25 * size


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_duplicates_within_and_across_halves_with_many_buckets(spark):
    texts = {
        n: "hot  copy" if n % 3 == 0 else f"text\n{n * n % 1499}" for n in range(3000)
    }
    result = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, texts), bucket_digests=40
    )
    assert collect_by_id(result) == brute_force.exact_duplicates(texts)


def test_deduplicates_batches_against_saved_snapshots(spark, tmp_path):
    batches = [
        {},
        {8: "a b", 9: "a b"},
        {1: "a\tb", 2: "c", 3: "c"},
        {4: "c", 5: "a b", 6: None},
    ]
    snapshots, keep_ids = [], {}
    for day, texts in enumerate(batches):
        result = exact_dedup.deduplicate_batch(
            create_documents_df(spark, texts), snapshots, bucket_digests=1
        )
        keep_ids |= collect_by_id(result.verdicts(), "keep_id")
        exact_dedup.create_snapshot(result).save(
            snapshot_dir := str(tmp_path / str(day))
        )
        snapshots.append(exact_dedup.load_snapshot(spark, snapshot_dir))
    assert keep_ids == {
        8: (8,),
        9: (8,),
        1: (8,),
        2: (2,),
        3: (2,),
        4: (2,),
        5: (8,),
        6: (6,),
    }
    assert [list(collect_by_id(snapshot.texts)) for snapshot in snapshots] == [
        [],
        [8],
        [2],
        [6],
    ]


def test_digest_collision_with_snapshot_is_not_a_duplicate(spark):
    snapshot = exact_dedup.create_snapshot(
        exact_dedup.deduplicate_batch(create_documents_df(spark, {1: "text"}))
    )
    # Simulate a digest collision.
    colliding_snapshot = snapshot._replace(
        texts=snapshot.texts.withColumn("text", lit("other bytes"))
    )
    result = exact_dedup.deduplicate_batch(
        create_documents_df(spark, {2: "text"}), [colliding_snapshot]
    )
    assert collect_by_id(result.verdicts(), "keep_id") == {2: (2,)}


@pytest.fixture
def shuffled(configure, as_on_a_cluster):
    """Return a function that runs a query and sums a metric over all its shuffle exchanges."""
    configure({"spark.sql.adaptive.enabled": "false"})

    def sum_shuffle_metric(df, metric):
        df.collect()
        nodes = [df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
        return sum(
            n.metrics().apply(metric).value()
            for n in nodes
            if n.nodeName() == "Exchange"
        )

    return sum_shuffle_metric


@pytest.fixture
def screening_steps(spark, monkeypatch):
    """Return a function that captures the DataFrames materialized when deduplicating against a snapshot."""

    def capture_steps(old_texts, new_texts):
        snapshot = exact_dedup.create_snapshot(
            exact_dedup.deduplicate_batch(create_documents_df(spark, old_texts))
        )
        steps, materialize = [], exact_dedup.materialize

        def materialize_spy(df):
            steps.append(df)
            return materialize(df)

        monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
        exact_dedup.deduplicate_batch(create_documents_df(spark, new_texts), [snapshot])
        return steps

    return capture_steps


def test_matched_text_is_shuffled_once(screening_steps, shuffled):
    old_texts, new_texts = (
        {start_id + n: f"{n:04}" * 2500 for n in range(50)} for start_id in (0, 100)
    )
    shuffle_bytes = sum(
        shuffled(step, "dataSize") for step in screening_steps(old_texts, new_texts)
    )
    assert shuffle_bytes < 1.1 * sum(map(len, (old_texts | new_texts).values()))


def test_small_batch_does_not_shuffle_snapshot(screening_steps, shuffled):
    steps = screening_steps(
        {n: f"text {n}" for n in range(2000)}, {5000: "text 7", 5001: "new"}
    )
    assert sum(shuffled(step, "shuffleRecordsWritten") for step in steps) < 50


def test_result_query_shuffles_unique_documents_once(spark, shuffled):
    texts = {n: f"text {n % 1990}" for n in range(2000)}
    result = exact_dedup.find_exact_duplicates(create_documents_df(spark, texts))
    assert shuffled(result, "shuffleRecordsWritten") < 1.1 * len(texts)


def test_verdicts_include_group_columns_for_every_document(spark):
    snapshot = exact_dedup.create_snapshot(
        exact_dedup.deduplicate_batch(create_documents_df(spark, {8: "a", 9: "b"}))
    )
    texts = {1: "a", 2: "b", 3: "b", 4: "c", 5: "c", 6: None}
    result = exact_dedup.deduplicate_batch(
        create_documents_df(spark, texts), [snapshot]
    )
    assert collect_by_id(result.verdicts()) == collect_by_id(
        result.digests.join(result.groups, "digest")
    )


def test_digest_collision_across_halves_does_not_merge_groups(spark, monkeypatch):
    # Simulate a digest collision.
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00"))
    result = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, {1: "a", 2: "a", 3: "b", 4: "b"})
    )
    assert collect_by_id(result, "keep_id", "group_size") == {
        1: (1, 2),
        2: (1, 2),
        3: (3, 2),
        4: (3, 2),
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_saturated_bitmap_false_positives_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr("matinee.operators.joins._BITMAP_WORDS", 1)
    texts = {
        n: "hot" if n % 3 == 0 else f"a{' ' * (1 + n % 4)}{n * n % 499}"
        for n in range(900)
    }
    result = exact_dedup.find_exact_duplicates(create_documents_df(spark, texts))
    assert collect_by_id(result) == brute_force.exact_duplicates(texts)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_nulls_and_duplicate_ids_in_both_halves(spark):
    older_rows = [
        (None, "b"),
        (1, None),
        (2, "a"),
        (2, "b"),
        (3, " "),
        (4, "c"),
        (4, "c"),
    ]
    newer_rows = [(5, ""), (6, "b"), (6, "b"), (7, "\t\n"), (8, None), (9, "a")]
    docs = spark.createDataFrame(older_rows + newer_rows, "doc_id bigint, text string")
    result = exact_dedup.find_exact_duplicates(docs)
    texts = {1: None, 2: "b", 3: " ", 4: "c"} | dict(newer_rows)
    assert result.count() == 9 and collect_by_id(
        result
    ) == brute_force.exact_duplicates(texts)


def test_normalizes_only_ascii_whitespace_runs_to_single_space(spark):
    characters = " \t\n\v\f\ra\x08\x0e\x1c\x85\xa0\u2003\U0001f3ac"
    char_sequences = [*product(characters, repeat=3), *product(" \na", repeat=6)]
    texts = dict(enumerate(map("".join, char_sequences)))
    result = exact_dedup.find_exact_duplicates(create_documents_df(spark, texts))
    assert collect_by_id(result) == brute_force.exact_duplicates(texts)
