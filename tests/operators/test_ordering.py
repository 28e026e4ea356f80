import random

import pytest
from pyspark.sql.functions import col, desc

from matinee.operators import ordering
from tests.rows import values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def keyed_rows():
    """Return skewed (key, id, value) rows, about half of which have key 0."""
    rng = random.Random(3)
    ids = rng.sample(range(-(10**12), 10**12), 400)
    return [
        (rng.choice([0, 0, 1, 2]), id, rng.choice([None, *range(50)])) for id in ids
    ]


@pytest.fixture
def table(spark, keyed_rows):
    return spark.createDataFrame(keyed_rows, "key int, id bigint, value int")


def test_row_numbers_follow_sort_order_across_slices(table, keyed_rows):
    numbered_df, total = ordering.number_rows(
        table, [desc("key"), "id"], "number", start=2**33
    )
    sorted_ids = [
        id for _, id, _ in sorted(keyed_rows, key=lambda row: (-row[0], row[1]))
    ]
    assert total == len(keyed_rows)
    assert values(numbered_df, "number", "id") == list(enumerate(sorted_ids, 2**33))


def test_number_by_key_handles_dense_sparse_and_extreme_keys(spark, keyed_rows):
    dense_keys = [
        boundary + offset
        for boundary in (-(2**40), 0, 2**16, 2**40)
        for offset in range(-3, 4)
    ]
    keys = sorted({-(2**63), 2**63 - 1, *dense_keys, *(id for _, id, _ in keyed_rows)})
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "id bigint")
    numbered_df = ordering.number_by_key(df, "id", "number", start=7)
    assert values(numbered_df, "number", "id") == list(enumerate(keys, 7))


def test_skewed_leading_key_is_distributed_across_slices(table):
    sizes = values(
        ordering.slice_by_range(table, ["key", "id"])
        .groupBy(ordering.SLICE_ID)
        .count(),
        "count",
    )
    assert len(sizes) == 4
    assert max(sizes) < 120


def test_number_without_shuffle_skips_empty_partitions(spark):
    df = spark.range(0, 100, 1, 10).filter("id < 10 OR id >= 75")
    numbered_df, total = ordering.number_without_shuffle(df, "number", start=5)
    assert (total, values(numbered_df, "number")) == (35, list(range(5, 40)))


@pytest.mark.parametrize("backwards", [False, True])
def test_running_min_max_propagates_across_slices(table, keyed_rows, backwards):
    value_col = col("value")
    result_df = ordering.with_running_min_max(
        ordering.slice_by_range(table, ["id"]),
        ["key"],
        "id",
        least={"low": value_col},
        greatest={"high": value_col},
        backwards=backwards,
    )
    expected = []
    for key, id, _ in keyed_rows:
        window_values = {
            v
            for k, i, v in keyed_rows
            if k == key and (i > id if backwards else i < id)
        }
        window_values.discard(None)
        expected.append(
            (id, min(window_values, default=None), max(window_values, default=None))
        )
    assert values(result_df, "id", "low", "high") == sorted(expected)
