import pytest

from matinee.streaming.replay import replay_in_order
from matinee.streaming.sink import start_query
from tests.rows import values


@pytest.mark.parametrize("size", [3, 3000])
def test_micro_batches_are_ordered_and_balanced_with_skewed_leading_key(
    spark, tmp_path, size
):
    df = spark.range(size).selectExpr("IF(id % 3 = 0, id, 5) AS key", "-id AS id")
    batches = []

    def start_job(stream):
        return start_query(
            stream, str(tmp_path), lambda batch: batches.append(values(batch.rows))
        )

    replay_in_order(df, ["key", "id"], start_job)
    assert sum(batches, []) == values(df)
    assert list(map(len, batches)) == pytest.approx([size / 3] * 3, rel=0.3)
