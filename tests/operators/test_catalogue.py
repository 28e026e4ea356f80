from collections import Counter

import pytest
from pyspark.sql.functions import collect_set, desc

from matinee.operators import catalogue
from matinee.tables import MOVIES
from tests.rows import create_df, values


@pytest.fixture
def movies(spark):
    return create_df(spark, MOVIES, [(id * id,) for id in range(37)])


def test_sample_depends_on_seed_not_row_order_or_partitioning(movies):
    def sample(df, seed):
        return values(catalogue.sample_movies(df, 10, seed), "position", "id")

    assert sample(movies, 1) == sample(movies.orderBy(desc("id")).repartition(5), 1)
    assert sample(movies, 1) != sample(movies, 2)


def test_per_key_samples_are_distinct_varied_and_uniform(spark, movies):
    accounts_df = spark.range(3700).toDF("account_id")
    sampled_df = catalogue.sample_movies_per_key(
        accounts_df, "account_id", movies, 10, seed=1
    )
    samples = values(
        sampled_df.groupBy("account_id").agg(collect_set("movie_id").alias("ids")),
        "ids",
    )
    assert [len(ids) for ids in samples] == [10] * 3700
    assert len(set(map(frozenset, samples))) > 3600

    movie_counts = Counter(id for ids in samples for id in ids)
    assert list(movie_counts.values()) == pytest.approx([1000] * 37, rel=0.12)


def test_returns_all_movies_when_sample_size_exceeds_catalogue(spark, movies):
    sampled_df = catalogue.sample_movies_per_key(
        spark.range(2), "id", movies.filter("id < 5"), 10, seed=1
    )
    assert values(sampled_df, "id", "movie_id") == [
        (key, id) for key in (0, 1) for id in (0, 1, 4)
    ]
