import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from matinee.model import collaborative
from matinee.plans.common import read_tables
from matinee.plans.recommending_sql import COLLABORATIVE_RECOMMENDATIONS
from matinee.tables import MOVIES, RATINGS
from tests.compare import assert_matches_sql
from tests.rows import create_df, values, write_tables


@pytest.fixture(scope="module")
def audience_dir(tmp_path_factory):
    """Write test tables with skewed user and movie keys, duplicates, nulls, NaNs and unknown movie IDs."""
    choice = random.Random(0).choice
    user_ids = [None, *range(150), *[7] * 35]
    movie_ids = [None, *range(65), *[1] * 15]
    rating_values = [None, float("nan"), 1.0, 4.0, 5.0, 5.0]
    tables = [
        (
            RATINGS,
            [
                (n, choice(user_ids), choice(movie_ids), choice(rating_values))
                for n in range(3000)
            ],
        ),
        (MOVIES, [(n, f"Movie {n}" if n % 9 else None) for n in range(60)]),
    ]
    return write_tables(tmp_path_factory.mktemp("audience"), tables)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(collaborative, "_TASK_ROWS", (1, 1000))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_limit", ["-1", "32m"])
@pytest.mark.usefixtures("small_tasks")
def test_recommendations_match_reference_sql_with_many_blocks(
    spark, configure, audience_dir, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    recommendations = collaborative.liked_together(
        *read_tables(spark, audience_dir, RATINGS, MOVIES)
    )
    [num_blocks] = set(
        re.findall(
            r"Exchange shufflepartitionid.*?, (\d+)\)", physical_plan(recommendations)
        )
    )
    assert int(num_blocks) > 2 * spark.sparkContext.defaultParallelism
    assert_matches_sql(
        recommendations.toArrow(), audience_dir, COLLABORATIVE_RECOMMENDATIONS
    )


@pytest.mark.usefixtures("as_on_a_cluster", "small_tasks")
def test_candidates_are_limited_to_top_k_before_shuffle(spark, audience_dir):
    recommendations = collaborative.liked_together(
        *read_tables(spark, audience_dir, RATINGS, MOVIES)
    )
    stage_plan = (
        physical_plan(recommendations)
        .partition("20, Partial")[2]
        .partition("Exchange")[0]
    )
    assert re.search("LeftAnti.*partial_sum.*Inner", stage_plan, re.DOTALL)


@pytest.mark.usefixtures("small_tasks")
def test_aggregation_partitions_scale_with_pair_count(spark):
    def count_partitions(num_movies, per_user):
        likes = spark.range(num_movies).selectExpr(
            f"id DIV {per_user} AS user_id", "id AS movie_id"
        )
        agg_input_plan = physical_plan(collaborative.find_similar_movies(likes)).split(
            "partial_sum"
        )[1]
        return int(
            re.search(r"Exchange hashpartitioning\(movie_id\S+ (\d+)", agg_input_plan)[
                1
            ]
        )

    assert count_partitions(200, per_user=200) == 40
    assert count_partitions(400, per_user=400) == 160
    assert count_partitions(400, per_user=20) == 8


@pytest.mark.usefixtures("small_tasks")
def test_neighbours_are_replicated_in_small_tasks_only_to_blocks_with_matching_likes(
    spark,
):
    likes = spark.range(4000).selectExpr(
        "INT(id % 2000 DIV 100) AS block", "id % 400 AS movie_id"
    )
    neighbours = spark.range(10_000).selectExpr(
        "id DIV 20 AS movie_id", "id AS other_id"
    )
    replicated = collaborative._neighbours_by_block(likes, neighbours)
    partition_sizes = values(replicated.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 2000 * 20 and max(partition_sizes) < 3000


@pytest.mark.parametrize(
    "rows", [[], [(1, 1, 1, 2.0), (2, None, 1, 5.0)], [(1, 1, 1, 5.0)]]
)
def test_no_recommendations_without_shared_likes(spark, rows):
    ratings = create_df(spark, RATINGS, rows)
    movies = create_df(spark, MOVIES, [(1, "A"), (2, "B")])
    assert collaborative.liked_together(ratings, movies).isEmpty()


def test_duplicate_movie_rows_are_each_counted(spark):
    likes = [(1, 1), (1, 2), (2, 1), (2, 3)]
    ratings = create_df(
        spark, RATINGS, [(n, *like, 5.0) for n, like in enumerate(likes)]
    )
    movies = create_df(spark, MOVIES, [(1, "A"), (2, "B"), (3, "C"), (3, "C")])
    assert values(collaborative.liked_together(ratings, movies)) == [
        (1, 1, 3, "C", 1_000_000),
        (1, 1, 3, "C", 1_000_000),
        (2, 1, 2, "B", 500_000),
    ]
