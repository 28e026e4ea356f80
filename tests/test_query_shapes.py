"""Tests for the physical plan properties that the queries need in order to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id
from matinee.model import scoring
from matinee.operators import dashboard, matching
from matinee.operators.joins import join_summary, prefilter_by_bitmap
from matinee.operators.ordering import top_rows_per_key
from matinee.operators.sql_routines import register_event_routines
from matinee.plans import analytics
from matinee.sources.parquet import read_table
from matinee.tables import EVENT_MESSAGES, MOVIES, USER_EVENTS, USERS, WEB_REQUESTS
from tests.rows import NOW, values

KEY = "request_id"


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_time_filters_and_projections_are_pushed_down(spark, odd_dir, explain):
    plan = explain(analytics.hourly_views(spark, odd_dir))
    assert "GreaterThanOrEqual(event_timestamp" in plan
    assert "ReadSchema: struct<event_timestamp:timestamp>" in plan


def test_trending_aggregates_before_join_and_avoids_global_sort(
    spark, odd_dir, explain
):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", explain(analytics.trending_movies(spark, odd_dir)), re.M
    )
    assert (
        plan_nodes.index("HashAggregate")
        < plan_nodes.index("Exchange")
        < plan_nodes.index("BroadcastHashJoin")
    )
    assert plan_nodes.index("TakeOrderedAndProject") < plan_nodes.index("Window")


def test_user_histories_applies_limit_before_shuffle(spark, odd_dir, explain):
    assert "100, Partial" in explain(analytics.user_histories(spark, odd_dir))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_join_summary_splits_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(0, 90_000, 1, 10).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = join_summary(df, df.groupBy("key").count(), "key")
    rows = values(joined_df.select("id", "key", spark_partition_id()))
    skewed_rows_per_partition = Counter(
        partition_id for _, key, partition_id in rows if key == 0
    )
    assert list(skewed_rows_per_partition.values()) == [3000] * 10


@pytest.mark.parametrize(("words", "most"), [(2**21, 1005), (64, 30_000)])
def test_bitmap_prefilter_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr("matinee.operators.joins._BITMAP_WORDS", words)
    candidate_ids = values(
        prefilter_by_bitmap(spark.range(100_000), "id", spark.range(0, 100_000, 100)),
        "id",
    )
    assert (
        set(range(0, 100_000, 100)) <= set(candidate_ids)
        and len(set(candidate_ids)) == len(candidate_ids) <= most
    )


def test_dashboard_scans_events_twice(spark, odd_dir, capsys):
    events_df, movies_df = (
        read_table(spark, odd_dir, table) for table in (USER_EVENTS, MOVIES)
    )
    document_df = dashboard.dashboard_document(
        dashboard.summarize_activity(events_df, NOW), movies_df, NOW
    )
    document_df.collect()
    document_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*event_timestamp", final_plan)) == 2


def test_top_rows_per_key_salts_key_for_large_limits(spark, explain):
    df = spark.range(30_000).selectExpr("id", "INT(id >= 29000) AS key")
    top_df = top_rows_per_key(df, "key", ["id"], 5000, "rank")
    assert re.search(r"hashpartitioning\(key#\d+, _w", explain(top_df))
    assert values(top_df, "key", "rank", "id") == [
        *((0, id + 1, id) for id in range(5000)),
        *((1, id - 28_999, id) for id in range(29_000, 30_000)),
    ]


def test_sql_routines_avoid_sorting_all_events_in_one_partition(spark, explain):
    events_df = spark.range(30_000).selectExpr(
        "id", "7 AS user_id", "0 AS processed_at"
    )
    register_event_routines(USER_EVENTS.conform(events_df))
    for call in ("get_recent_events({})", "get_user_events(7, {})"):
        small_limit_df, large_limit_df = (
            spark.sql(f"SELECT * FROM {call.format(limit)}") for limit in (10, 5000)
        )
        assert "TakeOrderedAndProject" in explain(
            small_limit_df
        ) and "Exchange" not in explain(small_limit_df)
        plan = explain(large_limit_df)
        assert re.search("hashpartitioning.*<= 5000.*SinglePartition", plan, re.DOTALL)
        assert values(large_limit_df, "id") == list(range(25_000, 30_000))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_scoring_distributes_skewed_movie_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    pairs_df = spark.range(9000).selectExpr(
        "id AS user_id", "IF(id % 3 = 0, 0, id) AS movie_id"
    )
    user_embeddings_df, movie_embeddings_df = (
        spark.range(8000).selectExpr(f"id AS {key}", "array(FLOAT(2)) AS embedding")
        for key in pairs_df.columns
    )
    predictions_df = scoring.with_predictions(
        pairs_df, user_embeddings_df, movie_embeddings_df, "left", width=1
    )
    rows = values(
        predictions_df.select("user_id", "movie_id", "prediction", spark_partition_id())
    )
    assert [row[2] for row in rows] == [4.0] * 8000 + [None] * 1000
    assert (
        max(
            Counter(
                partition_id for _, movie_id, _, partition_id in rows if movie_id == 0
            ).values()
        )
        < 1000
    )


def test_search_index_avoids_shuffling_text_or_constant_join_key(
    spark, odd_dir, monkeypatch
):
    shuffled_dfs = []
    original_spread_join = matching.spread_join

    def spy_spread_join(postings_df, *args):
        shuffled_dfs.append(postings_df)
        return original_spread_join(postings_df, *args)

    monkeypatch.setattr(matching, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(matching, "spread_join", spy_spread_join)
    users_df = read_table(spark, odd_dir, USERS)
    patterns_df = spark.createDataFrame(
        [("",), ("%",), ("__",), ("an",)], "pattern string"
    )
    matches_df = matching.PatternMatcher(patterns_df, users_df, ["username"]).matches()
    assert matches_df.filter("pattern = ''").count() == users_df.count()
    assert len(shuffled_dfs) == 2
    for postings_df in shuffled_dfs:
        assert {dtype for _, dtype in postings_df.dtypes} == {"bigint"}
        assert max(Counter(values(postings_df, "anchor")).values()) < users_df.count()
