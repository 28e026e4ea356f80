import pytest

from matinee.operators import analytics, dashboard
from matinee.operators.sql_routines import register_event_routines
from matinee.tables import MOVIES, USER_EVENTS
from tests.rows import NOW, ago, event, create_df, records, values


@pytest.fixture
def events(spark):
    rows = [
        event(1, 1, 10, "watch", ago(hours=24, seconds=1)),
        event(2, 1, 10, "click", ago(hours=24)),
        event(3, 2, 20, "click", ago(hours=1), processed=NOW),
        event(4, 2, 404, "click", ago(minutes=5)),
    ]
    return create_df(spark, USER_EVENTS, rows)


def test_dashboard_document_summarizes_activity(spark, events):
    movies_df = create_df(spark, MOVIES, [(10, "A" * 31), (20, "B")])
    activity = dashboard.summarize_activity(events, NOW)
    [document] = records(dashboard.dashboard_document(activity, movies_df, NOW))
    assert [tuple(entry.values()) for entry in document.pop("recent_events")] == [
        (2, "B", "click", "2025-03-17 19:30:00"),
        (1, "A" * 31, "click", "2025-03-16 20:30:00"),
        (1, "A" * 31, "watch", "2025-03-16 20:29:59"),
    ]
    assert document == {
        "event_distribution": {"labels": ["click", "watch"], "data": [3, 1]},
        "top_movies": {"labels": ["B", "A" * 30 + "..."], "data": [1, 2]},
        "views_over_time": {"labels": ["20:00", "19:00", "20:00"], "data": [1, 1, 1]},
        "totals": {"events": 4, "users": 2, "movies": 3},
        "timestamp": "2025-03-17T20:30:00",
    }


def test_last_hour_window_excludes_lower_bound(events):
    assert values(analytics.get_events_since(events, NOW), "id") == [4]
    assert values(analytics.ingest_latency(events, NOW)) == [(2, 1800.0)]


def test_approximations_stay_within_tolerance_beyond_sketch_capacity(spark):
    num_rows = 200_000
    events_df = spark.range(0, num_rows, 1, 7).selectExpr(
        "id AS user_id",
        "id % 1000 AS movie_id",
        "timestamp_millis(1000000 - id) AS event_timestamp",
        "timestamp_millis(1000000) AS processed_at",
    )
    [latency_stats] = records(analytics.approx_latency_percentiles(events_df))
    for percentile in (50, 95, 99):
        rank = latency_stats[f"p{percentile}_seconds"] * 1000 / num_rows
        assert rank == pytest.approx(percentile / 100, abs=0.005)
    for estimate in values(analytics.approx_audience_stats(events_df)):
        assert estimate[1:] == pytest.approx((num_rows, num_rows, 1000), rel=0.05)


def test_sql_routines_use_default_limits_and_latest_registration(spark, events):
    register_event_routines(events)
    assert values(spark.sql("SELECT * FROM get_recent_events(1)"), "id") == [3]
    assert values(
        spark.table("user_events_stats"), "event_type", "first_event", "last_event"
    ) == [
        ("click", ago(hours=24), ago(minutes=5)),
        ("watch", ago(hours=24, seconds=1), ago(hours=24, seconds=1)),
    ]

    register_event_routines(create_df(spark, USER_EVENTS, map(event, range(150))))
    assert values(spark.sql("SELECT * FROM get_recent_events()"), "id") == list(
        range(140, 150)
    )
    assert values(spark.sql("SELECT * FROM get_user_events(1)"), "id") == list(
        range(50, 150)
    )
