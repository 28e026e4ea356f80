import pytest
from py4j.protocol import Py4JJavaError
from matinee.sources.database import URL_SETTING, Database
from matinee.tables import RATINGS, USER_EVENTS, USERS
from tests.rows import event, create_df, values


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def users(spark):
    return create_df(
        spark, USERS, [(-5, None, 3), (1, "", None), (2, "é' "), (2**40, "F", 50)]
    )


def test_parallel_scan_returns_each_row_once(database, users):
    database.append("round_trip", users)
    assert values(database.scan("round_trip")) == values(users)


def test_scan_pushes_down_filters_and_projections(database, users, capsys):
    database.append("pushdown", users)
    database.scan("pushdown").filter("age > 3").select("gender").explain("formatted")
    plan = capsys.readouterr().out
    assert "*GreaterThan(age,3)" in plan
    assert "ReadSchema: struct<gender:string>" in plan


def test_task_retry_does_not_duplicate_rows(database, users, monkeypatch):
    original_write = Database._write
    monkeypatch.setattr(
        Database, "_write", lambda *args: (original_write(*args), original_write(*args))
    )
    database.append("repeated", users.union(users))
    assert values(database.scan("repeated")) == values(users.union(users))


def test_append_is_atomic(database, users):
    database.append("atomic", users)
    with pytest.raises(Py4JJavaError):
        database.append("atomic", users, ["DELETE FROM no_such_table"])
    assert database.scan("atomic").count() == users.count()


def test_created_table_enforces_unicode_length_and_not_null_constraints(
    spark, database
):
    def append_event(event_type):
        events_df = create_df(spark, USER_EVENTS, [event(1, event_type=event_type)])
        database.append("user_events", events_df.drop("id", "created_at"))

    database.create(USER_EVENTS)
    append_event("🎬" * 50)
    for invalid_value in ("🎬" * 51, None):
        with pytest.raises(Py4JJavaError):
            append_event(invalid_value)
    assert values(database.scan("user_events"), "event_type") == ["🎬" * 50]


def test_from_settings_requires_database_url(spark):
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.from_settings(spark)
