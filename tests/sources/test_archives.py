import csv

import pytest
from pyspark.errors import AnalysisException
from matinee.sources import archives
from matinee.tables import MOVIES, USER_EVENTS
from tests.rows import ago, event, create_df, values


@pytest.fixture
def events(spark):
    rows = [
        event(1, event_type=' a,"b"\n', at=ago(microseconds=1)),
        event(2, event_type=""),
    ]
    return create_df(spark, USER_EVENTS, rows)


def test_export_writes_standard_csv_and_fails_if_path_exists(events, tmp_path):
    archives.export_csv(events.coalesce(1), str(tmp_path / "export"))
    [csv_path] = (tmp_path / "export").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, first_row, _ = csv.reader(csv_file)
    assert header == USER_EVENTS.columns
    assert first_row == [
        "1",
        "1",
        "1",
        ' a,"b"\n',
        *["2025-03-17 20:29:59.999999"] * 2,
        "",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        archives.export_csv(events, str(tmp_path / "export"))
