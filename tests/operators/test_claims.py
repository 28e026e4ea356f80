import random

import pytest
from matinee.operators import claims
from matinee.tables import EDIT_REQUESTS, USERS
from tests.rows import values


def test_conflict_sets_group_writes_by_shared_owner_or_field_value(spark):
    writes = [("a", "email", "x"), ("b", "email", "x"), ("b", "username", "y")]
    writes += [("c", "username", "y"), ("d", "username", "x"), ("d", "email", None)]
    writes += [("e", "email", None)]
    conflict_sets_df = claims.with_conflict_sets(
        spark.createDataFrame(writes, ["owner", "field", "value"])
    )
    assert dict(values(conflict_sets_df, "owner", "set_size")) == {
        "a": 4,
        "b": 4,
        "c": 4,
        "d": 2,
        "e": 1,
    }
