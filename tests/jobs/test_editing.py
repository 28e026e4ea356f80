import pytest
from matinee.operators import uniqueness
from matinee.tables import EDIT_REQUESTS, MOVIES, USERS
from tests.rows import make_edit_request, create_df, values

MOVIE_EDITS = [
    make_edit_request(1, "movie_create", title="New"),
    make_edit_request(2, "movie_update", 1, genres=None),
    make_edit_request(3, "movie_update", 1, title="t" * 256, rating_avg="good"),
    make_edit_request(4, "movie_delete", 2),
    make_edit_request(5, "movie_update", 2, title="Too late"),
]


def test_assigned_dataset_user_ids_are_uniformly_distributed(spark):
    signups_df = create_df(
        spark, EDIT_REQUESTS, [make_edit_request(seq, "signup") for seq in range(5000)]
    )
    assigned_df = uniqueness.assign_dataset_user_ids(
        signups_df, seed=1, audience_size=5
    )
    counts = dict(
        values(assigned_df.groupBy(assigned_df.form["dataset_user_id"]).count())
    )
    assert counts == pytest.approx(dict.fromkeys("12345", 1000), rel=0.1)
