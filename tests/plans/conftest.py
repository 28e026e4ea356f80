"""Fixtures that run each plan on three datasets: sample, edge-case and empty."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from matinee.plans import all_plans
from tests.odd_tables import EDGE_CASE_TABLES
from tests.rows import write_tables

MAX_CONCURRENT_PLANS = 6


@pytest.fixture(scope="package")
def folders(pytestconfig, tmp_path_factory, odd_dir):
    data_root = os.environ.get("TEST_DATA_DIR")
    sample_dir = pytestconfig.getoption("--tables") or (
        data_root and os.path.join(data_root, "sf0.01")
    )
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), [(table, []) for table, _ in EDGE_CASE_TABLES]
    )
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, folders):
    return folders[request.param] or pytest.skip(
        "TEST_DATA_DIR does not name the sample data"
    )


@pytest.fixture(scope="package")
def runs(request, spark, folders):
    """Run the selected tests' plans concurrently, since one plan uses few cores on small tables."""

    def run_plan(plan_name, dataset):
        return all_plans()[plan_name](spark.newSession(), folders[dataset]).toArrow()

    run_keys = [
        _get_run_key(item)
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {key: pool.submit(run_plan, *key) for key in run_keys if folders[key[1]]}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, runs, data_dir):
    """Return the plan output for ``data_dir``, selecting the plan by ``name`` or else the test name."""
    return runs[_get_run_key(request.node)].result()


def _get_run_key(item):
    params = item.callspec.params
    return (
        params.get("name", item.originalname.removeprefix("test_")),
        params["data_dir"],
    )
