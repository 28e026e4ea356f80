import os

import pytest

from tests.llm.corpora import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def sample_corpus():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    return request.getfixturevalue(f"{request.param}_corpus")
