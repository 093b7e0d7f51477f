import os
from pathlib import Path

import pytest

from roadreel.operators.timeline import MAX_UNSLICED_ROWS_SETTING
from roadreel.runtime import build_session
from tests import odd_corpus


@pytest.fixture(scope="session")
def spark():
    # Allow two attempts per task and many per stage so that tests can inject failures.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[8,2]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cut_groups(spark):
    """Lower the slicing threshold so a group of a few dozen rows is too large for one task."""
    spark.conf.set(MAX_UNSLICED_ROWS_SETTING, "8")
    yield
    spark.conf.unset(MAX_UNSLICED_ROWS_SETTING)


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return odd_corpus.write(
        tmp_path_factory.mktemp("awkward"), odd_corpus.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return odd_corpus.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_corpus", "awkward_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
