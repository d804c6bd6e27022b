import contextlib
import os
from pathlib import Path

import pytest

from creditloom.runtime import AS_OF_ENV_VAR, CHECKPOINT_DIR_KEY, build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a time zone far from UTC to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    # Start in a temporary directory so Python workers cannot import the package, as on executors without it installed.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def reporting_day(monkeypatch):
    """Set the reporting date to the test data's as-of date."""
    monkeypatch.setenv(AS_OF_ENV_VAR, "2024-07-15")


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """The only scale factor with enough defaulters to evaluate a model."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory) -> str:
    return datasets.write_edge_case_dataset(small, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory) -> str:
    return datasets.write_empty_dataset(tiny, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted(tmp_path_factory) -> str:
    return datasets.write_synthetic_signal_dataset(tmp_path_factory.mktemp("planted"))


@pytest.fixture(scope="session")
def many_defaulters(large, tmp_path_factory) -> str:
    return datasets.many_defaulters(large, tmp_path_factory.mktemp("many_defaulters"))
