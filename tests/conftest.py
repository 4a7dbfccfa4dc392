"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from clickmill.session import build_session
from tests.recordings import write_empty_dataset, write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # A time zone with an unusual offset exposes any day or hour that is not computed in UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("clickmill-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def get_dataset_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def tiny_data():
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory):
    return write_edge_case_dataset(small_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_data(small_data, tmp_path_factory):
    return write_empty_dataset(small_data, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    conf_keys = []

    def set_conf(key, value):
        conf_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in conf_keys:
        spark.conf.unset(key)


@pytest.fixture
def nothing_is_small(setting):
    """Disable broadcast joins."""
    setting(BROADCAST_LIMIT_KEY, "-1")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
