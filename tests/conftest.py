"""Fixtures for the shared Spark session, sample tables and generated edge-case tables."""

import os
from pathlib import Path

import pytest

from tests.awkward import EdgeCaseTableGenerator
from tickloom.session import build_session
from tickloom.sources.store import Store


@pytest.fixture(scope="session")
def session():
    spark_conf = {"spark.sql.shuffle.partitions": "8"}
    spark = build_session("tickloom-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    """Return the shared session in a time zone with DST, since results must not depend on the session time zone."""
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return EdgeCaseTableGenerator(seed=3).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
