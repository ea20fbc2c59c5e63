"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from hypothesis import HealthCheck, settings

from musterbook.operators.skew import BUCKET_ROWS_SETTING
from musterbook.session import build_session
from tests import samples
from tests.compare import SHORT_STAGE_SETTINGS, setting

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **SHORT_STAGE_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with DST and a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def split_groups(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with setting(spark, BUCKET_ROWS_SETTING, "2"):
        yield


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    """Run a test both with and without hot-key splitting."""
    if request.param == "split":
        request.getfixturevalue("split_groups")


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_rows(seed=1)
    )


@pytest.fixture
def tables_of(tmp_path_factory):
    """Return a factory that writes the given rows as input tables in a new directory."""
    return lambda **rows: samples.write_tables(
        tmp_path_factory.mktemp("tables"), **rows
    )


@pytest.fixture(params=["small", "awkward"])
def any_tables(request):
    """Run a test on the small dataset, then on the edge-case dataset with hot-key splitting."""
    if request.param == "awkward":
        request.getfixturevalue("split_groups")
    return request.getfixturevalue(f"{request.param}_tables")
