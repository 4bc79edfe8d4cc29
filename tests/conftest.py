"""Shared test fixtures: the Spark session and test data directories."""

from __future__ import annotations

import contextlib
import os

import pytest

from tests.sample_tables import make_edge_case_tables, write_tables
from tillwise.session import build_session
from tillwise.sources.schemas import SCHEMAS
from tillwise.workspace import create_local_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start outside the repository so that workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def sales_of(frame):
    """Build a sales DataFrame from rows created by `sample_tables.make_sale`."""
    return lambda *rows: frame(SCHEMAS["sales_transactions"], *rows)


@pytest.fixture
def session_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Return the path to the dataset with nulls and duplicate rows, falling back to sf0.001."""
    return (
        get_test_data_path("odd")
        if os.path.isdir(get_test_data_path("odd"))
        else get_test_data_path("sf0.001")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def no_sales_dir(tmp_path_factory):
    """Write master data, orders and product vectors, but no sales, customer vectors or requests."""
    empty_tables = (
        "sales_transactions",
        "sales_csv_lines",
        "customer_factors",
        "score_requests",
    )
    tables = make_edge_case_tables() | {
        name: [] for name in SCHEMAS if name in empty_tables
    }
    return write_tables(tmp_path_factory.mktemp("no-sales"), tables)
