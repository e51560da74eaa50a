"""Shared fixtures: the Spark session and small test tables."""

from contextlib import contextmanager

import pytest

from growth_metrics.operators.cleaning import clean_customers, clean_usage
from growth_metrics.schemas import TABLE_SCHEMAS
from growth_metrics.session import build_session
from tests.odd_data import generate_edge_case_tables
from tests.support import make_arrow_table, write_tables
from tests.worked_example import CUSTOMERS, USAGE


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), TABLE_SCHEMAS[name]
    )


@pytest.fixture(scope="session")
def with_settings(spark):
    """Return a context manager that overrides Spark settings and restores them on exit."""

    @contextmanager
    def override_settings(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_settings


@pytest.fixture(scope="session")
def customers_raw(table):
    return table("customers_raw", CUSTOMERS)


@pytest.fixture(scope="session")
def usage_raw(table):
    return table("usage_raw", USAGE)


@pytest.fixture(scope="session")
def customers(customers_raw):
    return clean_customers(customers_raw)


@pytest.fixture(scope="session")
def usage(usage_raw):
    return clean_usage(usage_raw)


@pytest.fixture(scope="session")
def odd():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
