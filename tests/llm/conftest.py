"""Factory fixtures for corpus DataFrames."""

import pytest

from tests.llm.corpus import rows_to_arrow_table


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame of up to three partitions from rows and Arrow types."""
    return lambda rows, **types: spark.createDataFrame(
        rows_to_arrow_table(rows, **types)
    ).coalesce(3)


@pytest.fixture(scope="session")
def documents(frame):
    return lambda rows, **extra_types: frame(
        rows, doc_id="int64", text="string", **extra_types
    )
