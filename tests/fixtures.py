"""Fixtures shared by the tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_rows import write_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    configured,
    get_data_folder,
    create_spark_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_spark_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> str:
    """Return a directory of the test tables at the smallest scale factor, with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(get_data_folder("sf0.001"), tables_dir)
    return str(tables_dir)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with configured(spark, LARGE_INPUT_CONF):
        yield
