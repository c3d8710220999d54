"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ledgerlift.plans.stages import build_assigned_table
from ledgerlift.runtime import materialize, session_builder
from tests.awkward_data import (
    make_edge_case_rows,
    make_sparse_rows,
    make_skewed_rows,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("ledgerlift-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("skewed"), **make_skewed_rows())


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("barren"), **make_sparse_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["awkward_dir", "medium_dir"])
def study_dir(request):
    """Data directory for model fitting, parametrized over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def split_table(spark, study_dir):
    """Labelled modelling table for ``study_dir``, including the split assignment."""
    return materialize(build_assigned_table(spark, study_dir))


@pytest.fixture(scope="session")
def split_frame(split_table):
    """``split_table`` as a pandas DataFrame, sorted by customer ID."""
    return split_table.toPandas().sort_values("sk_id_curr", ignore_index=True)
