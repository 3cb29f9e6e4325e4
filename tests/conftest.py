"""Shared fixtures: a local SparkSession and the input datasets for the jobs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from martline.operators import slices
from martline.session import build_session
from martline.sources.store import Store
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession that allows two attempts per task, to mimic task retries on a cluster."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("martline-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest realistic dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    """Path to a realistic dataset that is large enough to expose sketch approximation error and to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small edge-case dataset with nulls, duplicates, ties, invalid values and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the minimum slice size so that small inputs exercise the code path for hot keys."""
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 1)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize over the small datasets, forcing hot-key slicing for the edge-case dataset."""
    if request.param == "odd_dir":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def any_size_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
