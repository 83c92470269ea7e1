"""Shared fixtures: a Spark session and the three datasets used to test queries."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from rowrelay.concurrency import run_in_parallel
from rowrelay.operators import ordered
from rowrelay.session import session_builder
from rowrelay.sources.store import Store
from tests.support import odd_tables
from tests.support.datasets import Dataset, collect_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # This zone has a DST transition within the logs' four weeks. Results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        # Use small slices so that skewed groups in small tables exercise the large-table code path.
        patch.setattr(ordered, "MIN_SLICE_ROWS", 2)
        yield session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of the supplied tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> Dataset:
    """Return the sample dataset at the scale factor set by ``TEST_SCALE``."""
    return Dataset(str(data_root / os.environ.get("TEST_SCALE", "sf0.001")))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Dataset:
    """Generate a synthetic dataset of edge-case rows, seeded by ``TEST_SEED``."""
    tables = odd_tables.generate_input_tables(int(os.environ.get("TEST_SEED", "1")))
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Dataset:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def results(spark, sample, odd, empty):
    """Return a function that runs a query on all three datasets and returns (dataset, rows) pairs."""

    def run_on_dataset(query, dataset):
        return dataset, collect_rows(query(spark, dataset.folder))

    def run_on_all_datasets(query):
        return run_in_parallel(
            spark,
            [
                partial(run_on_dataset, query, dataset)
                for dataset in (sample, odd, empty)
            ],
        )

    return run_on_all_datasets
