"""Session-scoped fixtures for the Spark session and sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from ledgerloom.queries.catalog import catalog
from ledgerloom.session import build_session
from tests.sample import write_sample

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        # A time zone with DST exposes any step that treats local timestamps as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the root directory of the test datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(tmp_path_factory, data_folder) -> str:
    """Return a directory of input tables: the smallest dataset plus edge-case ledgers."""
    sample_dir = tmp_path_factory.mktemp("sample")
    write_sample(data_folder / "sf0.001", sample_dir)
    return str(sample_dir)


@pytest.fixture(scope="session")
def result(spark, sample, request):
    """Return a cached function that runs a named query on the sample and returns an Arrow table."""
    run_query = cache(lambda name: catalog()[name](spark, sample).toArrow())
    if (
        sum("result" in test.fixturenames for test in request.session.items)
        > len(catalog()) / 2
    ):
        # Most results will be needed, and warming the cache in parallel is much faster. A query
        # that fails here is not cached, so it fails again in the tests that request it.
        with ThreadPoolExecutor(max_workers=6) as pool:
            for name in catalog():
                pool.submit(run_query, name)
    return run_query
