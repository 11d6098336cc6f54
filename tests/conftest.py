"""Shared Spark session and dataset fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.support.awkward import generate_edge_case_tables
from tests.support.building import write_dataset
from tests.support.comparing import collect_tuples
from tickloom.operators.series import BLOCK_ROWS_SETTING
from tickloom.plans.catalog import discover_queries
from tickloom.session import build_session
from tickloom.sources.warehouse import Warehouse

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    # Shrinking a failure would take hundreds of Spark jobs.
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use a tiny block size so that even small inputs cross many block boundaries.
            BLOCK_ROWS_SETTING: "7",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a representative market dataset with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset of mostly edge-case rows and return its path."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write an empty dataset and return its path."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a lookup for the Arrow result of catalog query `name` on dataset fixture `source`.

    Planning and scheduling dominate the runtime of small queries, so the queries for all selected
    tests in the module are submitted to a thread pool up front.
    """

    def run_query(name: str, dataset_dir: str):
        return discover_queries()[name](spark, dataset_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["source"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, source): pool.submit(
                run_query, name, request.getfixturevalue(source)
            )
            for name, source in cases
        }
        yield lambda name, source: futures[name, source].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample", "awkward"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def worked(spark, tmp_path):
    """Return a helper that runs catalog query `name` on the given tables and sorts the rows."""

    def run_query(name: str, *query_args, **tables: list) -> list[tuple]:
        result_df = discover_queries()[name](
            spark, write_dataset(tmp_path, **tables), *query_args
        )
        return collect_tuples(result_df, *result_df.columns)

    return run_query
