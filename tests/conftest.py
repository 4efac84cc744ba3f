"""The session, the datasets, and the results of the ready-made queries on them."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from rxweave import DISEASE, DRUG, INTERACTS, TREATS, Graph
from rxweave.session import create_local_session
from tests.dirty_tables import write_dirty_tables
from tests.support import Dataset, Result, create_cluster_like_session

# Small queries spend most of their time in planning, so several run side by side.
CONCURRENT_QUERIES = 4


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="dirty,sf0.001",
        help="folders below TEST_DATA_DIR to run the queries on; 'dirty' is built by the tests",
    )
    parser.addoption(
        "--cluster-like",
        action="store_true",
        help="plan all datasets like the dirty one: no broadcasts, and even small hot keys split",
    )


def pytest_report_header(config):
    return f"datasets: {', '.join(_get_dataset_names(config))}"


def pytest_generate_tests(metafunc):
    if "dataset_name" in metafunc.fixturenames:
        metafunc.parametrize("dataset_name", _get_dataset_names(metafunc.config))


def pytest_collection_modifyitems(items):
    """Let the other tests run while the queries do, except those that would disturb them."""
    items.sort(
        key=lambda item: ("idle" in item.fixturenames, "result" in item.fixturenames)
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "3",
        # A zone with daylight saving time, to show that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(request, spark, tmp_path_factory):
    def folder(name):
        if name == "dirty":
            return write_dirty_tables(tmp_path_factory.mktemp(name))
        return Path(os.environ["TEST_DATA_DIR"], name)

    return {name: Dataset(folder(name)) for name in _get_dataset_names(request.config)}


@pytest.fixture
def dataset(datasets, dataset_name):
    return datasets[dataset_name]


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, spark, datasets):
    """One background run for each query and dataset that a selected test asks for."""
    cluster = create_cluster_like_session(spark)
    everywhere = request.config.getoption("--cluster-like")

    def run(query, dataset_name):
        session = cluster if everywhere or dataset_name == "dirty" else spark
        session.sparkContext.setJobDescription(f"{query.__name__} on {dataset_name}")
        return Result.of(query(session, str(datasets[dataset_name].folder)))

    marked = [
        item for item in request.session.items if item.get_closest_marker("query")
    ]
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {key: pool.submit(run, *key) for key in dict.fromkeys(map(_run_key, marked))}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def idle(query_runs):
    """For a test that needs the cluster to itself."""
    wait(query_runs.values())


@pytest.fixture
def result(request, query_runs, dataset_name):
    return query_runs[_run_key(request.node)].result()


@pytest.fixture(scope="session")
def clinic(spark):
    """Three diseases and five drugs, of which the first two interact in both directions."""
    diseases = {0: "Dis1", 1: "Dis2", 7: "Dis3"}
    drugs = {2: "Dr1", 3: "Dr2", 4: "Dr3", 5: "Dr4", 6: "Dr5"}
    treatments = {0: [2, 4, 5], 1: [3, 4, 6], 7: [6]}
    graph = Graph.from_rows(
        spark,
        [(vertex, DISEASE, code) for vertex, code in diseases.items()]
        + [(vertex, DRUG, code) for vertex, code in drugs.items()],
        [
            (disease, drug, TREATS)
            for disease, listed in treatments.items()
            for drug in listed
        ]
        + [(2, 3, INTERACTS), (3, 2, INTERACTS)],
    )
    return graph.materialized()


def _get_dataset_names(config):
    """Without TEST_DATA_DIR, there are only the tables that the tests build."""
    return (
        config.getoption("--datasets").split(",")
        if "TEST_DATA_DIR" in os.environ
        else ["dirty"]
    )


def _run_key(item):
    return (
        item.get_closest_marker("query").args[0],
        item.callspec.params["dataset_name"],
    )
