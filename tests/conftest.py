"""Shared fixtures for the Spark session, test datasets and fault injection."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pytest

from fundtally import files
from fundtally.cli import get_query_catalog
from fundtally.files import Files
from fundtally.session import build_session
from tests.odd_book import write_edge_case_dataset
from tests.tables import collect_dicts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "8g",
        # The tests run thousands of tiny stages, all too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def run_query(spark):
    """Return a function that collects a query's rows for a data folder, cached for the test session."""
    return cache(lambda query, folder: collect_dicts(query(spark, folder)))


@pytest.fixture(scope="session")
def run_ahead(request, run_query):
    """Return a function that concurrently precomputes the queries whose names appear in the selected test names."""
    test_names = [
        test.name for test in request.session.items if "result_of" in test.fixturenames
    ]

    @cache
    def warm_cache(folder):
        with ThreadPoolExecutor(5) as pool:
            for name, query in get_query_catalog().items():
                if any(name in test_name for test_name in test_names):
                    pool.submit(run_query, query, folder)

    return warm_cache


@pytest.fixture
def result_of(run_query, run_ahead, data_dir):
    """Return a function that gets a query's rows for `data_dir`. A failed precomputation is rerun and raises here."""
    run_ahead(data_dir)
    return lambda query: run_query(query, data_dir)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def final_plan(capsys, settings):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def in_a_new_process(spark, monkeypatch):
    """Simulate a process restart by resetting the package's set of created folders and dropping its catalog tables."""

    def restart():
        monkeypatch.setattr(files, "_own_folders", set())
        for table in spark.sql("SHOW TABLES LIKE 'fundtally_*'").collect():
            spark.sql(f"DROP TABLE {table.tableName}")

    return restart


@pytest.fixture
def stopped_before_sealing(monkeypatch):
    """Inject and expect a failure between writing and committing an output version whose path contains a substring."""
    original_touch = Files.touch

    @contextmanager
    def fail_before_commit(path_substring):
        def touch_or_fail(fs, path):
            if path_substring in path:
                raise InterruptedError("stopped by the test")
            original_touch(fs, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Files, "touch", touch_or_fail)
            yield

    return fail_before_commit
