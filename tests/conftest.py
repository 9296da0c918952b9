from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from reelmart.errors import PipelineError
from reelmart.plans.queries import refresh_warehouse
from reelmart.storage.table import Table
from reelmart.storage.warehouse import Warehouse
from tests.odd_rows import write_edge_case_inputs
from tests.support import get_fixture_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Reduce overhead, since the suite runs hundreds of tiny jobs.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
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
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd_inputs")
    write_edge_case_inputs(input_dir)
    return str(input_dir)


@pytest.fixture(params=["supplied", "odd"])
def any_inputs(request, odd_inputs):
    """Parametrize a test over the standard fixture tables and the edge-case tables."""
    return odd_inputs if request.param == "odd" else get_fixture_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_inputs, tmp_path_factory):
    """Return a warehouse built from the edge-case inputs. Tests must not modify its tables."""
    root = str(tmp_path_factory.mktemp("odd_warehouse"))
    refresh_warehouse(spark, odd_inputs, root)
    return Warehouse(spark, root)


@pytest.fixture
def failing_commit(monkeypatch):
    """Simulate a killed job by failing one table's commits after a given number have succeeded."""

    @contextmanager
    def inject_commit_failure(path_suffix: str, after: int = 0):
        original_commit = Table._commit
        commit_counter = count()

        def commit_or_fail(table: Table, *args) -> None:
            if table.path.endswith(path_suffix) and next(commit_counter) >= after:
                raise PipelineError("stopped on purpose")
            original_commit(table, *args)

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", commit_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture
def stop_at(failing_commit):
    """Like ``failing_commit``, but also assert that the job raises the injected error."""

    @contextmanager
    def expect_commit_failure(path_suffix: str, after: int = 0):
        with failing_commit(path_suffix, after), pytest.raises(
            Exception, match="stopped on purpose"
        ):
            yield

    return expect_commit_failure
