import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from spendscope.session import create_spark_session
from spendscope.sources.store import TableStore
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_plan_scales, inspecting_stored_plans, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    with create_spark_session("local[*]", local_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample dataset of 20,000 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to small edge-case tables with nulls, duplicates, ties, cycles and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    """Map the ``query`` of each selected test in the module to its result on the sample data."""
    return run_queries_concurrently(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    """Like `sample_results`, but on the edge-case tables with automatic broadcast joins disabled.

    A query fails if any intermediate table it stores has a plan that does not scale.
    """
    with settings(spark, NO_BROADCAST_CONF), inspecting_stored_plans(
        assert_plan_scales
    ):
        return run_queries_concurrently(request, spark, awkward_dir)


def run_queries_concurrently(request, spark, data_dir):
    """Run queries in a thread pool, as each uses only one core. Futures capture any exceptions."""

    def run_query(query):
        result = query(spark, data_dir)
        result.collect()
        return result

    with ThreadPoolExecutor(5) as pool:
        return {
            item.callspec.params["query"]: pool.submit(
                run_query, item.callspec.params["query"]
            )
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        }


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcasts so that joins are planned as they would be for large tables."""
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small tables keep multiple shuffle partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
