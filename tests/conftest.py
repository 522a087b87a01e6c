import contextlib
import os

import pytest

from starmart.runtime.session import build_session
from starmart.schemas import CATALOG_SCHEMA
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The tests run thousands of tiny jobs. These settings reduce per-job overhead without changing query plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("starmart-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    with contextlib.ExitStack() as stack:

        def override_conf(overrides):
            for name, value in overrides.items():
                stack.callback(spark.conf.set, name, spark.conf.get(name))
                spark.conf.set(name, value)

        yield override_conf


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins so that small tables behave like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return made_up.generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return made_up.write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def edge_catalog(spark):
    return made_up.make_df(spark, made_up.EDGE_CASE_CATALOG, CATALOG_SCHEMA)
