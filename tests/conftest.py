import os
from pathlib import Path

import pytest

from crewledger import Warehouse, build_session
from tests.support import TABLES, make_df, set_codegen


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which are faster with low parallelism and only the C1 JIT compiler.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    set_codegen(session, False)
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    """Build warehouses from lists of rows; omitted tables are empty. All calls in a test share an output directory."""

    def make_warehouse(**rows_by_table):
        inputs = {
            name: make_df(spark, table, rows_by_table.get(name, []))
            for name, table in TABLES.items()
        }
        return Warehouse(spark, inputs, tmp_path / "warehouse")

    return make_warehouse


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)
