"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import pytest

from shoptrail.operators.skew import MAX_GROUP_ROWS_SETTING
from shoptrail.runtime import build_session
from tests import awkward_tables
from tests.support import get_data_dir_or_skip


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Use a time zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def limit_groups(spark):
    """Yield a function that lowers the hot key threshold, so small inputs exercise the skew-handling paths."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_SETTING, str(max_rows))
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir_or_skip("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})
