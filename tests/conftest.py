from __future__ import annotations

import os
from pathlib import Path

import pytest

from livetally.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    TABLE_SCHEMAS,
    new_session_with_settings,
    write_tables,
)

# Test inputs are tiny, so the JVM's optimising JIT compiler would only add overhead.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    }
    return build_session("livetally-tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session that forces the large-input code paths and uses a non-UTC time zone."""
    return new_session_with_settings(
        spark,
        {**LARGE_INPUT_SETTINGS, "spark.sql.session.timeZone": "America/New_York"},
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )
