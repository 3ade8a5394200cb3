from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from loadwright.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Tests run many queries on small inputs, so query setup dominates the runtime.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def as_if_large(configure):
    """Make the library and Spark treat every table as too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(params=["small", "large"])
def small_and_large(request):
    """Run a test twice to cover both the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
