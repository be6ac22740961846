from __future__ import annotations

import os

import pytest

from gamerank.plans.skew import MIN_HOT_ROWS_SETTING
from gamerank.session import get_session, settings
from tests.awkward_data import write_edge_case_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "gamerank-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # The tests run thousands of tiny jobs, so minimize JIT, codegen and plan description overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths on small inputs by disabling auto-broadcast and lowering the hot-key threshold."""
    with settings(
        spark, {MIN_HOT_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def either_size(request):
    """Run a test twice: once with the default settings and once with `as_if_large`."""
    if request.param == "large plans":
        request.getfixturevalue("as_if_large")
