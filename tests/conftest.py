import os
from pathlib import Path

import pytest

from emberline.session import build_session
from emberline.sources.folder import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with a DST gap inside the sample data to expose time zone dependencies.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    return DataFolder(spark, str(tmp_path / "data"))
