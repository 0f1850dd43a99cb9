import os
from pathlib import Path

import pytest

from touchback.session import build_session


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session(
        master="local[8]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": str(warehouse), "spark.driver.memory": "8g"},
    )
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def roots():
    base = data_root()
    found = {name: str(base / name) for name in ("sf0.001", "sf0.01") if (base / name).exists()}
    odd = base / "odd"
    if odd.exists():
        found["odd"] = str(odd)
    return found
