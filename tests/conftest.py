import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import write_tables
from tillwise.folders import Folder
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillwise tests",
        **{
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Write rows to a source directory: `tables(shop_info=[...], user_pay=[...])`. Other tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("source"), **rows)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Make the next write to a versioned table fail after its data files are written, just before the commit."""
    original_write_note = Folder.write_note

    def inject_failure(table: str) -> None:
        def fail_once(folder: Folder, name: str, text: str = ""):
            if folder.path.endswith(f"/{table}/_commits"):
                monkeypatch.setattr(Folder, "write_note", original_write_note)
                raise ConnectionError("stopped for the test")
            return original_write_note(folder, name, text)

        monkeypatch.setattr(Folder, "write_note", fail_once)

    return inject_failure
