import os
import uuid
from pathlib import Path

import pytest

from filmloom import workspace
from filmloom.operators.skew import HOT_KEY_SETTING
from filmloom.session import build_session
from filmloom.sinks.database import Database
from filmloom.sinks.warehouse import Warehouse
from tests import awkward
from tests.support import settings, write_tables

# Tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["warehouse", "database"])
def target(request, spark, warehouse):
    if request.param == "warehouse":
        return warehouse
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=1
    )


@pytest.fixture
def shared_entries(spark, tmp_path_factory, monkeypatch):
    """Return a callable listing test staging folders and session checkpoints, isolated from other runs."""
    workspace.materialize(spark.range(1))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    staging_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(staging_dir))
    return lambda: {*staging_dir.iterdir(), *checkpoint_dir.iterdir()}


@pytest.fixture
def as_if_huge(spark):
    """Force the large-input code paths: key salting, shuffle joins and no partition coalescing."""
    overrides = {
        HOT_KEY_SETTING: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield
