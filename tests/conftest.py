import uuid

import pytest
from pyspark.sql import SparkSession

from plumeworks.operators.slicing import HOT_KEY_ROWS_SETTING
from plumeworks.session import LAUNCH_SETTINGS
from plumeworks.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_records
from tests.support import write_snapshot

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a half-hour UTC offset and DST to expose time zone dependence."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "8g")
        # On small test data, the optimising JIT compiler costs more time than it saves.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config(map=LAUNCH_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Create a session that simulates large data by splitting hot keys and disabling auto-broadcast."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_records(seed=1)
    )


@pytest.fixture(scope="session")
def hot_dir(tmp_path_factory):
    """Write an edge-case snapshot with a hot key in each feed but no bulk duplicate rows."""
    return write_snapshot(
        tmp_path_factory.mktemp("hot"), generate_edge_case_records(seed=2, flood=False)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
