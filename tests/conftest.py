"""Fixtures shared by all tests. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from tallyloom.session import build_session
from tallyloom.sources.files import Folder
from tallyloom.sources.warehouse import Warehouse
from tests.support import InputFolder, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_dir):
    return f"{tables_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(tables_dir):
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(tables_dir):
    return f"{tables_dir}/sf0.1"


@pytest.fixture(scope="session")
def rough_dir(medium_dir, tmp_path_factory):
    return write_dirty_copy(medium_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(params=["medium_dir", "rough_dir"])
def data_dir(request):
    """Parametrize over the original input tables and a dirty copy with many more nulls and duplicate rows."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def inputs(tmp_path):
    return InputFolder(tmp_path / "inputs")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes the next transaction crash after writing all its files but before committing."""
    original_create_text = Folder.create_text

    def fail_once(*_):
        monkeypatch.setattr(Folder, "create_text", original_create_text)
        raise InterruptedError("stopped before publishing")

    return lambda: monkeypatch.setattr(Folder, "create_text", fail_once)
