import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Spread even tiny tables over several tasks, and check that results don't depend on the session time zone.
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        name: rows if name.startswith("model_") else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def override_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def leftovers(spark):
    """Return a function listing checkpoints, tree ensembles and tables the test left in the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def list_intermediate_dirs() -> set[Path]:
        tables = (marker.parent for marker in checkpoint_dir.glob("*/_SUCCESS"))
        return {
            *checkpoint_dir.glob("*/rdd-*"),
            *checkpoint_dir.glob("ensemble-*"),
            *tables,
        }

    initial_dirs = list_intermediate_dirs()
    return lambda: list_intermediate_dirs() - initial_dirs


@pytest.fixture
def stop_at_write(monkeypatch):
    """Fail the next Parquet write to a path with a given suffix, and record the paths written successfully."""
    original_write = DataFrameWriter.parquet
    suffixes = []
    written_paths = []

    def patched_write(writer, path, *args, **kwargs):
        if suffixes and path.endswith(suffixes[0]):
            raise InterruptedError(f"Stopped before {suffixes.pop()}")
        original_write(writer, path, *args, **kwargs)
        written_paths.append(path)

    def inject_failure(suffix):
        suffixes.append(suffix)
        return written_paths

    monkeypatch.setattr(DataFrameWriter, "parquet", patched_write)
    return inject_failure
