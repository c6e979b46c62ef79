"""Shared fixtures: a session-scoped SparkSession and factories for small test DataFrames."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

import pytest
from hypothesis import HealthCheck, settings

from salesmart.model import SCHEMAS
from salesmart.session import build_session
from salesmart.sources.inputs import create_literal_table
from salesmart.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_tables
from tests.support import build_arrow_table

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(folder / "scratch"),
            "spark.local.dir": str(folder / "local"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={folder}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a schema and row tuples."""
    return lambda schema, *rows: create_literal_table(spark, rows, schema)


@pytest.fixture(scope="session")
def table(spark):
    """Build a named input table from dicts; missing columns default to null."""
    return lambda name, *rows: spark.createDataFrame(
        build_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def shuffled(spark, configure):
    """Run an action with auto-broadcast disabled; return its result and shuffle bytes written."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in Path(spark.conf.get("spark.local.dir")).glob(
            "blockmgr-*/*/shuffle_*.data"
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def poll_shuffle_files(done: Event) -> dict[Path, int]:
        """Poll file sizes, since Spark may delete one job's shuffle files while the next runs."""
        sizes = {}
        while not done.wait(0.1):
            sizes |= get_shuffle_file_sizes()
        return sizes | get_shuffle_file_sizes()

    def measure_shuffle(action):
        existing_files = get_shuffle_file_sizes()
        done = Event()
        with ThreadPoolExecutor(1) as pool:
            sizes_future = pool.submit(poll_shuffle_files, done)
            try:
                result = action()
            finally:
                done.set()
        shuffle_bytes = sum(
            size
            for file, size in sizes_future.result().items()
            if file not in existing_files
        )
        assert shuffle_bytes > 0, "No shuffle files were found"
        return result, shuffle_bytes

    return measure_shuffle


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    """Return a folder of small input tables with as much dirty data as their constraints allow."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
