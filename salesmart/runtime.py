"""Spark runtime helpers: shared scratch storage, lineage truncation and concurrent actions."""

import functools
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.folders import get_fs_and_path

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# A row can contain a multi-megabyte geometry, so Parquet must check page and row group sizes
# more often than every 10,000 rows.
_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "100",
}
# A city's geometry repeats for each of its resellers. A large dictionary page stores it only once.
_GEOMETRY_PARQUET_OPTIONS = {"parquet.dictionary.page.size": str(64 << 20)}

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_scope")
_codec_options: ContextVar[dict[str, str]] = ContextVar("codec_options")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="salesmart-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    root = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        root = Path(_get_local_scratch_dir().name).as_uri()
    return f"{root.rstrip('/')}/salesmart/{purpose}-{uuid.uuid4().hex}"


def _delete_scratch_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scoped scratch directories created within the block when it exits.

    Any results needed later must be written elsewhere by then. Nothing else is deleted.
    """
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scratch_dirs:
            _delete_scratch_dir(spark, path)


@contextmanager
def parquet_codec(codec: str) -> Iterator[None]:
    """Set the compression codec for Parquet files written within the block."""
    token = _codec_options.set({"compression": codec})
    try:
        yield
    finally:
        _codec_options.reset(token)


def get_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet write options for ``df``, detecting geometry columns by ``srid`` metadata."""
    has_geometry = any("srid" in field.metadata for field in df.schema)
    return (
        _PARQUET_OPTIONS
        | (_GEOMETRY_PARQUET_OPTIONS if has_geometry else {})
        | _codec_options.get({})
    )


def new_scoped_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch path that is deleted when the enclosing ``scratch_scope`` exits."""
    path = new_scratch_path(spark, purpose)
    _scoped_scratch_dirs.get([]).append(path)
    return path


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to shared scratch storage and return a DataFrame that reads it back.

    The result survives executor loss, keeps generated IDs stable, and gives the optimizer accurate
    size statistics. ``partition_by`` columns move to the end of the schema and allow partition
    pruning.
    """
    path = new_scoped_scratch_path(df.sparkSession, purpose)
    df.write.options(**get_parquet_options(df)).partitionBy(*partition_by).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        _delete_scratch_dir(df.sparkSession, _materialized_paths.pop(df))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    with scratch_scope(spark):
        result = materialize(compute(), purpose)
        _scoped_scratch_dirs.get().remove(_materialized_paths[result])
    _scoped_scratch_dirs.get([]).append(_materialized_paths[result])
    return result


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Repartition to this number explicitly before a step that multiplies rows: adaptive query
    execution sizes partitions by their input and would otherwise run the step in very few tasks.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
