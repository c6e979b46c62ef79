"""Helpers for reading file streams and running queries over all available data."""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from salesmart.model import SCHEMAS
from salesmart.runtime import scratch_scope
from salesmart.sources import folders
from salesmart.sources.inputs import Inputs, rename_to_input_columns
from salesmart.sources.warehouse import Warehouse

# Split a file backlog into this many batches, so that a failure loses only part of the progress.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

# By default Spark ignores new files that are a week older than the newest file it has seen. Late
# deliveries keep their original modification time when moved into place, so they could be skipped.
_MAX_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataStreamReader:
    """Build a stream reader with an explicit schema that reads every new file regardless of age.

    A path containing a wildcard character makes Spark re-read the other files in its batch.
    Callers check ``folders.has_wildcard_names`` to avoid this.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch)


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    handler: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its commit label."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch_df, f"{stream_name}.{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", warehouse.checkpoint_folder(stream_name))


def run_available_now(writer: DataStreamWriter) -> None:
    """Start or resume a streaming query, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def read_table_stream(inputs: Inputs, table_name: str) -> DataFrame:
    """Stream an input table's files in place, including files added later."""
    spark = inputs.spark

    def read_parquet_stream(schema: str, folder: str, file_glob: str) -> DataFrame:
        pattern = f"{folders.literal(folder)}/{file_glob}"
        file_count = max(folders.count_glob_matches(spark, pattern), 1)
        files_per_batch = min(
            math.ceil(file_count / BACKLOG_BATCHES), MAX_FILES_PER_BATCH
        )
        has_wildcards = folders.has_wildcard_names(spark, folder)
        return build_file_stream_reader(
            spark, schema, 1 if has_wildcards else files_per_batch
        ).parquet(pattern)

    if inputs.is_imported(table_name):
        table = inputs.imported(table_name)
        commit_folders = ",".join(
            posixpath.basename(commit.path) for commit in table.current_commits()
        )
        file_glob = f"{{{commit_folders}}}/{folders.DATA_FILE_GLOB}"
        return rename_to_input_columns(
            table_name,
            read_parquet_stream(table.read().schema.toDDL(), table.path, file_glob),
        )
    if folders.is_folder(spark, inputs.path(table_name)):
        return read_parquet_stream(
            SCHEMAS[table_name], inputs.path(table_name), folders.DATA_FILE_GLOB
        )
    # A file stream can only read a single file through a glob pattern.
    return read_parquet_stream(
        SCHEMAS[table_name],
        inputs.folder,
        f"{{{posixpath.basename(inputs.path(table_name))}}}",
    )
