"""Export tables as Parquet, JSON Lines and delimited text, and read the exports back.

An export is a directory of part files, so executors can write in parallel. It is first written to
a sibling staging directory and replaces the previous export only once complete. The previous
export is archived under ``_replaced``. A target containing any other files is rejected.
"""

import functools
import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StringType, StructType

from salesmart.functions.columns import sum_columns, column, count_or_zero
from salesmart.operators.rows import union_by_name
from salesmart.runtime import run_concurrently, get_parquet_options
from salesmart.sources.folders import exists, list_names, literal, move_path
from salesmart.sources.inputs import create_literal_table

FORMATS = ("parquet", "json", "csv")
# Codecs for JSON and CSV. Readers infer the codec from the file extension, e.g. ``part-0.json.gz``.
COMPRESSIONS = PLAIN, GZIP = "none", "gzip"
INCOMING, REPLACED = "_incoming", "_replaced"

# Escape quotes by doubling rather than with a backslash, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


@contextmanager
def _staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and move it to ``path`` if the block succeeds."""
    existing_names = list_names(spark, path)
    unexpected_names = [
        name for name in existing_names if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds more than an earlier export, such as {unexpected_names[0]}"
        )
    parent, name = posixpath.split(path.rstrip("/"))
    timestamped_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    staging_path = posixpath.join(parent, f"{INCOMING}-{timestamped_name}")
    yield staging_path
    if exists(spark, path):
        move_path(spark, path, posixpath.join(parent, REPLACED, timestamped_name))
    move_path(spark, staging_path, path)


def export_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet files, preserving column types."""
    with _staged_overwrite(df.sparkSession, path) as staging_path:
        df.write.options(**get_parquet_options(df)).parquet(staging_path)


def export_json(df: DataFrame, path: str, compression: str = PLAIN) -> None:
    """Write JSON Lines, keeping null fields and formatting dates as ISO strings."""
    with _staged_overwrite(df.sparkSession, path) as staging_path:
        df.write.json(staging_path, ignoreNullFields=False, compression=compression)


def export_csv(
    df: DataFrame, path: str, delimiter: str = ",", compression: str = PLAIN
) -> None:
    """Write delimited text with a header in every file, even for an empty table."""
    with _staged_overwrite(df.sparkSession, path) as staging_path:
        df.write.csv(
            staging_path, sep=delimiter, compression=compression, **_CSV_OPTIONS
        )


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    delimiter: str = ",",
) -> DataFrame:
    """Read an export with an explicit schema, failing on any mismatched record or header."""
    reader = spark.read.schema(schema).format(file_format).option("mode", "FAILFAST")
    if file_format == "csv":
        reader.options(
            sep=delimiter, multiLine=True, enforceSchema=False, **_CSV_OPTIONS
        )
    return reader.load(literal(path))


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    delimiter: str = ",",
    compression: str = PLAIN,
) -> None:
    """Write each table to ``parquet/NAME``, ``json/NAME`` and ``csv/NAME`` under ``folder``.

    ``compression`` applies to JSON and CSV, which are many times the table's size uncompressed.
    """
    writers = (
        export_parquet,
        functools.partial(export_json, compression=compression),
        functools.partial(export_csv, delimiter=delimiter, compression=compression),
    )
    run_concurrently(
        spark,
        *(
            functools.partial(write, df, f"{folder}/{file_format}/{name}")
            for name, df in tables.items()
            for file_format, write in zip(FORMATS, writers)
        ),
    )


def _row_metrics(schema: StructType) -> list[Column]:
    """Build per-row counts of null or empty values (``empty``) and characters (``chars``)."""
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    lengths = [coalesce(F.length(column(name)), lit(0)) for name in string_columns]
    empty_flags = [length == 0 for length in lengths]
    empty_flags += [
        column(name).isNull() for name in schema.names if name not in string_columns
    ]
    empty_count = sum_columns(flag.cast("int") for flag in empty_flags)
    return [empty_count.alias("empty"), sum_columns(lengths).alias("chars")]


def measure_exports(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    folder: str,
    delimiter: str = ",",
) -> DataFrame:
    """Count rows, columns, empty cells and characters in each export from ``export_tables``."""
    key_columns = ["table_name", "file_format"]
    exports = [
        (name, file_format, len(schemas[name]))
        for name in schemas
        for file_format in FORMATS
    ]

    def compute_row_metrics(name: str) -> DataFrame:
        dfs_by_format = {
            file_format: read_export(
                spark,
                f"{folder}/{file_format}/{name}",
                file_format,
                schemas[name],
                delimiter,
            )
            for file_format in FORMATS
        }
        metrics = _row_metrics(schemas[name])
        return union_by_name(
            df.select(
                lit(name).alias("table_name"),
                lit(file_format).alias("file_format"),
                *metrics,
            )
            for file_format, df in dfs_by_format.items()
        )

    totals_df = (
        union_by_name(map(compute_row_metrics, schemas))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("rows"),
            F.sum("empty").alias("empty"),
            F.sum("chars").alias("chars"),
        )
    )
    exports_df = create_literal_table(
        spark, exports, "table_name string, file_format string, column_count int"
    )
    return exports_df.join(totals_df, key_columns, "left").select(
        *key_columns,
        count_or_zero("rows").alias("row_count"),
        "column_count",
        count_or_zero("empty").alias("empty_cells"),
        count_or_zero("chars").alias("text_chars"),
    )
