"""Ingest delivered files into the warehouse's string-typed landing tables and defects log."""

import functools
import logging
import posixpath
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from salesmart.functions.columns import count_or_zero, sum_money
from salesmart.functions.parsing import amount
from salesmart.model import SALES_COLUMNS, FILE_STEMS
from salesmart.runtime import run_concurrently, new_scoped_scratch_path
from salesmart.sources import folders
from salesmart.sources.delimited import (
    FILE_KEY_COLUMNS,
    CSV_SUFFIX,
    DelimitedFiles,
    read_lines,
    table_name_from_file,
)
from salesmart.sources.folders import FileInfo
from salesmart.sources.inputs import create_literal_table
from salesmart.sources.warehouse import Table, Warehouse

DEFECTS_TABLE = "defects"
LANDED_SALES_TABLE = "LandedSales"
SALES_DELIVERIES_TABLE = "SalesDeliveries"
SALES_FILE_NAME = FILE_STEMS["reseller_sales"] + CSV_SUFFIX
# Scan groups are capped by file count and approximate size, and materialized separately.
FILES_PER_GROUP = 1000
BYTES_PER_GROUP = 64 << 30

log = logging.getLogger(__name__)


def files_in(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List the files directly in ``folder`` that have a ``.csv`` extension (case-sensitive)."""
    return [
        file
        for file in folders.list_files(spark, folder)
        if file.name.endswith(CSV_SUFFIX)
    ]


def delivered_files(
    spark: SparkSession, root: str, name: str = "*" + CSV_SUFFIX
) -> list[FileInfo]:
    """List the files matching ``name`` directly in each delivery folder under ``root``."""
    return [
        f for f in folders.list_files(spark, root, depth=1) if fnmatchcase(f.name, name)
    ]


def _group_files_by_size(files: Sequence[FileInfo]) -> Iterator[list[FileInfo]]:
    group, group_bytes = [], 0
    for file in files:
        if len(group) >= FILES_PER_GROUP or group_bytes >= BYTES_PER_GROUP:
            yield group
            group, group_bytes = [], 0
        group.append(file)
        group_bytes += file.size
    yield group


def _resolve_readable_paths(
    spark: SparkSession, files: Sequence[FileInfo]
) -> dict[FileInfo, str]:
    """Map each file to a path Spark can read, making a numbered scratch copy where necessary."""
    paths = {}
    scratch_dir = new_scoped_scratch_path(spark, "renamed-files")
    for index, file in enumerate(files):
        path = (
            file.path
            if folders.is_readable_in_place(file)
            else f"{scratch_dir}/{index}{CSV_SUFFIX}"
        )
        try:
            if path != file.path:
                folders.copy_file(spark, file.path, path)
            paths[file] = path
        except Py4JJavaError as error:
            log.warning(
                "Skipping %s, which cannot be copied: %s",
                file.path,
                error.java_exception,
            )
    return paths


def _read_lines(spark: SparkSession, paths: dict[FileInfo, str]) -> DataFrame:
    lines_df = read_lines(
        spark, [path for file, path in paths.items() if path == file.path]
    )
    copied_files = {path: file for file, path in paths.items() if path != file.path}
    if not copied_files:
        return lines_df
    name_mapping = [
        (posixpath.basename(path), f.folder, f.name) for path, f in copied_files.items()
    ]
    name_mapping = create_literal_table(
        spark, name_mapping, "copy string, folder string, file_name string"
    )
    copied_df = (
        read_lines(spark, list(copied_files))
        .drop("folder")
        .withColumnRenamed("file_name", "copy")
    )
    return lines_df.unionByName(
        copied_df.join(broadcast(name_mapping), "copy").drop("copy")
    )


def scan_files(
    spark: SparkSession,
    files: Sequence[FileInfo],
    delimiter: str,
    multiline: bool = False,
) -> tuple[DelimitedFiles, set[FileInfo]]:
    """Scan files regardless of their names, returning the result and the set of unreadable files.

    If a Spark error names a file, only that file's group is retried, with the file excluded. Any
    other error is re-raised.
    """

    def scan_group(group: list[FileInfo]) -> tuple[DelimitedFiles, set[FileInfo]]:
        paths = _resolve_readable_paths(spark, group)
        while True:
            try:
                scanned = DelimitedFiles.scan(
                    _read_lines(spark, paths), delimiter, multiline
                )
                return scanned, set(group) - set(paths)
            except (Py4JJavaError, PySparkException) as error:
                message = unquote(str(error))
                unreadable_files = {
                    file
                    for file, path in paths.items()
                    if urlparse(path).path in message
                }
                if not unreadable_files:
                    raise
                log.warning(
                    "Skipping unreadable files: %s",
                    sorted(file.path for file in unreadable_files),
                )
                paths = {
                    file: path
                    for file, path in paths.items()
                    if file not in unreadable_files
                }

    scans, failed_by_group = zip(
        *run_concurrently(
            spark,
            *(functools.partial(scan_group, g) for g in _group_files_by_size(files)),
        )
    )
    return DelimitedFiles.together(scans), set().union(*failed_by_group)


def log_defects(
    table: Table, scanned: DelimitedFiles, label: str | None = None
) -> DataFrame:
    """Append the scan's defects to the log, creating it if needed, and return the full log."""
    max_id = table.read().agg(F.max("id")).first()[0] if table.exists() else None
    return table.append(scanned.defects(max_id or 0).drop("folder"), label)


def land_sales(
    warehouse: Warehouse, scanned: DelimitedFiles, label: str | None = None
) -> DataFrame:
    """Append sales files to the landed sales table, log their defects, and return the table.

    Fields map to the ten sales columns by position, and each row records its delivery ``folder``.
    The defects log has no delivery column, so defect counts per delivery are stored separately.
    """
    sales_df = scanned.rows(SALES_COLUMNS, "folder")
    defect_counts_df = scanned.files.where("readable").select("folder", "defect_rows")
    landed_df, *_ = run_concurrently(
        warehouse.spark,
        functools.partial(append_table, warehouse[LANDED_SALES_TABLE], sales_df, label),
        functools.partial(log_defects, warehouse[DEFECTS_TABLE], scanned, label),
        functools.partial(
            warehouse[SALES_DELIVERIES_TABLE].append, defect_counts_df, label
        ),
    )
    return landed_df


def summarize_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return counts and total sales for each delivery with rows or defects from ``land_sales``."""
    summary_schema = "folder string, loaded_rows bigint, defect_rows bigint, total_sales decimal(19,4)"
    if not warehouse[SALES_DELIVERIES_TABLE].exists():
        return create_literal_table(warehouse.spark, [], summary_schema)
    sales_df = warehouse[LANDED_SALES_TABLE].read().withColumn("loaded", lit(True))
    defect_counts_df = (
        warehouse[SALES_DELIVERIES_TABLE].read().where(col("defect_rows") > 0)
    )
    return (
        sales_df.unionByName(defect_counts_df, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            count("loaded").alias("loaded_rows"),
            count_or_zero(F.sum("defect_rows")).alias("defect_rows"),
            sum_money(amount("sales_amount")).alias("total_sales"),
        )
    )


def append_table(table: Table, rows: DataFrame, label: str | None = None) -> DataFrame:
    """Append rows by position, padding missing columns with nulls. Create the table if needed."""
    if not table.exists():
        return table.append(rows, label)
    fields = table.read().schema.fields
    if len(rows.columns) > len(fields):
        raise ValueError(
            f"{len(rows.columns)} columns do not fit the {len(fields)} of {table.path}"
        )
    values = [rows[i] for i in range(len(rows.columns))]
    values += [lit(None)] * (len(fields) - len(values))
    aligned_columns = (
        value.cast(field.dataType).alias(field.name)
        for value, field in zip(values, fields)
    )
    return table.append(rows.select(*aligned_columns), label)


def import_files(
    warehouse: Warehouse,
    files: Sequence[FileInfo],
    delimiter: str,
    label: str | None = None,
    multiline: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Append each file to the table named by its stem, log defects, and return a per-file report.

    A new table takes its columns from its first header in folder order. Writes are atomic per
    table. Re-importing appends the rows again unless the same ``label`` is used. With
    ``overwrite``, tables that have input files are replaced; the defects log is always append-only.

    A file's ``status`` is ``loaded``, ``no_header``, ``too_wide`` (more columns than its table), or
    ``failed`` if it cannot be read as UTF-8 or its name collides with the defects log.
    """
    spark = warehouse.spark
    reserved_files = {file for file in files if file.name == DEFECTS_TABLE + CSV_SUFFIX}
    loadable_files = [file for file in files if file not in reserved_files]
    scanned, failed_files = scan_files(spark, loadable_files, delimiter, multiline)

    def load_table(file_name: str, header: list[str]) -> int:
        table = warehouse[file_name.removesuffix(CSV_SUFFIX)]
        columns = table.read().columns if table.exists() and not overwrite else header
        write = table.replace if overwrite else table.append
        write(scanned.where(col("file_name") == file_name).rows(columns), label)
        return len(columns)

    headers = scanned.first_headers()
    _, *widths = run_concurrently(
        spark,
        functools.partial(log_defects, warehouse[DEFECTS_TABLE], scanned, label),
        *(
            functools.partial(load_table, name, header)
            for name, header in headers.items()
        ),
    )
    table_widths = dict(zip(headers, widths))
    manifest_df = create_literal_table(
        spark,
        [
            (
                f.folder,
                f.name,
                f in failed_files or f in reserved_files,
                table_widths.get(f.name),
            )
            for f in files
        ],
        "folder string, file_name string, failed boolean, table_width int",
    )
    return _build_import_report(
        manifest_df.join(scanned.files, FILE_KEY_COLUMNS, "left")
    )


def _build_import_report(files: DataFrame) -> DataFrame:
    status = (
        when(col("failed") | ~col("readable"), "failed")
        .when(col("width").isNull(), "no_header")
        .when(col("width") > col("table_width"), "too_wide")
        .otherwise("loaded")
    )
    return files.select(
        *FILE_KEY_COLUMNS,
        table_name_from_file("file_name").alias("table_name"),
        status.alias("status"),
        count_or_zero(when(status == "loaded", col("good_rows"))).alias("loaded_rows"),
        count_or_zero(when(col("readable"), col("defect_rows"))).alias("defect_rows"),
    )
