"""Publish warehouse tables to a Spark catalog schema so they can be queried with SQL."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from salesmart.functions.columns import column, quote_identifier
from salesmart.operators.rows import union_by_name
from salesmart.sources.folders import qualify_path
from salesmart.sources.warehouse import Warehouse

DEFAULT_SCHEMA = "salesmart"


def resolve_schema_name(output_dir: str | None, base_name: str = DEFAULT_SCHEMA) -> str:
    """Return the schema name, with a unique suffix for scratch runs to protect real tables."""
    return base_name if output_dir else f"{base_name}_{uuid.uuid4().hex[:12]}"


def publish_tables(
    warehouse: Warehouse, schema: str, table_names: Iterable[str] | None = None
) -> None:
    """Register the current version of warehouse tables in a schema, creating it if needed.

    No data is copied unless a table has appended commits that must be compacted first.
    """
    warehouse.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION :folder",
        args={"folder": qualify_path(warehouse.spark, f"{warehouse.folder}/_schema")},
    )
    for name in warehouse.table_names() if table_names is None else table_names:
        table = warehouse[name]
        df = (
            table.replace(table.read())
            if len(table.current_commits()) > 1
            else table.read()
        )
        register_table(
            warehouse.spark, schema, name, table.current_commits()[0].path, df.schema
        )


def register_table(
    spark: SparkSession, schema: str, name: str, location: str, table_schema: StructType
) -> None:
    """Register existing Parquet data as an external table.

    Re-registering an external table deletes no data. A managed table is never replaced.
    """
    qualified_name = f"{quote_identifier(schema)}.{quote_identifier(name)}"
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} exists and was not published from a warehouse"
            )
        spark.sql(f"DROP TABLE {qualified_name}")
    # The catalog would resolve a relative path against its own directory.
    location = qualify_path(spark, location)
    # It also lowercases table names, so store the original case in the description.
    spark.catalog.createTable(
        qualified_name, location, "parquet", table_schema, description=name
    )


def scan_table(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Read a full table from a catalog schema."""
    return spark.table(f"{quote_identifier(schema)}.{quote_identifier(name)}")


def schema_tables(spark: SparkSession, schema: str) -> dict[str, DataFrame]:
    """Return all non-temporary tables in a schema, keyed by their published names."""
    tables = {}
    for entry in spark.catalog.listTables(quote_identifier(schema)):
        if not entry.isTemporary:
            is_published = (entry.description or "").lower() == entry.name.lower()
            name = entry.description if is_published else entry.name
            tables[name] = scan_table(spark, schema, entry.name)
    return tables


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, row count and non-null count for each column of each table."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(column_name).alias("column_name"),
                lit(position).alias("column_position"),
                count("*").alias("row_count"),
                count(column(column_name)).alias("filled_count"),
            )
            for position, column_name in enumerate(df.columns, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_by_name(describe_table(name, df) for name, df in tables.items())
