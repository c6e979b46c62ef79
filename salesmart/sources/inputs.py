"""Read job input tables from a single directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.model import (
    GEO_COLUMNS,
    HEADERS,
    MASTER_TABLES,
    SCHEMAS,
    FILE_STEMS,
    MasterTable,
)
from salesmart.operators.cleaning import add_missing_columns, conform_columns
from salesmart.sources import folders
from salesmart.sources.warehouse import Table, Warehouse


class Inputs:
    """Reads input tables by name. Schemas are explicit, so opening a table triggers no Spark job.

    Each table is a Parquet file or directory named ``NAME.parquet``. If that is missing, landed
    tables fall back to the output of ``landing.import_files``, so jobs also run on imported files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        if self.is_imported(name):
            return rename_to_input_columns(name, self.imported(name).read())
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            folders.literal(self.path(name))
        )

    def masters(self) -> dict[MasterTable, DataFrame]:
        """Return the four master data tables referenced by sales lines."""
        return {master: self[master.table] for master in MASTER_TABLES}

    def path(self, name: str) -> str:
        """Return the Parquet path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def is_imported(self, name: str) -> bool:
        """Check if a table must be read from imported files because it has no Parquet input."""
        return name in FILE_STEMS and not folders.exists(self.spark, self.path(name))

    def imported(self, name: str) -> Table:
        """Return the warehouse table that holds the imported data for an input table."""
        table = Warehouse(self.spark, self.folder)[FILE_STEMS[name]]
        if not table.exists():
            raise FileNotFoundError(f"Found neither {self.path(name)} nor {table.path}")
        return table


def rename_to_input_columns(name: str, imported_df: DataFrame) -> DataFrame:
    """Conform imported data to the column names of its input table."""
    df = conform_columns(imported_df, HEADERS[name]).select(*HEADERS[name])
    return add_missing_columns(df, GEO_COLUMNS) if name == "resellers" else df


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of constants, such as labels, whose exact size the optimizer knows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
