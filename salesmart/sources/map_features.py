"""Read map relations from JSON Lines, one relation with its tags, members and points per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmart.model import SCHEMAS
from salesmart.runtime import run_concurrently, materialize
from salesmart.sources.folders import literal
from salesmart.sources.warehouse import Warehouse

_CORRUPT_RECORD_COLUMN = "_broken"


def read_map_features(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the input once and return the typed relations and the corrupt records."""
    raw_df = spark.read.json(
        literal(path),
        schema=f"{SCHEMAS['map_relations']}, {_CORRUPT_RECORD_COLUMN} string",
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    parsed_df = materialize(
        raw_df.withColumn("_file", col("_metadata.file_path")), "documents"
    )
    is_corrupt = col(_CORRUPT_RECORD_COLUMN).isNotNull()
    corrupt_df = parsed_df.where(is_corrupt).selectExpr(
        "_file AS file_path", f"{_CORRUPT_RECORD_COLUMN} AS contents"
    )
    return (
        parsed_df.where(~is_corrupt).drop(_CORRUPT_RECORD_COLUMN, "_file"),
        corrupt_df,
    )


def import_map_features(warehouse: Warehouse, path: str) -> DataFrame:
    """Write relations to ``MapFeatures`` and corrupt records to ``MapFeaturesQuarantine``."""
    features_df, corrupt_df = read_map_features(warehouse.spark, path)
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse["MapFeatures"].replace(features_df),
        lambda: warehouse["MapFeaturesQuarantine"].replace(corrupt_df),
    )
    return stored_df
