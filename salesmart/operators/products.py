"""Assign products to cost bands and build the cost band dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from salesmart.functions.bands import (
    BAND_LABELS,
    COST_BANDS,
    CostBand,
    get_band_label,
    get_band_id,
)
from salesmart.functions.columns import count_or_zero
from salesmart.functions.parsing import bare_cost


def add_band_labels(df: DataFrame, bands: Sequence[CostBand] = COST_BANDS) -> DataFrame:
    """Add the band name, price family and item class for each row's ``cost_break_id``."""
    return df.withColumns(
        {name: get_band_label("cost_break_id", name, bands) for name in BAND_LABELS}
    )


def build_cost_break_dimension(
    spark: SparkSession, bands: Sequence[CostBand] = COST_BANDS
) -> DataFrame:
    """Build the cost band dimension, with one row per band and its hierarchy labels."""
    band_ids = explode(lit([band.cost_break_id for band in bands]))
    return add_band_labels(
        spark.range(1, numPartitions=1).select(band_ids.alias("cost_break_id")), bands
    )


def add_cost_and_band(
    products: DataFrame, bands: Sequence[CostBand] = COST_BANDS
) -> DataFrame:
    """Add ``cost_value`` (the parsed standard cost) and the matching ``cost_break_id``."""
    with_cost = products.withColumn("cost_value", bare_cost("standard_cost"))
    return with_cost.withColumn("cost_break_id", get_band_id("cost_value", bands))


def assign_cost_break(
    products: DataFrame, bands: Sequence[CostBand] = COST_BANDS
) -> DataFrame:
    """Set or overwrite ``cost_break_id`` from the standard cost; null if the cost is unparseable."""
    return add_cost_and_band(products, bands).drop("cost_value")


def get_banded_products(products: DataFrame, *attributes: str) -> DataFrame:
    """Return each distinct product's key, ``attributes``, ``cost_value`` and ``cost_break_id``."""
    deduplicated = products.select(
        "product_key", "standard_cost", *attributes
    ).distinct()
    return add_cost_and_band(deduplicated).drop("standard_cost")


def summarize_band_occupancy(products: DataFrame) -> DataFrame:
    """Return every band with its product count and its minimum and maximum product cost."""
    band_stats = (
        get_banded_products(products)
        .groupBy(col("cost_break_id").alias("band"))
        .agg(
            count("*").alias("product_count"),
            F.min("cost_value").alias("lowest_cost"),
            F.max("cost_value").alias("highest_cost"),
        )
    )
    # Plain equality would push a null check down to the scan, parsing each cost once per band.
    return (
        build_cost_break_dimension(products.sparkSession)
        .join(band_stats, col("cost_break_id").eqNullSafe(col("band")), "left")
        .drop("band")
        .withColumn("product_count", count_or_zero("product_count"))
    )
