"""Measure the overlap between two shapes of one place, such as its boundary and its postal areas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    explode,
    least,
    lit,
    try_divide,
    when,
)

from salesmart.geo.dissolve import dissolve_polygons
from salesmart.operators.rows import union_by_name
from salesmart.operators.sieve import split_by_keys
from salesmart.runtime import materialize


def compare_shapes(
    boundary_df: DataFrame, postal_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return both shapes' areas and their intersection area per key with a ``ring`` in both tables.

    ``agreement`` is the intersection over union (IoU), which is 1 for identical shapes. The
    intersection area is the sum of both areas minus their union, so one overlay yields all metrics.
    """
    sources = {"boundary": boundary_df, "postal": postal_df}
    rings_df = union_by_name(
        df.select(*keys, "ring", lit(name).alias("source"))
        for name, df in sources.items()
    )
    rings_df = materialize(rings_df.dropna(subset=list(keys)), "rings")
    source_counts_df = rings_df.groupBy(*keys).agg(
        countDistinct("source").alias("sources")
    )
    # Prefilter the rings without a shuffle. False-positive keys lack a layer and are dropped below.
    candidates_df, _ = split_by_keys(
        rings_df, source_counts_df.where("sources = 2").select(*keys)
    )
    layers_df = candidates_df.withColumn(
        "layer", explode(array("source", lit("union")))
    )

    def get_layer_area(layer: str) -> Column:
        return F.max(when(col("layer") == layer, col("shape_area")))

    # Intersection points are rounded, which can push the overlap slightly out of range, so clamp it.
    raw_overlap = (
        get_layer_area("boundary") + get_layer_area("postal") - get_layer_area("union")
    )
    max_overlap = least(*map(get_layer_area, (*sources, "union")))
    overlap = (
        when(raw_overlap < 0, 0.0)
        .when(raw_overlap > max_overlap, max_overlap)
        .otherwise(raw_overlap)
    )
    return (
        dissolve_polygons(layers_df, [*keys, "layer"])
        .groupBy(*keys)
        .agg(
            get_layer_area("boundary").alias("boundary_area"),
            get_layer_area("postal").alias("postal_area"),
            overlap.alias("shared_area"),
            try_divide(overlap, get_layer_area("union")).alias("agreement"),
            count("*").alias("_layers"),
        )
        .where(col("_layers") == len(sources) + 1)
        .drop("_layers")
    )
