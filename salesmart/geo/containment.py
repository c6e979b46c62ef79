"""Point-in-polygon joins between address points and administrative boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, expr, forall

from salesmart.functions.addresses import get_tag
from salesmart.functions.columns import count_or_zero, fingerprint
from salesmart.geo import grid
from salesmart.geo.regions import Regions
from salesmart.geo.rings import is_administrative, extract_outer_rings
from salesmart.operators.joins import lookup
from salesmart.runtime import materialize


def join_points_to_regions(
    points_df: DataFrame, regions: Regions, *region_cols: str
) -> DataFrame:
    """Join each distinct point ``x``, ``y`` to the ``region_cols`` of every region it is in or on."""
    orientation = "(ex2 - ex1) * (y - ey1) - (ey2 - ey1) * (x - ex1)"
    on_edge = f"{orientation} = 0 AND x BETWEEN least(ex1, ex2) AND greatest(ex1, ex2)"
    ray_crosses = f"{orientation} > 0 AND y < ey2"
    return (
        regions.edges_level_with(points_df.distinct(), carry=region_cols)
        .groupBy(*points_df.columns, *region_cols, "region_id")
        .agg(
            expr(f"bool_or({on_edge}) OR count_if({ray_crosses}) % 2 = 1").alias(
                "inside"
            )
        )
        .where("inside")
        .select(*points_df.columns, *region_cols)
    )


def count_addresses_in_boundaries(
    relations_df: DataFrame, nodes_df: DataFrame
) -> DataFrame:
    """Count the address points in each administrative relation, and those whose city matches its name.

    Relations with identical outlines are tested once and share the result.
    """
    outline_hash = fingerprint(
        "members.member_type", "members.member_role", "members.points"
    )
    boundaries_df = relations_df.where(is_administrative()).select(
        "relation_id",
        get_tag("name").alias("boundary_name"),
        outline_hash.alias("outline"),
        "members",
    )
    rings_df = extract_outer_rings(boundaries_df)
    valid_rings_df = rings_df.where(
        forall("ring", lambda point: grid.is_valid_coordinate(point.lon, point.lat))
    )
    regions = Regions.index(
        valid_rings_df.select(
            "outline", grid.build_edges(col("ring")).alias("edges")
        ).distinct()
    )

    points_df = nodes_df.where(grid.is_valid_coordinate(col("lon"), col("lat"))).select(
        "node_id",
        get_tag("addr:city").alias("boundary_name"),
        grid.to_grid_units(col("lon")).alias("x"),
        grid.to_grid_units(col("lat")).alias("y"),
    )
    counts_by_name_df = (
        join_points_to_regions(points_df, regions, "outline")
        .groupBy("outline", "boundary_name")
        .agg(countDistinct("node_id").alias("nodes_named_alike"))
    )
    counts_by_name_df = materialize(counts_by_name_df, "addresses-inside")
    total_counts_df = counts_by_name_df.groupBy("outline").agg(
        F.sum("nodes_named_alike").alias("nodes_inside")
    )
    return (
        rings_df.select("relation_id", "boundary_name", "outline")
        .distinct()
        .transform(lookup, total_counts_df, "outline")
        .transform(lookup, counts_by_name_df, ["outline", "boundary_name"])
        .select(
            "relation_id",
            "boundary_name",
            count_or_zero("nodes_inside").alias("nodes_inside"),
            count_or_zero("nodes_named_alike").alias("nodes_named_alike"),
        )
    )
