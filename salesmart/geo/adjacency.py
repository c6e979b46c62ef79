"""Connected components of postal areas, linked by shared edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    countDistinct,
    explode,
    sort_array,
)

from salesmart.functions.addresses import get_tag
from salesmart.functions.columns import count_or_zero, fingerprint
from salesmart.geo import grid
from salesmart.geo.rings import extract_outer_rings
from salesmart.operators.graph import add_component_id
from salesmart.operators.joins import lookup
from salesmart.runtime import materialize

# Edges shared by up to this many relations are self-joined. Above it, neighbours are counted by group.
HOT_EDGE_THRESHOLD = 16


def _count_neighbours(shared_edges_df: DataFrame, crowd: int) -> DataFrame:
    """Count each relation's distinct neighbours exactly, without pairing up relations on hot edges.

    An edge is hot if more than ``crowd`` relations share it. Relations with the same set of hot
    edges form a group (the ``circle`` column). A relation's neighbours are the members of all groups
    that share a hot edge with its own, plus any other relations it shares a non-hot edge with.
    """
    hot_edges_df = shared_edges_df.where(col("owners") > crowd)
    groups_df = hot_edges_df.groupBy("relation_id").agg(
        fingerprint(sort_array(collect_list("edge"))).alias("circle")
    )
    group_edges_df = (
        hot_edges_df.join(groups_df, "relation_id").select("edge", "circle").distinct()
    )
    adjacent_groups_df = group_edges_df.join(
        group_edges_df.toDF("edge", "other_circle"), "edge"
    ).drop("edge")
    adjacent_groups_df = adjacent_groups_df.distinct()
    group_sizes_df = groups_df.groupBy("circle").count().toDF("other_circle", "size")
    group_totals_df = (
        adjacent_groups_df.join(group_sizes_df, "other_circle")
        .groupBy("circle")
        .agg(F.sum("size").alias("reach"))
    )
    hot_neighbours_df = lookup(groups_df, group_totals_df, "circle").selectExpr(
        "relation_id", "reach - 1 AS neighbours"
    )

    non_hot_edges_df = shared_edges_df.where(col("owners") <= crowd).select(
        "edge", "relation_id"
    )
    other_neighbours_df = (
        non_hot_edges_df.join(non_hot_edges_df.toDF("edge", "other_id"), "edge")
        .where("relation_id != other_id")
        .select("relation_id", "other_id")
        .distinct()
        .transform(lookup, groups_df, "relation_id")
        .transform(lookup, groups_df.toDF("other_id", "other_circle"), "other_id")
        .transform(lookup, adjacent_groups_df, ["circle", "other_circle"], "left_anti")
        .selectExpr("relation_id", "1 AS neighbours")
    )
    by_relation = hot_neighbours_df.unionByName(other_neighbours_df).groupBy(
        "relation_id"
    )
    return by_relation.agg(F.sum("neighbours").alias("neighbour_count"))


def postal_area_components(
    relations_df: DataFrame, crowd: int = HOT_EDGE_THRESHOLD
) -> DataFrame:
    """Return each postal area's neighbour count and the id and size of its connected component.

    Two areas are neighbours if their outer rings share an identical edge.
    """
    rings_df = extract_outer_rings(
        relations_df.where(get_tag("addr:postcode").isNotNull())
    )
    edges_df = rings_df.select(
        "relation_id", explode(grid.build_edges(col("ring"))).alias("edge")
    )
    edges_df = materialize(edges_df, "edges")
    borders_df = (
        edges_df.groupBy("edge")
        .agg(
            countDistinct("relation_id").alias("owners"),
            F.min("relation_id").alias("lowest"),
        )
        .where(col("owners") > 1)
    )
    shared_edges_df = materialize(
        lookup(edges_df, borders_df, "edge", "inner").distinct(), "shared-edges"
    )

    areas_df = edges_df.select("relation_id").distinct()
    neighbour_counts_df = areas_df.join(
        _count_neighbours(shared_edges_df, crowd), "relation_id", "left"
    )
    links_df = shared_edges_df.select("relation_id", "lowest")
    components_df = add_component_id(
        neighbour_counts_df, "relation_id", links_df, "component_id"
    )
    component_sizes_df = components_df.groupBy("component_id").agg(
        count("*").alias("component_size")
    )
    return lookup(components_df, component_sizes_df, "component_id").withColumn(
        "neighbour_count", count_or_zero("neighbour_count")
    )
