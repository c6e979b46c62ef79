"""Dissolve (union) polygons into one shape using joins and aggregations over an edge table.

1. Edges of the same shape are joined by grid cell, then split and snapped where they cross or touch.
2. Each segment's midpoint is tested against the surrounding regions, once per side.
3. Segments covered on exactly one side form the outline. Shared borders and overlaps are dropped.

Large shapes are partitioned by cell and edge, so even a large city is processed in parallel. Only
the final outline is collected into one row, because it must be serialized as a single string. Small
shapes skip the grid: their edges are collected first and the same steps run within that row.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    first,
    forall,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from salesmart.functions.columns import fingerprint
from salesmart.geo import grid
from salesmart.geo.cutting import split_edges, split_edges_within_rows
from salesmart.geo.grid import CELL_COLUMNS, EDGE_COLUMNS
from salesmart.geo.outline import outline_to_shape
from salesmart.geo.regions import Regions
from salesmart.operators.joins import lookup
from salesmart.operators.sieve import build_bloom_filter, split_by_bloom_filter
from salesmart.runtime import (
    materialize,
    materialize_result,
    release_materialized,
    get_shuffle_partitions,
)

# Cells with more similarly sized regions than this are pre-merged in small groups.
MAX_OVERLAP_CLUSTER_SIZE = 48
MERGE_GROUP_SIZE = 6
# Shapes with at most this many edges use a brute-force pairwise edge comparison.
SMALL_SHAPE_EDGES = 256


def dissolve_polygons(
    rings: DataFrame, keys: Sequence[str], pile_limit: int = MAX_OVERLAP_CLUSTER_SIZE
) -> DataFrame:
    """Union the rings of each key and return ``ring_count`` and the ``outline.SHAPE_FIELDS``.

    Overlaps count once, uncovered gaps remain as holes, and parts that touch only at points stay
    separate. Rings with out-of-range coordinates are excluded and counted in ``rings_off_globe``.
    """
    is_valid = forall(
        "ring", lambda point: grid.is_valid_coordinate(point.lon, point.lat)
    )
    edges = when(is_valid, sort_array(grid.build_edges(col("ring"))))
    distinct_rings = rings.groupBy(*keys, edges.alias("edges")).agg(
        count("*").alias("copies")
    )
    weighted_rings = distinct_rings.withColumns(
        {"shape": fingerprint(*keys), "weight": lit(1)}
    )
    regions = Regions.index(weighted_rings, ["shape"])
    shapes = regions.rows.groupBy("shape", *keys).agg(
        F.sum("copies").alias("ring_count"),
        expr("sum(if(edges IS NULL, copies, 0)) AS rings_off_globe"),
    )
    return attach_shapes(shapes, _merge_overlap_clusters(regions, pile_limit)).drop(
        "shape"
    )


def attach_shapes(shapes: DataFrame, regions: Regions) -> DataFrame:
    """Add the ``outline.SHAPE_FIELDS`` computed from the regions matching each row's ``shape``."""
    with_fields = attach_outlines(shapes, regions).withColumn(
        "described", outline_to_shape(col("outline"))
    )
    return with_fields.select(*shapes.columns, "described.*")


def attach_outlines(shapes: DataFrame, regions: Regions) -> DataFrame:
    """Add each ``shape``'s ``outline``: segments ``[x1, y1, x2, y2]`` with the interior on the left.

    A point is inside a shape if the total ``weight`` of the shape's regions containing it is
    greater than 0.
    """
    region_rows = regions.rows.dropna(subset=["shape", "edges"])
    edge_counts = region_rows.groupBy("shape").agg(F.sum(size("edges")).alias("size"))
    large_shape_keys = edge_counts.where(col("size") > SMALL_SHAPE_EDGES).select(
        "shape"
    )
    bloom_filter = materialize(build_bloom_filter(large_shape_keys), "large-shapes")
    if bloom_filter.isEmpty():
        return _compute_outline_within_rows(shapes, region_rows)
    # False positives are harmless: a small shape gets the same outline on the grid.
    large_rows, small_rows = split_by_bloom_filter(region_rows, bloom_filter, "shape")
    large_shapes, small_shapes = split_by_bloom_filter(shapes, bloom_filter, "shape")
    large_regions = Regions.of(materialize(large_rows, "large-regions"), regions.same)
    small_outlines = _compute_outline_within_rows(small_shapes, small_rows)
    return small_outlines.unionByName(
        _compute_outline_on_grid(large_shapes, large_regions)
    )


def _collect_by_shape(
    shapes: DataFrame, parts: DataFrame, value: Column, name: str
) -> DataFrame:
    """Collect ``value`` from ``parts`` by ``shape`` and add it to ``shapes`` as the array ``name``."""
    shape_rows = shapes.select("shape", struct(*shapes.columns).alias("row"))
    return (
        shape_rows.unionByName(
            parts.select("shape", value.alias("part")), allowMissingColumns=True
        )
        .repartition(get_shuffle_partitions(shapes), "shape")
        .groupBy("shape")
        .agg(
            first("row", ignorenulls=True).alias("row"),
            collect_list("part").alias(name),
        )
        .where(col("row").isNotNull())
        .select("row.*", name)
    )


def _compute_outline_on_grid(shapes: DataFrame, regions: Regions) -> DataFrame:
    segments = materialize(split_edges(regions), "pieces")
    repartitioned = segments.select("shape", *EDGE_COLUMNS).repartition(
        get_shuffle_partitions(segments), "shape", *EDGE_COLUMNS
    )
    midpoints = repartitioned.distinct().selectExpr("*", *_midpoint_sql())
    coverage = _compute_side_coverage(
        regions.edges_level_with(midpoints, ["weight"], segments)
    )
    return _collect_by_shape(
        shapes, coverage.where("near != far"), expr(_directed_segment_sql()), "outline"
    )


def _compute_outline_within_rows(
    shapes: DataFrame, region_rows: DataFrame
) -> DataFrame:
    """Apply the ``_compute_side_coverage`` logic to arrays to avoid shuffling individual segments."""
    in_bbox = "p.x >= r.min_x AND p.x <= r.max_x AND p.y >= r.min_y AND p.y <= r.max_y"
    intersects_ray = (
        f"p.y >= e.y1 AND p.y <= e.y2 AND {_intersects_ray_sql('p.', 'e.')}"
    )

    def is_covered_sql(predicate: str) -> str:
        weight = f"if({in_bbox}, size(filter(own, e -> {predicate})) % 2 * r.weight, 0)"
        weights = f"zip_with(regions, pieces, (r, own) -> {weight})"
        return f"aggregate({weights}, 0L, (total, vote) -> total + vote) > 0"

    def transform_sql(segments: str, *fields: str) -> str:
        return f"transform({segments}, p -> struct({', '.join(fields)}))"

    endpoints = [f"p.{name} AS {name}" for name in EDGE_COLUMNS]
    near = is_covered_sql(f"{intersects_ray} AND NOT ({_same_segment_sql('p.', 'e.')})")
    far = is_covered_sql(intersects_ray)
    midpoints = transform_sql(
        "array_distinct(flatten(pieces))", *endpoints, *_midpoint_sql("p.")
    )
    coverage = transform_sql(midpoints, *endpoints, f"{near} AS near", f"{far} AS far")
    outline = f"transform(filter({coverage}, p -> p.near != p.far), p -> {_directed_segment_sql('p.')})"
    region = struct("weight", "min_x", "max_x", "min_y", "max_y", "edges")
    segmented = split_edges_within_rows(
        _collect_by_shape(shapes, region_rows, region, "regions")
    )
    # explode(array(...)) stops the optimizer from inlining the whole expression at every use.
    return segmented.select(
        *shapes.columns, expr(f"explode(array({outline})) AS outline")
    )


def _midpoint_sql(prefix: str = "") -> list[str]:
    """Return SQL for the midpoint ``x``, ``y`` of the segment whose columns start with ``prefix``."""
    return [
        f"shiftright({prefix}{axis}1 + {prefix}{axis}2, 1) AS {axis}" for axis in "xy"
    ]


def _directed_segment_sql(prefix: str = "") -> str:
    """Return SQL that orders a segment's endpoints so that its covered side is on the left."""
    low, high = (f"{prefix}x{n}, {prefix}y{n}" for n in "12")
    return f"if(if({prefix}y1 = {prefix}y2, {prefix}near, {prefix}far), array({low}, {high}), array({high}, {low}))"


def _same_segment_sql(prefix: str = "", edge_prefix: str = "e") -> str:
    """Return a SQL predicate for equality of the segments with the given column prefixes."""
    return " AND ".join(
        f"{prefix}{name} = {edge_prefix}{name}" for name in EDGE_COLUMNS
    )


def _intersects_ray_sql(prefix: str = "", edge_prefix: str = "e") -> str:
    """Return a SQL predicate: an edge spanning a segment's midpoint y is that segment or to its right."""
    start_cross, end_cross = (
        f"(({edge_prefix}x2 - {edge_prefix}x1) * ({prefix}y{n} - {edge_prefix}y1) - ({edge_prefix}y2 - {edge_prefix}y1) * ({prefix}x{n} - {edge_prefix}x1))"
        for n in "12"
    )
    crosses_ray = f"{prefix}y < {edge_prefix}y2 AND {start_cross} > -{end_cross}"
    return f"{prefix}x <= greatest({edge_prefix}x1, {edge_prefix}x2) AND ({crosses_ray} OR {_same_segment_sql(prefix, edge_prefix)})"


def _compute_side_coverage(segment_pairs: DataFrame) -> DataFrame:
    """Determine whether the shape covers the ``near`` and ``far`` side of each segment.

    The near side is the right side, or the upper side of a horizontal segment. It is inside a region
    if a ray cast rightwards from the midpoint crosses an odd number of the region's other segments.
    Each occurrence of the segment itself in the region flips the parity for the far side.
    """
    return (
        segment_pairs.where(_intersects_ray_sql())
        .groupBy("shape", *EDGE_COLUMNS, "region_id", "weight")
        .agg(
            expr(f"count_if(NOT ({_same_segment_sql()})) % 2 AS near"),
            expr("count(*) % 2 AS far"),
        )
        .groupBy("shape", *EDGE_COLUMNS)
        .agg(
            expr("sum(near * weight) > 0 AS near"), expr("sum(far * weight) > 0 AS far")
        )
    )


def _merge_overlap_clusters(regions: Regions, pile_limit: int) -> Regions:
    """Merge overlapping regions in small salted groups until no cluster exceeds ``pile_limit``.

    This avoids intersecting every pair of edges in a cluster, as each group collapses to one region.
    Like the final overlay, each iteration may shift a border by less than one grid unit.
    """
    cluster_keys = ["shape", *CELL_COLUMNS]
    input_regions = regions
    while regions.most_in_cell > pile_limit:
        with_cells = grid.with_corner_cell(regions.rows.where("edges IS NOT NULL"))
        clusters = (
            with_cells.groupBy(*cluster_keys).count().where(col("count") > pile_limit)
        )
        if clusters.isEmpty():
            break
        with_cells = lookup(with_cells, clusters, cluster_keys)
        salt = pmod(xxhash64("edges"), ceil(col("count") / MERGE_GROUP_SIZE)).alias(
            "salt"
        )
        groups = with_cells.where("count IS NOT NULL").select(
            struct(*cluster_keys, salt).alias("shape"), "weight", "edges"
        )
        merged = materialize_result(
            groups.sparkSession, partial(_dissolve_groups, groups), "outlines"
        )
        unclustered = with_cells.where("count IS NULL").select(
            "shape", "weight", "edges"
        )
        previous_regions = regions
        regions = Regions.index(unclustered.unionByName(merged), ["shape"])
        release_materialized(merged)
        if previous_regions is not input_regions:
            release_materialized(previous_regions.rows)
    return regions


def _dissolve_groups(groups: DataFrame) -> DataFrame:
    """Dissolve each salted group of an overlap cluster into a single region."""
    forward_edge = "(p[0] AS x1, p[1] AS y1, p[2] AS x2, p[3] AS y2)"
    reversed_edge = "(p[2] AS x1, p[3] AS y1, p[0] AS x2, p[1] AS y2)"
    normalized_edges = f"transform(outline, p -> if((p[1], p[0]) < (p[3], p[2]), {forward_edge}, {reversed_edge}))"
    regions = Regions.index(groups, ["shape"])
    return (
        attach_outlines(regions.rows.select("shape").distinct(), regions)
        .where("size(outline) > 0")
        .selectExpr(
            "shape.shape", "1 AS weight", f"sort_array({normalized_edges}) AS edges"
        )
    )
