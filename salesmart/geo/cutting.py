"""Snap rounding: split a shape's edges into segments that are identical or meet only at endpoints.

The grid point nearest to each vertex and each intersection defines a hot pixel, the unit square
around it. Each edge is then rerouted through the center of every hot pixel it intersects. This moves
an edge by less than one unit and never across a hot pixel's center, so nearly coincident borders
leave no residual intersections (Hobby, "Practical segment intersection with finite precision
output", 1999).

An edge is an upward-oriented struct ``x1, y1, x2, y2`` in grid units, as built by
``grid.build_edges``. The arithmetic is exact and written in SQL to keep the formulas readable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, sort_array, struct

from salesmart.geo import grid
from salesmart.geo.grid import CELL_COLUMNS
from salesmart.geo.regions import STRIP_COLUMNS, Regions
from salesmart.runtime import materialize, get_shuffle_partitions

# SQL for the segment between consecutive split points ``a`` and ``b`` of an edge, and for the arrays
# of all segment start and end points.
_SEGMENT_EXPRS = (
    "if(a.y = b.y, least(a.x, b.x), a.x) AS x1",
    "a.y AS y1",
    "if(a.y = b.y, greatest(a.x, b.x), b.x) AS x2",
    "b.y AS y2",
)
_SEGMENT_ENDPOINTS_SQL = (
    "slice(stops, 1, size(stops) - 1), slice(stops, 2, size(stops) - 1)"
)


def split_edges(regions: Regions) -> DataFrame:
    """Split each region's edges into segments ``x1, y1, x2, y2`` with ``shape`` and ``STRIP_COLUMNS``."""
    region_edges_df = regions.rows.selectExpr(
        "shape", *STRIP_COLUMNS, "explode(edges) AS edge"
    )
    edges_df = region_edges_df.select("shape", "edge").repartition(
        get_shuffle_partitions(region_edges_df), "shape", "edge"
    )
    edge_bounds_df = materialize(edges_df.distinct(), "edges").select(
        "*",
        grid.edge_level(col("edge")).alias("level"),
        F.expr("least(edge.x1, edge.x2) AS min_x"),
        F.expr("greatest(edge.x1, edge.x2) AS max_x"),
        F.expr("edge.y1 AS min_y"),
        F.expr("edge.y2 AS max_y"),
    )
    levels = grid.decode_level_mask(regions.edge_levels)
    vertices_df = edge_bounds_df.selectExpr(
        "shape", "stack(2, edge.x1, edge.y1, edge.x2, edge.y2) AS (x, y)"
    )
    hot_pixels_df = vertices_df.union(
        _find_intersections(edge_bounds_df, levels)
    ).distinct()
    return (
        region_edges_df.join(
            _find_split_points(edge_bounds_df, hot_pixels_df, levels),
            ["shape", "edge"],
            "left",
        )
        .withColumn("stops", F.expr(_add_endpoints_sql("coalesce(stops, array())")))
        .selectExpr(
            "shape",
            *STRIP_COLUMNS,
            f"inline(arrays_zip({_SEGMENT_ENDPOINTS_SQL})) AS (a, b)",
        )
        .selectExpr("shape", *STRIP_COLUMNS, *_SEGMENT_EXPRS)
    )


def split_edges_within_rows(shapes_df: DataFrame) -> DataFrame:
    """Like ``split_edges``, for rows holding all ``regions`` of a small shape, each with its ``edges``.

    Adds ``pieces``, with one array of segments per region. The cost is quadratic in edges per row.
    """
    edges = "flatten(regions.edges)"
    vertices = (
        f"transform(edges, e -> struct(e.x{n} AS x, e.y{n} AS y))" for n in "12"
    )
    crossing_edges = (
        f"filter(slice(edges, at + 2, size(edges)), b -> {_edges_cross_sql()})"
    )
    intersections = f"transform({crossing_edges}, b -> struct({_intersection_coordinate_sql('x')}, {_intersection_coordinate_sql('y')}))"
    hot_pixels = f"concat({', '.join(vertices)}, flatten(transform(edges, (a, at) -> {intersections})))"

    intersected_pixels = f"filter(marked, p -> {_intersects_pixel_sql('p.x', 'p.y')})"
    split_points = f"transform({intersected_pixels}, p -> struct({_position_along_edge_sql('p.x', 'p.y')} AS along, p.x AS x, p.y AS y))"
    paths = f"transform(own, edge -> {_add_endpoints_sql(f'sort_array(array_distinct({split_points}))')})"
    edge_segments = f"zip_with({_SEGMENT_ENDPOINTS_SQL}, (a, b) -> struct({', '.join(_SEGMENT_EXPRS)}))"
    region_segments = f"transform(regions.edges, own -> flatten(transform({paths}, stops -> {edge_segments})))"
    for name, expr in {
        "edges": edges,
        "marked": hot_pixels,
        "pieces": region_segments,
    }.items():
        # Without the explode, the optimizer would inline the expression and recompute it per element.
        shapes_df = shapes_df.withColumn(name, explode(array(F.expr(expr))))
    return shapes_df.drop("edges", "marked")


def _add_endpoints_sql(split_points: str) -> str:
    """Build SQL that adds the start and end of an ``edge`` to its split points."""
    start, end = (
        f"array(struct(0L AS along, edge.x{n} AS x, edge.y{n} AS y))" for n in "12"
    )
    return f"concat({start}, {split_points}, {end})"


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Build SQL for a cross product: positive if the point is left of the edge, 0 if collinear."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    return f"({dx} * ({y} - {edge}.y1) - {dy} * ({x} - {edge}.x1))"


def _edges_cross_sql() -> str:
    """Build a SQL predicate for whether edges ``a`` and ``b`` cross between their endpoints."""
    a1, a2 = (_orientation_sql("b", f"a.x{n}", f"a.y{n}") for n in "12")
    b1, b2 = (_orientation_sql("a", f"b.x{n}", f"b.y{n}") for n in "12")
    straddle = f"sign({a1}) * sign({a2}) < 0 AND sign({b1}) * sign({b2}) < 0"
    return f"a.y1 < b.y2 AND b.y1 < a.y2 AND {straddle}"


def _intersection_coordinate_sql(axis: str) -> str:
    """Build SQL for one coordinate of the intersection of ``a`` and ``b``, rounded half up to the grid.

    The line through ``b`` divides ``a`` in the ratio ``start_dist`` to ``end_dist``.
    """
    orientations = (_orientation_sql("b", f"a.x{n}", f"a.y{n}") for n in "12")
    start_dist, end_dist = (
        f"CAST(abs({orientation}) AS decimal(19))" for orientation in orientations
    )
    start = f"a.{axis}1"
    end = f"a.{axis}2"
    total_dist = f"({start_dist} + {end_dist})"
    span = f"CAST(abs({end} - {start}) AS decimal(11))"
    scaled_offset = f"{span} * if({start} < {end}, {start_dist}, {end_dist})"
    rounded = f"least({start}, {end}) + (2 * {scaled_offset} + {total_dist}) DIV (2 * {total_dist})"
    # If this were nullable, the optimizer would null-check it on all pairs, including parallel edges.
    return f"coalesce({rounded}, 0) AS {axis}"


def _position_along_edge_sql(x: str, y: str) -> str:
    """Build SQL for a sort key that increases with a point's distance from the ``edge`` start."""
    return f"(abs({x} - edge.x1) + {y} - edge.y1)"


def _intersects_pixel_sql(x: str, y: str) -> str:
    """Build a SQL predicate for whether the ``edge`` intersects a point's pixel, excluding endpoints.

    A pixel includes only the lower-left of its four corners, consistent with rounding half up.
    """
    orientation = _orientation_sql("edge", x, y)
    position = _position_along_edge_sql(x, y)
    length = _position_along_edge_sql("edge.x2", "edge.y2")
    dx_minus_dy = "(edge.x2 - edge.x1 - edge.y2 + edge.y1)"
    intersects_interior = f"abs({orientation}) <= ({length} - 1) DIV 2"
    intersects_corner = f"{dx_minus_dy} % 2 = 0 AND {orientation} = {dx_minus_dy} DIV 2"
    return (
        f"{y} >= edge.y1 AND {y} <= edge.y2"
        f" AND {x} >= least(edge.x1, edge.x2) AND {x} <= greatest(edge.x1, edge.x2)"
        f" AND {position} > 0 AND {position} < {length} AND ({intersects_interior} OR {intersects_corner})"
    )


def _find_intersections(edge_bounds_df: DataFrame, levels: Column) -> DataFrame:
    """Return the grid point ``x``, ``y`` nearest to each intersection of two edges.

    Each edge is indexed in the cells of its own grid level, and probes that level and every coarser
    level in use. A short and a long edge are therefore joined at the long edge's level.
    """
    probe_levels_df = (
        edge_bounds_df.withColumnRenamed("level", "own_level")
        .withColumn("level", explode(levels))
        .where("level >= own_level")
    )
    probe_df = grid.explode_box_cells(probe_levels_df).selectExpr(
        "shape", *CELL_COLUMNS, "edge AS a"
    )
    indexed_df = grid.explode_box_cells(edge_bounds_df).selectExpr(
        "shape", *CELL_COLUMNS, "edge AS b"
    )
    pairs_df = probe_df.join(indexed_df, ["shape", *CELL_COLUMNS])
    return pairs_df.where(_edges_cross_sql()).selectExpr(
        "shape", _intersection_coordinate_sql("x"), _intersection_coordinate_sql("y")
    )


def _find_split_points(
    edge_bounds_df: DataFrame, hot_pixels_df: DataFrame, levels: Column
) -> DataFrame:
    """Return ordered split points (``stops``) for edges that hit hot pixels between their endpoints."""
    return (
        grid.explode_point_cells(hot_pixels_df, levels)
        .join(grid.explode_box_cells(edge_bounds_df), ["shape", *CELL_COLUMNS])
        .where(_intersects_pixel_sql("x", "y"))
        .withColumn("along", F.expr(_position_along_edge_sql("x", "y")))
        .groupBy("shape", "edge")
        .agg(sort_array(collect_list(struct("along", "x", "y"))).alias("stops"))
    )
