"""Nearest-neighbor join of points to sites on the globe, without a cross join.

Points and sites are projected onto the unit sphere, so the poles and the antimeridian need no
special handling, and indexed in a hierarchical grid. At each level, a point cell is paired only
with the site cells that could contain the nearest site of one of its points. Once few enough
candidates remain, exact distances are computed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    cos,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    radians,
    sin,
    sqrt,
    struct,
    transform,
)

from salesmart.functions.addresses import distance_km
from salesmart.functions.columns import sum_columns
from salesmart.operators.joins import lookup
from salesmart.operators.rows import union_by_name
from salesmart.operators.sieve import split_by_keys
from salesmart.runtime import materialize, materialize_result, get_shuffle_partitions

# Cell width shrinks by a factor of four per level, down to about 12 m.
LEVELS = 10
SITES_PER_POINT = 48

_AXES = "xyz"
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_EPSILON = 1e-9


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    latitude, longitude = map(radians, _COORDINATE_COLUMNS)
    cos_latitude = cos(latitude)
    coordinates = (
        cos_latitude * cos(longitude),
        cos_latitude * sin(longitude),
        sin(latitude),
    )
    return df.withColumns(
        {f"_{axis}": value for axis, value in zip(_AXES, coordinates)}
    )


def _cell(level: int) -> Column:
    """Return the ID of the row's grid cell at ``level``. IDs are unique across levels."""
    cells_per_axis = 4**level
    x, y, z = (
        floor((col(f"_{axis}") + 1) * (cells_per_axis * 0.499999)) for axis in _AXES
    )
    return ((cells_per_axis + x) * cells_per_axis + y) * cells_per_axis + z


def _bounding_box() -> Column:
    """Return an aggregate expression for the bounding box of a group."""
    bounds = (
        agg_fn(f"_{axis}").alias(f"{agg_fn.__name__}_{axis}")
        for axis in _AXES
        for agg_fn in (F.min, F.max)
    )
    return struct(*bounds)


def _build_spatial_tree(df: DataFrame) -> DataFrame:
    """Return each non-empty ``cell`` with its ``level``, ``parent``, ``size`` and bounding box."""
    cell_path = array(*map(_cell, range(LEVELS + 1)))
    return materialize(
        df.withColumn("path", cell_path)
        .select("*", posexplode("path").alias("level", "cell"))
        .groupBy("level", "cell", get("path", col("level") - 1).alias("parent"))
        .agg(count("*").alias("size"), _bounding_box().alias("box")),
        "cells",
    )


def _find_child_cells(
    points: DataFrame, parent_cells: DataFrame, level: int
) -> DataFrame:
    """Return the non-empty cells at ``level`` with their bounding box in ``here``.

    The result includes all children of each given ``outer_area`` and may include other cells.
    """
    matched_points, _ = split_by_keys(
        points.withColumn("outer_area", _cell(level - 1)), parent_cells
    )
    return matched_points.groupBy("outer_area", _cell(level).alias("area")).agg(
        _bounding_box().alias("here")
    )


def _find_candidate_sites(
    points: DataFrame, sites: DataFrame, sites_per_point: int
) -> DataFrame:
    """Return candidate ``sites`` per cell (``area``). Each point falls in exactly one such cell."""
    site_cells = _build_spatial_tree(sites).toDF(
        "level", "cell", "outer_cell", "size", "there"
    )
    axis_gaps = [
        (
            expr(f"there.min_{axis} - here.max_{axis}"),
            expr(f"here.min_{axis} - there.max_{axis}"),
        )
        for axis in _AXES
    ]
    min_distance = sqrt(
        sum_columns(greatest(ahead, behind, lit(0)) ** 2 for ahead, behind in axis_gaps)
    )
    max_distance = sqrt(
        sum_columns(least(ahead, behind) ** 2 for ahead, behind in axis_gaps)
    )
    area_window = Window.partitionBy("outer_area", "area")
    excess_distance = col("least") - F.min("most").over(area_window)

    resolved_pairs = []
    pending_pairs = site_cells.where("level = 0").selectExpr("cell AS area", "cell")
    for level in range(1, LEVELS + 1):
        is_within_limit = F.sum("size").over(area_window) <= sites_per_point
        parent_pairs = pending_pairs.toDF("outer_area", "outer_cell")
        point_cells = _find_child_cells(
            points, parent_pairs.select("outer_area"), level
        )
        # A sort-merge join generates and prunes pairs in the same task, so they are never shuffled.
        cell_pairs = materialize(
            parent_pairs.join(site_cells.where(col("level") == level), "outer_cell")
            .repartition(get_shuffle_partitions(points), "outer_area")
            .join(point_cells.hint("merge"), "outer_area")
            .select(
                "outer_area",
                "area",
                "cell",
                "size",
                min_distance.alias("least"),
                max_distance.alias("most"),
            )
            .select(
                "outer_area", "area", "cell", "size", excess_distance.alias("excess")
            )
            .where(col("excess") <= _EPSILON)
            .select(
                "area",
                "cell",
                (is_within_limit | lit(level == LEVELS)).alias("settled"),
            ),
            "cell-pairs",
        )
        resolved_pairs.append(cell_pairs.where("settled"))
        pending_pairs = cell_pairs.where("NOT settled").drop("settled")
        if pending_pairs.isEmpty():
            break

    sites_by_cell = sites.select(
        explode(array(*map(_cell, range(level + 1)))).alias("cell"), "site"
    )
    candidates = lookup(union_by_name(resolved_pairs), sites_by_cell, "cell", "inner")
    return candidates.groupBy("area").agg(collect_list("site").alias("sites"))


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    sites_per_point: int = SITES_PER_POINT,
) -> DataFrame:
    """Add the nearest site's ``key`` and the great-circle ``distance_km`` to each point.

    Both inputs must have ``latitude`` and ``longitude`` columns. Ties are broken by the smallest
    key. Sites with a null coordinate are ignored. A point gets nulls if it has a null coordinate
    or there are no sites.
    """
    unique_sites = (
        sites.dropna(subset=_COORDINATE_COLUMNS)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min(key).alias(key))
    )
    unique_sites = _with_cartesian_coordinates(
        materialize(unique_sites, "sites").withColumn(
            "site", struct(key, *_COORDINATE_COLUMNS)
        )
    )
    projected_points = _with_cartesian_coordinates(materialize(points, "points"))
    is_searchable = col("_x").isNotNull() & lit(not unique_sites.isEmpty())
    candidates = materialize_result(
        points.sparkSession,
        lambda: _find_candidate_sites(
            projected_points.where(is_searchable), unique_sites, sites_per_point
        ),
        "shortlists",
    )

    def measure_distance(site: Column) -> Column:
        distance = distance_km(site, struct(*_COORDINATE_COLUMNS))
        return struct(distance.alias("distance_km"), site[key].alias(key))

    cell_ids = explode(array(*map(_cell, range(1, LEVELS + 1))))
    matched_points, _ = split_by_keys(
        projected_points.where(is_searchable).withColumn("area", cell_ids),
        candidates.select("area"),
    )
    nearest = lookup(matched_points, candidates, "area", "inner").select(
        *points.columns, inline(array(array_min(transform("sites", measure_distance))))
    )
    return union_by_name(
        [nearest, projected_points.where(~is_searchable).select(*points.columns)],
        allow_missing=True,
    )
