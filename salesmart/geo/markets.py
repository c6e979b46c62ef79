"""Group reseller places into markets using single-linkage clustering on distance.

Places are projected onto the unit sphere, which avoids special cases at the poles and the date line,
and bucketed into voxels small enough that all points in a voxel are linked. Two voxels are linked if
any pair of their points is. Bounding boxes decide this where possible, and only undecided voxel
pairs are subdivided. This avoids an all-pairs comparison of places, even in dense cities.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    shiftright,
    struct,
)

from salesmart.functions.addresses import EARTH_RADIUS_KM
from salesmart.functions.columns import sum_columns
from salesmart.geo.geocoding import geocode_locations
from salesmart.geo.places import count_resellers_by_place
from salesmart.operators.graph import add_component_id
from salesmart.operators.joins import lookup
from salesmart.operators.rows import union_by_name
from salesmart.runtime import materialize

MARKET_LINK_DISTANCE_KM = 15.0

_AXES = "xyz"


def _voxel_index(voxel_size: float, depth: int) -> Column:
    """Return the voxel containing the point ``x``, ``y``, ``z``. Each depth divides a side by four."""
    return struct(
        *(floor(col(axis) / voxel_size * float(4**depth)).alias(axis) for axis in _AXES)
    )


def _compute_voxel_bounds(
    points: DataFrame, voxel_size: float, depth: int
) -> DataFrame:
    """Return the minimum ``id``, bounding box and 4 x 4 x 4 ``parent`` of each occupied voxel at a depth."""
    lower_bounds = (F.min(axis).alias(f"min_{axis}") for axis in _AXES)
    upper_bounds = (F.max(axis).alias(f"max_{axis}") for axis in _AXES)
    parent = struct(*(shiftright(f"cube.{axis}", 2).alias(axis) for axis in _AXES))
    return (
        points.groupBy(_voxel_index(voxel_size, depth).alias("cube"))
        .agg(F.min("id").alias("id"), *lower_bounds, *upper_bounds)
        .select(parent.alias("parent"), struct("*").alias("box"))
    )


def _squared_distance_bounds() -> tuple[Column, Column]:
    """Return the minimum and maximum squared distance between points in boxes ``a`` and ``b``."""
    min_terms, max_terms = [], []
    for axis in _AXES:
        a_min = col(f"a.min_{axis}")
        a_max = col(f"a.max_{axis}")
        b_min = col(f"b.min_{axis}")
        b_max = col(f"b.max_{axis}")
        min_terms.append(greatest(a_min - b_max, b_min - a_max, lit(0.0)) ** 2)
        max_terms.append(greatest(a_max - b_min, b_max - a_min) ** 2)
    return sum_columns(min_terms), sum_columns(max_terms)


def _find_neighbouring_voxels(boxes: DataFrame) -> DataFrame:
    """Return candidate box pairs, including all up to two voxels apart, which covers the link distance."""
    probes = boxes.selectExpr("box AS a")
    for axis in _AXES:
        parents = (
            f"array(shiftright(a.cube.{axis} - 2, 2), shiftright(a.cube.{axis} + 2, 2))"
        )
        probes = probes.withColumn(axis, explode(expr(parents)))
    return (
        probes.select("a", struct(*_AXES).alias("parent"))
        .join(boxes.toDF("parent", "b"), "parent")
        .where("a.id < b.id")
        .selectExpr("a.id AS top_a", "b.id AS top_b", "a", "b")
    )


def build_proximity_links(
    places: DataFrame, key: str, max_distance_km: float
) -> DataFrame:
    """Return id pairs that connect exactly the places reachable in hops of at most ``max_distance_km``."""
    chord = 2 * math.sin(max_distance_km / EARTH_RADIUS_KM / 2)
    # Keep the voxel diagonal, sqrt(3) times its side, just under the link distance.
    voxel_size = chord / 1.75
    points = places.selectExpr(
        f"{key} AS id",
        "cos(radians(latitude)) * cos(radians(longitude)) AS x",
        "cos(radians(latitude)) * sin(radians(longitude)) AS y",
        "sin(radians(latitude)) AS z",
    )
    min_distance_sq, max_distance_sq = _squared_distance_bounds()
    may_link = min_distance_sq <= chord**2
    must_link = max_distance_sq <= chord**2

    boxes = _compute_voxel_bounds(points, voxel_size, 0)
    representatives = boxes.selectExpr("box.cube", "box.id AS leader")
    members = points.select("id", _voxel_index(voxel_size, 0).alias("cube"))
    links = [lookup(members, representatives, "cube").drop("cube")]
    pairs = _find_neighbouring_voxels(boxes)
    root_columns = ["top_a", "top_b"]
    for depth in itertools.count(1):
        candidates = pairs.where(may_link).select(
            *root_columns, "a.cube", "b.cube", must_link
        )
        candidates = materialize(
            candidates.toDF(*root_columns, "cube_a", "cube_b", "linked"), "cube-pairs"
        )
        links.append(candidates.where("linked").select(*root_columns))
        undecided = candidates.join(links[-1], root_columns, "left_anti")
        if undecided.isEmpty():
            return union_by_name(link_df.toDF("a", "b") for link_df in links)
        child_boxes = _compute_voxel_bounds(points, voxel_size, depth)
        pairs = undecided.join(child_boxes.toDF("cube_a", "a"), "cube_a")
        pairs = pairs.join(child_boxes.toDF("cube_b", "b"), "cube_b")


def cluster_markets(
    resellers: DataFrame,
    gazetteer: DataFrame,
    max_distance_km: float = MARKET_LINK_DISTANCE_KM,
) -> DataFrame:
    """Assign each gazetteer entry with resellers to a market, adding its place and reseller counts."""
    entries = (
        geocode_locations(count_resellers_by_place(resellers), gazetteer)
        .where(col("place_id").isNotNull())
        .groupBy("place_id", "latitude", "longitude")
        .agg(F.sum("reseller_count").alias("reseller_count"))
    )
    entries = materialize(entries, "market-places")
    links = build_proximity_links(entries, "place_id", max_distance_km)
    markets = add_component_id(
        entries.drop("latitude", "longitude"), "place_id", links, "market_id"
    )
    totals = markets.groupBy("market_id").agg(
        count("*").alias("market_places"),
        F.sum("reseller_count").alias("market_resellers"),
    )
    return lookup(markets, totals, "market_id")
