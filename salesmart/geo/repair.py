"""Build valid polygons from boundaries that are fragmented, self-intersect or have gaps or holes.

Open ways are chained, and each dangling endpoint is bridged to the nearest other one. The rings
then go through the overlay used to dissolve postal areas, with inner rings weighted negatively.
"""

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    forall,
    inline,
    least,
    lit,
    pandas_udf,
    reverse,
    size,
    struct,
    transform,
    zip_with,
)

from salesmart.functions.wkt import SRID
from salesmart.geo import grid
from salesmart.geo.dissolve import attach_shapes
from salesmart.geo.regions import Regions
from salesmart.geo.stitching import get_way_endpoints, link_ways, get_valid_ways
from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ROLE_WEIGHTS = {"outer": 1, "inner": -1}

_CLOSURE_SCHEMA = (
    "struct<rings array<int>, bridges array<struct<"
    "ring int, gap double, points array<struct<lon double, lat double>>>>>"
)


def bridge_gaps(ends: list[list[float]]) -> list[list[float]]:
    """Return straight segments that greedily pair up dangling endpoints, closest pair first.

    Follows a nearest-neighbor chain until two endpoints are mutual nearest neighbors.
    """
    degrees = Counter(
        point for way in ends for point in (tuple(way[:2]), tuple(way[2:]))
    )
    dangling = np.array(
        sorted(point for point, degree in degrees.items() if degree % 2)
    )
    is_paired = np.zeros(len(dangling), bool)
    bridges, stack = [], []
    while not is_paired.all():
        stack = stack or [int(is_paired.argmin())]
        distances = np.where(
            is_paired, np.inf, np.hypot(*(dangling - dangling[stack[-1]]).T)
        )
        distances[stack[-1]] = np.inf
        if len(stack) > 1 and distances[stack[-2]] == distances.min():
            pair = [stack.pop(), stack.pop()]
            is_paired[pair] = True
            bridges.append(dangling[pair].ravel().tolist())
        else:
            stack.append(int(distances.argmin()))
    return bridges


def _close_ways(ends: list[list[float]]) -> tuple[list[int], list[dict]]:
    """Return each way's ring ID and the bridges with their ring IDs. Closed ways get their own."""
    open_way_ids = [
        way_id
        for way_id, endpoints in enumerate(ends)
        if endpoints[:2] != endpoints[2:]
    ]
    open_endpoints = [ends[way_id] for way_id in open_way_ids]
    bridges = bridge_gaps(open_endpoints)
    ring_ids = [
        open_way_ids[link["chain"]] for link in link_ways(open_endpoints + bridges)
    ]
    ring_id_by_way = dict(zip(open_way_ids, ring_ids))
    bridge_records = [
        {
            "ring": ring_id,
            "gap": float(np.hypot(x2 - x1, y2 - y1)),
            "points": [{"lon": x1, "lat": y1}, {"lon": x2, "lat": y2}],
        }
        for ring_id, (x1, y1, x2, y2) in zip(ring_ids[len(open_way_ids) :], bridges)
    ]
    return [
        ring_id_by_way.get(way_id, way_id) for way_id in range(len(ends))
    ], bridge_records


def _close_relations(ends: pd.Series) -> pd.DataFrame:
    closures = [
        _close_ways(coordinates.reshape(-1, 4).tolist()) for coordinates in ends
    ]
    return pd.DataFrame(closures, columns=["rings", "bridges"])


def _distinct_ways(role: str) -> Column:
    """Return the valid ways with in-range coordinates, deduplicated regardless of direction."""

    def has_valid_coordinates(way: Column) -> Column:
        return forall(
            way.points, lambda point: grid.is_valid_coordinate(point.lon, point.lat)
        )

    def normalize_direction(way: Column) -> Column:
        return struct(least(way.points, reverse(way.points)).alias("points"))

    return array_distinct(
        transform(
            F.filter(get_valid_ways(role), has_valid_coordinates), normalize_direction
        )
    )


def _build_closed_rings(relations: DataFrame) -> DataFrame:
    """Return one region per ring, with its number of bridged ``gaps`` and its ``widest_gap``."""
    weighted_ways = [
        struct(lit(weight).alias("weight"), _distinct_ways(role).alias("ways"))
        for role, weight in ROLE_WEIGHTS.items()
    ]
    null_gap = lit(None).cast("double").alias("gap")
    ways_with_ring_id = zip_with(
        "closure.rings",
        "ways",
        lambda ring_id, way: struct(
            ring_id.alias("ring"), null_gap, way.points.alias("points")
        ),
    )
    return (
        relations.select(
            col("relation_id").alias("shape"), inline(array(*weighted_ways))
        )
        .where(size("ways") > 0)
        .withColumn(
            "closure",
            pandas_udf(_close_relations, _CLOSURE_SCHEMA)(get_way_endpoints("ways")),
        )
        .select("shape", "weight", inline(concat(ways_with_ring_id, "closure.bridges")))
        .groupBy("shape", "weight", "ring")
        .agg(
            flatten(collect_list(grid.build_edges(col("points")))).alias("edges"),
            count("gap").alias("gaps"),
            F.max("gap").alias("widest_gap"),
        )
    )


def repair_shapes(relations: DataFrame) -> DataFrame:
    """Return a valid shape and repair statistics for each relation that has an outer way.

    Rings are simple, with counter-clockwise shells and clockwise holes. The shape is empty if the
    ways enclose no area. ``widest_gap``, in degrees, indicates how approximate the repair is.
    """
    regions = Regions.index(_build_closed_rings(relations), ["shape"])
    repair_stats = regions.rows.groupBy("shape").agg(
        count_if(col("weight") > 0).alias("outer_ring_count"),
        count_if(col("weight") < 0).alias("inner_ring_count"),
        F.sum("gaps").alias("gaps_bridged"),
        F.max("widest_gap").alias("widest_gap"),
    )
    return (
        attach_shapes(repair_stats.where(col("outer_ring_count") > 0), regions)
        .withColumnRenamed("shape", "relation_id")
        .withMetadata("shape_wkt", {"srid": SRID})
    )
